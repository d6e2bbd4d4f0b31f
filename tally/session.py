"""Session settings and the shared folder for checkpoints and job tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides that are measured to be small),
# splits skewed shuffle partitions and coalesces small ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of intermediates once they are out of scope.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (per-user totals, open sessions, panes) lives in
    # RocksDB on local disk with checkpointed changelogs, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The library's streams use this state store whatever store the session names:
# the default one keeps every id on the heap and has no timers.
STATE_STORE_CONF = {k: v for k, v in SCALE_CONF.items() if k.startswith("spark.sql.streaming.stateStore.")}


def build_session(master: str | None = None, app_name: str = "tally",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SCALE_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs keep streaming checkpoints, job tables and lineage cuts below it, so
    on a cluster it must be on storage every executor can reach; a local
    session without one gets a folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session may keep its checkpoints on local disk.
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tally-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that keep state or write tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def default_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` for checkpoints only when the session names none."""
    sc = spark.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(folder)
    return checkpoint_root(spark)


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's tables and checkpoints below the shared root.

    With ``run_id`` the folder is stable, so a rerun resumes from its
    checkpoint; without it every call gets a fresh folder.
    """
    return f"{checkpoint_root(spark)}/jobs/{name}/{run_id or uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def makedirs(path: str) -> None:
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the ``tally`` package importable in Python workers.

    Jobs that run Python inside tasks (external programs, custom streaming
    state) call this once per application: the package is zipped on the
    driver and distributed with ``addPyFile``.
    """
    import shutil
    import tempfile

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    scratch = tempfile.mkdtemp(prefix="tally-lib-")
    archive = shutil.make_archive(os.path.join(scratch, "tally"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tally")
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def materialize(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for small aggregated intermediates that a plan reads twice (for
    example per-window user totals joined with their own window means): the
    raw input is then scanned and parsed once, and a lost executor does not
    send the job back to the raw input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
