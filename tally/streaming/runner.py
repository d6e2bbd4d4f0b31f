"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.session import STATE_STORE_CONF

log = logging.getLogger("tally.streaming")

# Input files that one partition of a stream's state takes, in bytes.
STATE_BYTES = 16 << 20


def start(df: DataFrame, checkpoint: str, *, sink: Callable[[DataFrame, int], None] | None = None,
          fmt: str | None = None, path: str | None = None, output_mode: str = "append",
          once: bool = True, interval: str | None = None, name: str | None = None,
          partition_by: list[str] | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start a query.  ``sink`` is a ``foreachBatch`` function; otherwise
    ``fmt``/``path`` name a file sink.  ``once`` processes what is available
    and stops; ``interval`` sets a processing-time trigger instead.
    ``partitions`` is the number of state partitions of a new query, by default
    the session's number of shuffle partitions; a resumed one keeps its own."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if interval:
        w = w.trigger(processingTime=interval)
    elif once:
        w = w.trigger(availableNow=True)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt or "parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w = w.option("path", path)
    conf = STATE_STORE_CONF | ({"spark.sql.shuffle.partitions": str(partitions)} if partitions else {})
    with settings(df.sparkSession, conf):
        return w.start()


def state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """How many state partitions suit a stream that ends after ``input_bytes``.

    Each of them costs every batch a task with a state store and files of its own,
    so a small input gets no more than there are cores."""
    return max(spark.sparkContext.defaultParallelism, -(-input_bytes // STATE_BYTES))


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; a query keeps those it
    was started with."""
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed its input, for at most
    ``timeout_s`` seconds if given."""
    done = query.awaitTermination(timeout_s)
    if timeout_s is not None and not done:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_writer(path: str, partition_by: list[str] | None = None,
                 add_processing_time: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each batch to a Parquet table under
    ``path/batch_id=N``; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch
        if add_processing_time:
            out = out.withColumn("processing_time", F.current_timestamp())
        w = out.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``batch_writer`` with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def clock_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream of times (``time``) without any data, kept in folder ``path``.

    Joined to a topic by a union, it lets the watermark go on when the topic has
    come to its end, so that windows still open are closed."""
    if not path_exists(spark, path):
        spark.createDataFrame([], "time timestamp").write.parquet(path)
    return spark.readStream.schema("time timestamp").parquet(path)


def tick(last: DataFrame, path: str, after: str = "2 days") -> None:
    """Let the clock in ``path`` go on until ``after`` the one time in ``last``."""
    time = F.col(last.columns[0]) + F.expr(f"INTERVAL {after}")
    last.select(time.alias("time")).filter("time is not null").write.mode("append").parquet(path)


def add_clock(rows: DataFrame, clock: DataFrame, time: str) -> DataFrame:
    """``rows`` and a row for each time of ``clock``, null but for column ``time``."""
    return rows.unionByName(clock.select(F.col("time").alias(time)), allowMissingColumns=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def latest_batch_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The highest ``batch_id=N`` folder under ``path`` with N below
    ``batch_id``, or None.  A replayed batch thus reads the state its
    predecessor left, whatever it wrote itself before failing."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if n < batch_id:
                ids.append(n)
    return max(ids) if ids else None
