"""Table and file readers.

A table is a folder or file of Parquet under a base folder, named after the
table.  Batch jobs read it with ``spark.read``; streaming jobs read the same
files with ``spark.readStream`` so a folder that receives new files acts as a
topic.  Column pruning and filters reach the Parquet scan because every
reader returns a plain DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows that a task sorts at a time.
TASK_ROWS = 250_000


def _table_path(base_dir: str, name: str) -> str:
    base = base_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return single
    local = single[len("file:"):] if single.startswith("file:") else single
    if os.path.exists(local):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` (``name.parquet`` or ``name/``)."""
    return spark.read.parquet(_table_path(base_dir, name))


def table_schema(spark: SparkSession, base_dir: str, name: str) -> StructType:
    return read_table(spark, base_dir, name).schema


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def table_bytes(spark: SparkSession, base_dir: str, name: str) -> int:
    """The size of a table's files, on any file system Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(_table_path(base_dir, name))
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(where).getLength()


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream: each new Parquet file is new input.

    A table that is one ``name.parquet`` file is read through the folder around
    it with a file name filter, because a streaming file source needs a folder.
    """
    schema = table_schema(spark, base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = _table_path(base_dir, name)
    if not _is_folder(spark, path):
        return (reader.option("pathGlobFilter", f"{name}.parquet")
                .parquet(base_dir.rstrip("/")))
    return reader.parquet(path)


def arrival_position() -> Column:
    """Position of a row in its table: (file path, row index in the file).

    Read from Parquet's hidden metadata, so it needs no shuffle and no
    driver-side numbering, and stays the same when a task is retried.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def with_arrival_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add the row's table position as column ``name``; call on a scan."""
    return df.withColumn(name, arrival_position())


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before heavy per-row work.

    A table held in a few large row groups scans as a few tasks; when the
    scan has fewer partitions than the cluster has cores, rows are dealt
    round-robin to that many partitions.  Large inputs already scan as many
    partitions and are left as they are, so this never adds a shuffle at
    scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df``, which has about ``rows`` rows, to tasks by ``keys``.

    The number of tasks grows with the rows, so what a task sorts stays the same
    size.  Left to itself, Spark packs tasks by compressed size, and rows that
    repeat a file's path take many times that in memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // TASK_ROWS)), *keys)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given text files or globs: ``value`` and
    ``file``.  Lines keep everything but the line terminator."""
    if isinstance(paths, str):
        paths = [paths]
    return (spark.read.text(paths)
            .select(F.col("value"), F.col("_metadata.file_path").alias("file")))


def create_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame from in-memory rows with an explicit schema."""
    return spark.createDataFrame(rows, schema)
