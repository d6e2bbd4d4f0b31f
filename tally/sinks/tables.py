"""Job tables on files: appends that take effect exactly once.

Spark's built-in file tables have no transactions, so loads follow a
two-step commit: data is written under a fresh ``load_id`` partition, then
the load is recorded in a small commit log.  Readers only see committed
loads, so a load that dies half-way is invisible and is simply redone under
a new id; a file already recorded in the log is skipped when offered again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_commits"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def committed_files(spark: SparkSession, table: str) -> DataFrame:
    """``source, load_id`` of every committed load of ``table``."""
    log = f"{table}/{LOG}"
    if not _exists(spark, log):
        return spark.createDataFrame([], "source string, load_id string")
    return spark.read.parquet(log).select("source", "load_id")


def new_sources(spark: SparkSession, table: str, offered: DataFrame) -> DataFrame:
    """Sources in ``offered`` (column ``source``) not yet committed."""
    return offered.select("source").distinct().join(
        committed_files(spark, table).select("source"), "source", "left_anti")


def append_once(spark: SparkSession, table: str, data: DataFrame, sources: DataFrame,
                partition_by: list[str] | None = None,
                side: dict[str, DataFrame] | None = None) -> str:
    """Append ``data`` (and ``side`` tables, e.g. quarantined rows) as one
    load and commit it for ``sources``; returns the load id."""
    load_id = uuid.uuid4().hex
    parts = (partition_by or []) + ["load_id"]
    data.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy(*parts).parquet(
        f"{table}/data")
    for name, df in (side or {}).items():
        df.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(
            f"{table}/{name}")
    (sources.select("source").withColumn("load_id", F.lit(load_id))
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{table}/{LOG}"))
    return load_id


def read_committed(spark: SparkSession, table: str, name: str = "data",
                   schema: StructType | None = None) -> DataFrame:
    """Rows of committed loads only."""
    path = f"{table}/{name}"
    if not _exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    loads = committed_files(spark, table).select("load_id").distinct()
    return spark.read.parquet(path).join(F.broadcast(loads), "load_id", "left_semi").drop("load_id")


def ensure_table_schema(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create catalog table ``name`` with ``schema`` if missing; fail if it
    exists with another schema."""
    if spark.catalog.tableExists(name):
        have = spark.table(name).schema
        if [(f.name, f.dataType) for f in have] != [(f.name, f.dataType) for f in schema]:
            raise ValueError(f"table {name} has schema {have.simpleString()}, "
                             f"expected {schema.simpleString()}")
        return
    spark.catalog.createTable(name, schema=schema)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to catalog table ``name`` (created on first use)."""
    ensure_table_schema(df.sparkSession, name, df.schema)
    df.write.mode("append").insertInto(name)
