"""Record topics in Kafka's record schema.

``kafka_options`` builds the options of Spark's Kafka source (servers,
topics, consumer group, earliest-offset reset, session timeout);
``read_kafka`` opens the stream.  Read progress lives in the streaming
query's checkpoint, which is what makes a restart resume from the last
processed offsets.  ``decode_records`` turns raw records (from the broker or
from files holding the same schema) into text columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.parsing import decimal_int
from tally.functions.text import decode_utf8

RECORD_ID = ["topic", "partition", "offset"]
DEFAULT_SESSION_TIMEOUT_MS = 30_000
TIMESTAMP_HEADER = "timestamp_ms"


def kafka_options(servers: str, topics: str | list[str], group_id: str | None = None,
                  offset_reset: str = "earliest",
                  session_timeout_ms: int = DEFAULT_SESSION_TIMEOUT_MS) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``."""
    if isinstance(topics, (list, tuple)):
        topics = ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": offset_reset,
        "includeHeaders": "true",
        "kafka.session.timeout.ms": str(session_timeout_ms),
        "failOnDataLoss": "true",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_kafka(spark: SparkSession, servers: str, topics: str | list[str],
               group_id: str | None = None, offset_reset: str = "earliest") -> DataFrame:
    """Open a record stream; needs Spark's Kafka connector on the classpath."""
    return (spark.readStream.format("kafka")
            .options(**kafka_options(servers, topics, group_id, offset_reset)).load()
            .withColumnRenamed("timestampType", "timestamp_type"))


def header_value(headers: Column, name: str) -> Column:
    """Bytes of the first header called ``name``, or null."""
    return F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)["value"]


def decode_records(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, value`` with key and value decoded
    from UTF-8 (null stays null; each invalid sequence becomes U+FFFD)."""
    return records.select("topic", "partition", "offset",
                          decode_utf8(F.col("key")).alias("key"),
                          decode_utf8(F.col("value")).alias("value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record.  A record read twice is identical in every
    column, so on a batch a ``distinct`` (hash aggregate on the row) removes
    re-reads; on a stream, duplicates are dropped by record id."""
    if records.isStreaming:
        return records.dropDuplicates(RECORD_ID)
    return records.distinct()


def ingest_rows(records: DataFrame) -> DataFrame:
    """Landing rows of a record table: decoded key and value, raw value bytes
    and the ``timestamp_ms`` header as text."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        decode_utf8(F.col("key")).alias("key"), decode_utf8(F.col("value")).alias("value"),
        F.col("value").alias("value_bytes"),
        decode_utf8(header_value(F.col("headers"), TIMESTAMP_HEADER)).alias("ts_header"))


def header_millis(records: DataFrame) -> Column:
    """The ``timestamp_ms`` header as epoch milliseconds, or null when it is
    missing or not a decimal 64-bit integer."""
    return decimal_int(decode_utf8(header_value(F.col("headers"), TIMESTAMP_HEADER)), "bigint")
