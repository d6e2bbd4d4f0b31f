"""Jobs over record topics (table ``kafka_records`` in Kafka's record schema:
``topic, partition, offset, timestamp, timestamp_type, key, value,
headers``).  Topic ``score-events`` carries game event lines and topic
``player-status`` small JSON status objects keyed by player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import decode_utf8
from tally.functions.time import millis_between, timestamp_from_millis
from tally.operators import events as ev
from tally.operators.ordered import next_in_order
from tally.sources import kafka as kf
from tally.sources.tables import read_table, spread

TABLE = "kafka_records"
SCORE_TOPIC = "score-events"
STATUS_TOPIC = "player-status"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, TABLE))


def kafka_passthrough(spark: SparkSession, base_dir: str,
                      topics: list[str] | None = None) -> DataFrame:
    """Every record read, re-reads included, with key and value as text."""
    r = _records(spark, base_dir)
    if topics:
        r = r.where(F.col("topic").isin(topics))
    return kf.decode_records(r)


def source_rows_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records read, distinct offsets, offset range,
    offsets skipped and records read twice.  Offsets are counted per
    (topic, partition, offset) first, so no partition's rows meet in one
    task before partial aggregation."""
    per_offset = _records(spark, base_dir).groupBy(*kf.RECORD_ID).agg(
        F.count(F.lit(1)).alias("_reads"))
    return (per_offset.groupBy("topic", "partition").agg(
        F.sum("_reads").alias("records"), F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
        .withColumn("reread", F.col("records") - F.col("distinct_offsets")))


def score_record_events(records: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """Distinct records of the score topic parsed as game events.

    Event time is the ``timestamp_ms`` header, or the payload's own time when
    the header is missing or unusable.  A null or undecodable value is
    rejected.  Returns ``partition, offset, user_name, team, score, ts``
    (with ``reject_reason`` and the raw ids when ``keep_rejects``).
    """
    r = kf.distinct_records(records.where(F.col("topic") == SCORE_TOPIC))
    text = F.col("value").cast("string")
    r = (r.withColumn("_hdr_ms", kf.header_millis(r))
         .withColumn("_ok_text", F.col("value").isNotNull() & F.is_valid_utf8(text))
         .withColumn("_line", F.when(F.col("_ok_text"), text)))
    p = ev.parse_events(r, "_line")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_ok_text"), F.lit("invalid_utf8"))
              .otherwise(F.col("reject_reason")))
    ms = F.coalesce(F.col("_hdr_ms"), F.col("ts_ms"))
    p = (p.withColumn("reject_reason", reason)
         .withColumn("ts_ms", ms).withColumn("ts", timestamp_from_millis(ms)))
    if keep_rejects:
        return p
    return p.where(F.col("reject_reason").isNull()).select(
        "partition", "offset", "user_name", "team", "score", "ts")


def kafka_score_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid game events of the score topic."""
    return score_record_events(_records(spark, base_dir))


def kafka_score_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the score topic that are not valid events, with reason."""
    p = score_record_events(_records(spark, base_dir), keep_rejects=True)
    return p.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("reject_reason").alias("reason"))


def kafka_hourly_team_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team totals and event counts per hour of the score topic."""
    e = ev.with_window(kafka_score_events(spark, base_dir))
    return ev.sum_score("window_start", "team", events=e)


def kafka_ingest_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record with decoded key, value and time header."""
    return kf.ingest_rows(kf.distinct_records(_records(spark, base_dir)))


def status_changes(records: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Records of the status topic as ordered changes: ``player, kind
    ('set' | 'delete' | 'skip'), status, status_at, record_time,
    partition, offset``.  Null keys are dropped."""
    r = kf.distinct_records(records.where(F.col("topic") == STATUS_TOPIC))
    key = decode_utf8(F.col("key"))
    text = F.col("value").cast("string")
    v = F.try_parse_json(F.when(F.is_valid_utf8(text), text))
    status_ok = F.schema_of_variant(F.try_variant_get(v, "$.status", "variant")) == F.lit("STRING")
    at_ok = F.schema_of_variant(F.try_variant_get(v, "$.at", "variant")) == F.lit("BIGINT")
    is_obj = F.schema_of_variant(v).startswith("OBJECT<")
    kind = (F.when(F.col("value").isNull(), F.lit("delete"))
            .when(is_obj & status_ok & at_ok, F.lit("set"))
            .otherwise(F.lit("skip")))
    extra = ([F.is_valid_utf8(text).alias("_utf8"), F.col("value").alias("_raw")]
             if keep_raw else [])
    return (r.where(F.col("key").isNotNull())
            .select(key.alias("player"), kind.alias("kind"),
                    F.try_variant_get(v, "$.status", "string").alias("status"),
                    timestamp_from_millis(F.try_variant_get(v, "$.at", "bigint")).alias("status_at"),
                    F.col("timestamp").alias("record_time"), "partition", "offset", *extra))


def _apply_order() -> Column:
    return F.struct("record_time", "partition", "offset")


def latest_status(changes: DataFrame) -> DataFrame:
    """Current row per player after applying sets and deletes in order;
    skipped values change nothing.  One partial-aggregated ``max_by``."""
    applied = changes.where(F.col("kind") != "skip")
    last = applied.groupBy("player").agg(
        F.max_by(F.struct("kind", "status", "status_at", "record_time"), _apply_order()).alias("l"))
    return last.where(F.col("l.kind") == "set").select(
        "player", F.col("l.status").alias("status"), F.col("l.status_at").alias("status_at"),
        F.col("l.record_time").alias("updated_at"))


def player_status_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current status of each player; a tombstone deletes the player."""
    return latest_status(status_changes(_records(spark, base_dir)))


def player_status_durations(spark: SparkSession, base_dir: str,
                            bucket: str = "1 day") -> DataFrame:
    """Time each player spent in each status: each status record opens a
    spell closed by the player's next status record (the last spell is open
    and not counted)."""
    sets = (status_changes(_records(spark, base_dir)).where(F.col("kind") == "set")
            .withColumn("_order", _apply_order())
            .withColumn("_bucket", F.window("record_time", bucket).start))
    nxt = next_in_order(sets, ["player"], "_order", "_bucket", "record_time", "_next_time")
    closed = nxt.where(F.col("_next_time").isNotNull())
    return closed.groupBy("player", "status").agg(
        F.count(F.lit(1)).alias("spells"),
        F.sum(millis_between(F.col("_next_time"), F.col("record_time"))).alias("total_ms"))


def record_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record table read as a stream (the file form of a topic)."""
    from tally.sources.tables import read_table_stream
    return read_table_stream(spark, base_dir, TABLE)


def kafka_ingest_stream(spark: SparkSession, base_dir: str, job_path: str | None = None) -> DataFrame:
    """Land every distinct record once through a checkpointed stream and
    return the landed table."""
    from tally.streaming.jobs import run_kafka_ingest
    return run_kafka_ingest(spark, record_stream(spark, base_dir), job_path)


def kafka_passthrough_stream(spark: SparkSession, base_dir: str,
                             job_path: str | None = None,
                             topics: list[str] | None = None) -> DataFrame:
    """Read, decode and log every record of the chosen topics (default all)
    through a checkpointed stream; the number of records read is logged as
    the job's metric."""
    import logging
    from tally.streaming.jobs import run_kafka_passthrough
    source = record_stream(spark, base_dir)
    if topics:
        source = source.where(F.col("topic").isin(topics))
    out, n = run_kafka_passthrough(spark, source, job_path)
    logging.getLogger("tally.records").info("records read: %d", n)
    return out
