"""Operators over the live game topic: one row per delivered message with
``msg_id, publish_time, ts_attr, payload``.

A redelivered message repeats its row.  Event time comes from the message's
``timestamp_ms`` attribute (``ts_attr``), never from the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tally.functions.parsing import decimal_int
from tally.functions.time import millis_between, timestamp_from_millis, window_end, window_start
from tally.operators.events import HOUR, parse_events
from tally.sources.tables import deal

MESSAGE_COLUMNS = ["msg_id", "publish_time", "ts_attr", "payload"]
EVENT_COLUMNS = ["msg_id", "publish_time", "user_name", "team", "score", "ts"]
# Late data accepted by the live team leaderboard after a window ends.
DEFAULT_ALLOWED_LATENESS = "120 minutes"


def distinct_messages(messages: DataFrame, order: str | None = None) -> DataFrame:
    """One row per ``msg_id``.  Copies are identical rows, so without an
    order column a plain ``distinct`` over the message columns (a hash
    aggregate on its keys) removes them; with an arrival-position column
    ``order`` the earliest position is kept."""
    if order is None:
        return messages.select(*MESSAGE_COLUMNS).distinct()
    others = [c for c in messages.columns if c not in ("msg_id", order)]
    return (deal(messages, messages.count(), "msg_id").groupBy("msg_id")
            .agg(F.min(order).alias(order), *[F.any_value(c).alias(c) for c in others]))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads and attribute times; adds the event columns and
    ``reject_reason`` (null for valid messages).

    A message is rejected when ``ts_attr`` is missing or not a decimal 64-bit
    integer, or when the payload fails the event-line rule.
    """
    attr_ms = decimal_int(F.col("ts_attr"), "bigint")
    parsed = parse_events(messages.withColumn("_attr_ms", attr_ms), "payload")
    reason = (F.when(F.col("_attr_ms").isNull(), F.lit("bad_timestamp_attribute"))
              .otherwise(F.col("reject_reason")))
    return (parsed.withColumn("reject_reason", reason)
            .withColumn("payload_ts_ms", F.col("ts_ms"))
            .withColumn("ts_ms", F.col("_attr_ms"))
            .withColumn("ts", timestamp_from_millis(F.col("_attr_ms")))
            .drop("_attr_ms"))


def message_events(messages: DataFrame, order: str | None = None,
                   observation: Observation | None = None) -> DataFrame:
    """Distinct valid messages: ``msg_id, publish_time, user_name, team,
    score, ts, ts_ms`` (and ``order`` when given)."""
    parsed = parse_messages(distinct_messages(messages, order))
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("distinct_messages"),
                                F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    extra = [order] if order else []
    return (parsed.where(F.col("reject_reason").isNull())
            .select(*EVENT_COLUMNS, "ts_ms", *extra))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Distinct messages that are not valid events, with the reason."""
    return (parse_messages(distinct_messages(messages))
            .where(F.col("reject_reason").isNotNull())
            .select(*MESSAGE_COLUMNS, F.col("reject_reason").alias("reason")))


def with_lateness_bound(events: DataFrame, duration: str = HOUR,
                        lateness: str = DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Add ``window_start`` and ``counted``: whether the message arrived
    before its window's end plus the allowed lateness."""
    start = window_start(F.col("ts"), duration)
    end = window_end(F.col("ts"), duration)
    deadline = F.col("window_end") + F.expr(f"INTERVAL {lateness}")
    return (events.withColumn("window_start", start)
            .withColumn("window_end", end)
            .withColumn("counted", F.col("publish_time") < deadline))


def team_window_totals(events: DataFrame, duration: str = HOUR,
                       lateness: str = DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Final leaderboard rows ``team, window_start, total_score, timing``
    counting messages that arrived before window end plus lateness; timing is
    ``LATE`` when a counted message arrived after the window end."""
    b = with_lateness_bound(events, duration, lateness).where("counted")
    return (b.groupBy("team", "window_start")
            .agg(F.sum(F.col("score").cast("long")).alias("total_score"),
                 F.max(F.col("publish_time") >= F.col("window_end")).alias("_late"))
            .select("team", "window_start", "total_score",
                    F.when(F.col("_late"), F.lit("LATE")).otherwise(F.lit("ON_TIME"))
                    .alias("timing")))


def delay_ms(events: DataFrame) -> DataFrame:
    """Add ``delay_ms``: arrival minus event time, in milliseconds."""
    return events.withColumn("delay_ms", millis_between(F.col("publish_time"), F.col("ts")))


def closed_window_events(events: DataFrame, duration: str = HOUR,
                         disorder: str = "0 minutes") -> DataFrame:
    """Messages counted by a window that is decided once, when it closes:
    those that arrived before window end plus ``disorder``."""
    return (events.withColumn("window_start", window_start(F.col("ts"), duration))
            .where(F.col("publish_time")
                   < window_end(F.col("ts"), duration) + F.expr(f"INTERVAL {disorder}")))


def session_counted_events(events: DataFrame, gap_minutes: float = 5,
                           duration: str = "30 minutes") -> DataFrame:
    """Messages a session aggregate decided at window close can still use:
    those that arrived before the end of the fixed window holding
    ``ts + gap - 1 ms`` (the earliest window their session can end in)."""
    reach = F.col("ts") + F.expr(f"INTERVAL {int(gap_minutes * 60000) - 1} MILLISECONDS")
    return events.where(F.col("publish_time") < window_end(reach, duration))


def hourly_window(events: DataFrame, duration: str = HOUR) -> DataFrame:
    return events.withColumn("window_start", window_start(F.col("ts"), duration))
