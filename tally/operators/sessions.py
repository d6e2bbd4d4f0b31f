"""Play sessions: bursts of a user's events separated by an idle gap.

Built on ``session_window`` in two levels (per key and day, then per key over
partial sessions), so a very active user is sessionized in many tasks and
only their partial sessions meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.time import window_start

DEFAULT_GAP_MINUTES = 5
_MICROS_PER_MINUTE = 60_000_000


def _gap_expr(gap_minutes: float) -> str:
    # Spark merges two events exactly one gap apart; a gap shortened by one
    # microsecond keeps them apart while still merging anything closer
    # (event times here are whole milliseconds).
    return f"{int(gap_minutes * _MICROS_PER_MINUTE) - 1} microseconds"


def _reach(first: str, last: str, gap_us: int):
    # A partial session [first, last] still merges with anything starting
    # before last + gap: its window is that long (less one microsecond).
    span = F.unix_micros(F.col(last)) - F.unix_micros(F.col(first)) + F.lit(gap_us - 1)
    return F.make_interval(secs=(span / F.lit(1_000_000)).cast("decimal(18,6)"))


def sessions(events: DataFrame, key: str = "user_name", ts: str = "ts",
             gap_minutes: float = DEFAULT_GAP_MINUTES, score: str | None = "score",
             bucket: str = "1 day") -> DataFrame:
    """One row per session: ``key, session_start, session_end, events,
    minutes[, total_score]``.

    A session spans ``[first event, last event + gap)``; ``minutes`` is the
    whole number of minutes in it, truncated, so a lone event lasts the gap.
    A new session starts where the previous event is a gap or more earlier.

    Sessions are built in two levels so that one very active key is not
    sessionized in a single task: first per (key, time bucket), which
    shuffles on both, then the partial sessions of a key are merged across
    bucket edges by a second ``session_window`` whose gap is each partial's
    own reach.  The second level sees one row per partial session, not per
    event.
    """
    gap_us = int(gap_minutes * _MICROS_PER_MINUTE)
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last")]
    if score:
        aggs.append(F.sum(F.col(score).cast("long")).alias("_score"))
    part = (events.withColumn("_bucket", window_start(F.col(ts), bucket))
            .groupBy(key, "_bucket", F.session_window(F.col(ts), _gap_expr(gap_minutes)))
            .agg(*aggs))
    merged_aggs = [F.sum("_n").alias("events"), F.min("_first").alias("session_start"),
                   F.max("_last").alias("_last")]
    if score:
        merged_aggs.append(F.sum("_score").alias("total_score"))
    merged = (part.groupBy(key, F.session_window(F.col("_first"), _reach("_first", "_last", gap_us)))
              .agg(*merged_aggs))
    start = F.col("session_start")
    end = F.col("_last") + F.expr(f"INTERVAL {gap_us} MICROSECONDS")
    cols = [key, start.alias("session_start"), end.alias("session_end"), "events",
            F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(_MICROS_PER_MINUTE))
            .cast("int").alias("minutes")]
    if score:
        cols.append("total_score")
    return merged.select(*cols)


def session_summary(sess: DataFrame, key: str = "user_name") -> DataFrame:
    """Per key: ``sessions, total_minutes, longest, mean_minutes, events``."""
    return (sess.groupBy(key).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("minutes").cast("long")).alias("total_minutes"),
        F.max("minutes").alias("longest"),
        F.sum("events").alias("events"))
        .select(key, "sessions", "total_minutes", "longest",
                (F.col("total_minutes") / F.col("sessions")).alias("mean_minutes"), "events"))


def sessions_by_end_window(sess: DataFrame, duration: str = "30 minutes") -> DataFrame:
    """Put each session in the fixed window holding ``session_end - 1 ms``."""
    last = F.col("session_end") - F.expr("INTERVAL 1 MILLISECOND")
    return sess.withColumn("window_start", window_start(last, duration))


def mean_session_minutes(sess: DataFrame, duration: str = "30 minutes") -> DataFrame:
    """``window_start, sessions, mean_duration`` over sessions by end window.
    Minutes are truncated before averaging."""
    return (sessions_by_end_window(sess, duration).groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg(F.col("minutes").cast("double")).alias("mean_duration")))
