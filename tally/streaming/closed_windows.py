"""Results decided once, when their window closes, by Spark's own windowed state.

The watermark follows event time.  A message that still counts is never behind
it by more than its window's rule allows plus ``disorder``, the time by which
messages may be read out of order; a window is emitted once the watermark has
passed its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.time import duration_micros
from tally.operators.messages import closed_window_events, session_counted_events
from tally.streaming.runner import add_clock

DISORDER = "30 minutes"


def _watermarked(rows: DataFrame, clock: DataFrame, *delays: str) -> DataFrame:
    delay = sum(map(duration_micros, delays))
    return add_clock(rows, clock, "ts").withWatermark("ts", f"{delay} microseconds")


def closed_window_sums(events: DataFrame, clock: DataFrame, window: str = "60 minutes", lateness: str = "0 minutes",
                       disorder: str = DISORDER) -> DataFrame:
    """Rows (window_start, user_name, team, total_score) of a stream of valid
    events; all rows of a window come in the same micro-batch.

    A message counts if it arrived before its window's end plus ``lateness``."""
    counted = closed_window_events(events, window, lateness).select("user_name", "team", "score", "ts")
    sums = (_watermarked(counted, clock, lateness, disorder).groupBy(F.window("ts", window), "user_name", "team")
            .agg(F.sum(F.col("score").cast("long")).alias("total_score")))
    # A filter on the sum, unlike one on the team, leaves the clock's rows to the watermark.
    return sums.filter("total_score is not null").select(
        F.col("window.start").alias("window_start"), "user_name", "team", "total_score")


def closed_session_means(events: DataFrame, clock: DataFrame, gap_minutes: int = 5, window: str = "30 minutes",
                         disorder: str = DISORDER) -> DataFrame:
    """Rows (window_start, sessions, mean_duration): the play sessions that end in
    each window of a stream of valid events, and their mean length in whole minutes.

    A message counts if it arrived before the end of the window that holds its
    event time plus the gap, so one window is the most it can be late."""
    counted = session_counted_events(events, gap_minutes, window).select("user_name", "ts")
    # Events exactly one gap apart are in two sessions, so the gap is a microsecond shorter.
    gap = F.session_window("ts", f"{gap_minutes * 60_000_000 - 1} microseconds")
    sessions = (_watermarked(counted, clock, window, disorder).groupBy(gap, "user_name").agg(F.count("user_name").alias("events"))
                .filter("events > 0"))
    length = F.unix_micros("session_window.end") + 1 - F.unix_micros("session_window.start")
    minutes = F.floor(length / 60_000_000).cast("double")
    return (sessions.select(F.window_time("session_window").alias("ended"), minutes.alias("minutes"))
            .groupBy(F.window("ended", window)).agg(F.count("*").alias("sessions"), F.avg("minutes").alias("mean_duration"))
            .select(F.col("window.start").alias("window_start"), "sessions", "mean_duration"))
