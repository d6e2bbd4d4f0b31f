"""Game-event operators: parsing, time filters, per-key and per-window sums,
window means and outlier removal.

All of them are declarative DataFrame plans.  Sums are partial-aggregated
before their shuffle, so a hot team or a robot with a large share of the rows
costs one small partial row per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tally.functions.parsing import EVENT_ZONE, event_reject_reason, parse_event_line
from tally.functions.time import local_minute_millis, timestamp_from_millis, window_start
from tally.session import materialize

HOUR = "1 hour"
# Default local-minute bounds of the time-range filter (both exclusive).
DEFAULT_START_MIN = "1970-01-01-00-00"
DEFAULT_STOP_MIN = "2100-01-01-00-00"
# A user is an outlier in a window when their total exceeds this many times
# the window's mean user total.
DEFAULT_OUTLIER_WEIGHT = 2.5


def parse_events(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``user_name, team, score, ts_ms, ts`` and ``reject_reason`` parsed
    from the event line in column ``line``.  Valid rows have a null reason."""
    p = parse_event_line(F.col(line))
    return (df.withColumn("_p", p)
            .withColumn("reject_reason", event_reject_reason(F.col("_p")))
            .withColumn("user_name", F.col("_p.user_name"))
            .withColumn("team", F.col("_p.team"))
            .withColumn("score", F.col("_p.score"))
            .withColumn("ts_ms", F.col("_p.ts_ms"))
            .withColumn("ts", timestamp_from_millis(F.col("_p.ts_ms")))
            .drop("_p"))


def split_valid(parsed: DataFrame, observation: Observation | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a parsed DataFrame.

    With an ``Observation`` the number of rejected rows is reported as the
    metric ``rejected`` once an action runs on the valid rows.
    """
    source = parsed
    if observation is not None:
        source = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    valid = source.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = parsed.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def score_log_events(score_log: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Valid events of archived log lines:
    ``log_file, line_no, user_name, team, score, ts_ms, ts``."""
    valid, _ = split_valid(parse_events(score_log, "line"), observation)
    return valid.select("log_file", "line_no", "user_name", "team", "score", "ts_ms", "ts")


def score_log_rejects(score_log: DataFrame) -> DataFrame:
    """Rejected archived lines with the first reason they fail:
    ``log_file, line_no, line, reason``."""
    _, rejected = split_valid(parse_events(score_log, "line"))
    return rejected.select("log_file", "line_no", "line",
                           F.col("reject_reason").alias("reason"))


def filter_time_range(events: DataFrame, start_min: str = DEFAULT_START_MIN,
                      stop_min: str = DEFAULT_STOP_MIN, zone: str = EVENT_ZONE,
                      ts_ms: str = "ts_ms") -> DataFrame:
    """Keep events strictly between two local minutes ``yyyy-MM-dd-HH-mm``."""
    start = local_minute_millis(start_min, zone)
    stop = local_minute_millis(stop_min, zone)
    return events.where((F.col(ts_ms) > F.lit(start)) & (F.col(ts_ms) < F.lit(stop)))


def with_window(df: DataFrame, duration: str = HOUR, ts: str = "ts",
                name: str = "window_start") -> DataFrame:
    """Add the start of the epoch-aligned tumbling window holding ``ts``."""
    return df.withColumn(name, window_start(F.col(ts), duration))


def sum_score(*keys: str | Column, events: DataFrame, count_name: str | None = "events",
              score: str = "score") -> DataFrame:
    """64-bit score total (and optionally the row count) per key."""
    aggs = [F.sum(F.col(score).cast("long")).alias("total_score")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return events.groupBy(*keys).agg(*aggs)


def sum_per_key(events: DataFrame, key: str, window: str | None = None) -> DataFrame:
    """Score total by ``user_name`` or ``team``, per window if one is given."""
    if key not in ("user_name", "team"):
        raise ValueError(f"key must be 'user_name' or 'team', not {key!r}")
    keys = ([window] if window else []) + [key]
    return sum_score(*keys, events=events, count_name=None)


def window_user_totals(events: DataFrame, duration: str = HOUR) -> DataFrame:
    """``window_start, user_name, total_score, events`` over all teams."""
    return sum_score("window_start", "user_name",
                     events=with_window(events, duration))


def window_means(totals: DataFrame, value: str = "total_score") -> DataFrame:
    """``window_start, users, mean_total``: unkeyed mean per window, every
    user weighing once.  A window with no totals gives no row."""
    return totals.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col(value).cast("double")).alias("mean_total"))


def flag_outliers(totals: DataFrame, weight: float = DEFAULT_OUTLIER_WEIGHT) -> DataFrame:
    """User totals whose value exceeds ``weight`` times their window's mean.

    The per-window means are one row per window; the join lets adaptive
    execution broadcast them once their measured size is small, and falls
    back to a shuffle join (with skew splitting) otherwise.
    """
    totals = materialize(totals)
    means = window_means(totals).select("window_start", "mean_total")
    return (totals.join(means, "window_start")
            .where(F.col("total_score") > F.col("mean_total") * F.lit(weight)))


def outlier_counts(totals: DataFrame, weight: float = DEFAULT_OUTLIER_WEIGHT) -> DataFrame:
    """``window_start, users, flagged`` for every window with events."""
    totals = materialize(totals)
    means = window_means(totals)
    return (totals.join(means.select("window_start", "mean_total", "users"), "window_start")
            .groupBy("window_start")
            .agg(F.first("users").alias("users"),
                 F.count_if(F.col("total_score") > F.col("mean_total") * F.lit(weight))
                 .alias("flagged")))


def clean_team_totals(events: DataFrame, duration: str = HOUR,
                      weight: float = DEFAULT_OUTLIER_WEIGHT,
                      observation: Observation | None = None) -> DataFrame:
    """Team totals per window after removing every event of users flagged as
    outliers in that window (and only there).

    Works on pre-aggregated (window, user, team) sums: the flags and the team
    totals are derived from that table, so raw events are shuffled once and
    never joined back.
    """
    wut = materialize(sum_score("window_start", "user_name", "team",
                                events=with_window(events, duration), count_name=None))
    user_totals = sum_score("window_start", "user_name", events=wut,
                            score="total_score", count_name=None)
    flagged = flag_outliers(user_totals, weight).select("window_start", "user_name")
    if observation is not None:
        flagged = flagged.observe(observation, F.count(F.lit(1)).alias("flagged_user_windows"))
    kept = wut.join(flagged, ["window_start", "user_name"], "left_anti")
    return sum_score("window_start", "team", events=kept, score="total_score",
                     count_name=None).select("window_start", "team", "total_score")
