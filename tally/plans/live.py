"""Jobs over the live game topic (table ``score_messages``: one row per
delivered message, ``msg_id, publish_time, ts_attr, payload``).

These functions compute each job's final result over the whole topic as a
batch plan.  The streaming jobs in ``tally.streaming`` produce the same final
rows incrementally; tests check that the two agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.time import utc_date
from tally.operators import events as ev
from tally.operators import messages as msg
from tally.operators.milestones import DEFAULT_THRESHOLD, threshold_crossings
from tally.operators.ranking import top_k, top_k_per_group
from tally.operators.sessions import DEFAULT_GAP_MINUTES, sessions, sessions_by_end_window
from tally.session import materialize
from tally.sources.tables import read_table, spread, with_arrival_position

TABLE = "score_messages"
SESSION_WINDOW = "30 minutes"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    # The validity test of the parse is pushed below the de-duplication, into
    # the scan, so a scan of few tasks is spread first.
    return spread(read_table(spark, base_dir, TABLE))


def _events(spark: SparkSession, base_dir: str, observation: Observation | None = None) -> DataFrame:
    return msg.message_events(_messages(spark, base_dir), observation=observation)


def parse_score_messages(spark: SparkSession, base_dir: str,
                         observation: Observation | None = None) -> DataFrame:
    """Distinct valid messages timed by their ``timestamp_ms`` attribute."""
    return _events(spark, base_dir, observation).select(*msg.EVENT_COLUMNS)


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages that are not valid events, with the reason."""
    return msg.message_rejects(_messages(spark, base_dir))


def dedupe_score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message once, all four columns as delivered."""
    return msg.distinct_messages(_messages(spark, base_dir)).select(*msg.MESSAGE_COLUMNS)


def message_quality_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: volume, redeliveries, rejects and lateness of the topic."""
    # Copies are identical rows: grouping by every column is a hash aggregate.
    per_msg = (_messages(spark, base_dir).groupBy(*msg.MESSAGE_COLUMNS)
               .agg(F.count(F.lit(1)).alias("_copies")))
    p = msg.parse_messages(per_msg)
    missing = F.col("ts_ms").isNull()
    bad = _payload_invalid()
    valid = ~missing & ~bad
    delay = F.unix_micros("publish_time") - F.unix_micros("ts")
    return p.agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_messages"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redeliveries"),
        F.count_if(missing).alias("missing_time"),
        F.count_if(bad).alias("bad_payload"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & (delay > F.lit(600_000_000))).alias("late_10m"),
        F.count_if(valid & (delay > F.lit(7_200_000_000))).alias("late_2h"),
        F.count_if(valid & (delay < F.lit(0))).alias("early"))


def _payload_invalid():
    # The payload's own verdict: four fields, a valid score and a valid time.
    return (F.col("payload_ts_ms").isNull() | F.col("score").isNull()
            | (F.size(F.split("payload", ",", -1)) < 4))


def arrival_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event-time hour: messages by how late they arrived."""
    e = ev.with_window(_events(spark, base_dir))
    d = F.unix_micros("publish_time") - F.unix_micros("ts")
    minute = 60_000_000
    return e.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(d < 0).alias("early"),
        F.count_if((d >= 0) & (d < minute)).alias("under_1m"),
        F.count_if((d >= minute) & (d < 10 * minute)).alias("under_10m"),
        F.count_if((d >= 10 * minute) & (d < 120 * minute)).alias("under_2h"),
        F.count_if(d >= 120 * minute).alias("over_2h"),
        F.floor(F.max(d) / F.lit(1000)).cast("long").alias("max_delay_ms"))


def hourly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users and teams, and messages, per event-time hour."""
    e = ev.with_window(_events(spark, base_dir))
    return e.groupBy("window_start").agg(
        F.count_distinct("user_name").alias("users"),
        F.count_distinct("team").alias("teams"),
        F.count(F.lit(1)).alias("events"))


def approx_hourly_active_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per hour; exact messages."""
    e = ev.with_window(_events(spark, base_dir))
    return e.groupBy("window_start").agg(
        F.approx_count_distinct("user_name", rsd).alias("approx_users"),
        F.count(F.lit(1)).alias("events"))


def daily_new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: users seen for the first time, and active users."""
    e = _events(spark, base_dir).withColumn("day", utc_date(F.col("ts")))
    user_days = materialize(e.groupBy("user_name", "day").agg(F.count(F.lit(1)).alias("_n")))
    first = (user_days.groupBy("user_name").agg(F.min("day").alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("new_users")))
    active = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    return (active.join(first, "day", "left")
            .select("day", F.coalesce("new_users", F.lit(0)).alias("new_users"), "active_users"))


def team_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players who scored for two or more teams, per team they played for.
    The team count is a window over the per-(user, team) totals, a handful
    of rows per user."""
    per_team = _events(spark, base_dir).groupBy("user_name", "team").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("score").cast("long")).alias("total_score"))
    teams = F.count(F.lit(1)).over(Window.partitionBy("user_name"))
    return (per_team.withColumn("_teams", teams).where(F.col("_teams") >= 2)
            .select("user_name", "team", "first_ts", "last_ts", "events", "total_score"))


def leaderboard_team_scores(spark: SparkSession, base_dir: str,
                            lateness: str = msg.DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Final hourly team totals of the live leaderboard, with their timing."""
    return msg.team_window_totals(_events(spark, base_dir), ev.HOUR, lateness)


def leaderboard_user_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time total per user; no message is ever too late."""
    return ev.sum_per_key(_events(spark, base_dir), "user_name")


def leaderboard_corrections(spark: SparkSession, base_dir: str,
                            lateness: str = msg.DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Team windows whose live total misses late messages."""
    b = msg.with_lateness_bound(_events(spark, base_dir), ev.HOUR, lateness)
    s = F.col("score").cast("long")
    return (b.groupBy("team", "window_start").agg(
        F.coalesce(F.sum(F.when(F.col("counted"), s)), F.lit(0)).cast("long").alias("live_total"),
        F.sum(s).alias("complete_total"),
        F.count_if(~F.col("counted")).alias("dropped_messages"))
        .where(F.col("live_total") != F.col("complete_total")))


def dropped_late_messages(spark: SparkSession, base_dir: str,
                          lateness: str = msg.DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Messages that arrived after their window's end plus lateness."""
    b = msg.with_lateness_bound(_events(spark, base_dir), ev.HOUR, lateness)
    return b.where(~F.col("counted")).select(
        "msg_id", "user_name", "team", "score", "ts", "publish_time", "window_start")


def top_teams_per_hour(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k best teams of each hour of the live leaderboard."""
    totals = leaderboard_team_scores(spark, base_dir)
    return top_k_per_group(totals, ["window_start"],
                           [F.col("total_score").desc(), F.col("team").asc()], k).select(
        "window_start", F.col("rank").cast("int"), "team", "total_score")


def top_users_overall(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k users with the highest all-time totals."""
    totals = leaderboard_user_scores(spark, base_dir)
    return top_k(totals, [F.col("total_score").desc(), F.col("user_name").asc()], k).select(
        F.col("rank").cast("int"), "user_name", "total_score")


def clean_team_score(spark: SparkSession, base_dir: str, disorder: str = "0 minutes",
                     weight: float = ev.DEFAULT_OUTLIER_WEIGHT,
                     observation: Observation | None = None) -> DataFrame:
    """Hourly team totals without each hour's outliers, each window decided
    once when it closes."""
    counted = msg.closed_window_events(_events(spark, base_dir), ev.HOUR, disorder)
    return ev.clean_team_totals(counted.drop("window_start"), ev.HOUR, weight, observation).select(
        "team", "window_start", "total_score")


def live_outlier_alerts(spark: SparkSession, base_dir: str,
                        weight: float = ev.DEFAULT_OUTLIER_WEIGHT) -> DataFrame:
    """Outlier users per closed hourly window with how many teams they
    scored for."""
    counted = msg.closed_window_events(_events(spark, base_dir), ev.HOUR)
    wut = ev.sum_score("window_start", "user_name", "team", events=counted, count_name=None)
    totals = wut.groupBy("window_start", "user_name").agg(
        F.sum("total_score").alias("total_score"), F.count(F.lit(1)).alias("teams"))
    return ev.flag_outliers(totals, weight).select(
        "window_start", "user_name", "total_score", "mean_total", "teams")


def _live_sessions(spark: SparkSession, base_dir: str, gap_minutes: float) -> DataFrame:
    counted = msg.session_counted_events(_events(spark, base_dir), gap_minutes, SESSION_WINDOW)
    return sessions_by_end_window(sessions(counted, "user_name", "ts", gap_minutes, score=None),
                                  SESSION_WINDOW)


def mean_session_length(spark: SparkSession, base_dir: str,
                        gap_minutes: float = DEFAULT_GAP_MINUTES,
                        table: str | None = None) -> DataFrame:
    """Mean whole-minute session length per half-hour of session end; with
    ``table`` the rows are also appended there with their processing time
    (table ``game_stats_sessions``)."""
    out = _live_sessions(spark, base_dir, gap_minutes).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("minutes").cast("double")).alias("mean_duration"))
    if table:
        (out.withColumn("processing_time", F.current_timestamp())
         .write.mode("append").parquet(table))
    return out


def session_length_quantiles(spark: SparkSession, base_dir: str,
                             gap_minutes: float = DEFAULT_GAP_MINUTES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of session minutes per
    half-hour of session end."""
    return _live_sessions(spark, base_dir, gap_minutes).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("minutes", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("minutes", 0.9, accuracy).cast("int").alias("p90"))


def _ordered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid messages with their arrival position ``pos``; a
    redelivery keeps the position of its first copy."""
    raw = with_arrival_position(read_table(spark, base_dir, TABLE), "pos")
    return msg.message_events(raw, order="pos")


def team_milestones(spark: SparkSession, base_dir: str,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each time a team's running total, in arrival order, reaches a new
    multiple of ``threshold``."""
    ev = materialize(_ordered_events(spark, base_dir).select("team", "pos", "score"))
    return threshold_crossings(ev, ["team"], "pos", threshold=threshold)


def windowed_team_milestones(spark: SparkSession, base_dir: str,
                             threshold: int = DEFAULT_THRESHOLD,
                             lateness: str = msg.DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Threshold crossings of running totals that restart every hour."""
    b = msg.with_lateness_bound(_ordered_events(spark, base_dir), ev.HOUR, lateness)
    counted = materialize(b.where("counted").select("team", "window_start", "pos", "score"))
    return threshold_crossings(counted, ["team", "window_start"], "pos", threshold=threshold)


def late_message_replay(spark: SparkSession, base_dir: str,
                        lateness: str = msg.DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Per team and hour: the live total, what the messages that came too
    late would add, and the total with them folded back in; for choosing
    the allowed lateness and for reprocessing dropped messages."""
    b = msg.with_lateness_bound(_events(spark, base_dir), ev.HOUR, lateness)
    s = F.col("score").cast("long")
    return b.groupBy("team", "window_start").agg(
        F.coalesce(F.sum(F.when(F.col("counted"), s)), F.lit(0)).cast("long").alias("live_total"),
        F.coalesce(F.sum(F.when(~F.col("counted"), s)), F.lit(0)).cast("long").alias("late_total"),
        F.sum(s).alias("complete_total"),
        F.count_if(~F.col("counted")).alias("late_messages"))
