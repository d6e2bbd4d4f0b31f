"""Jobs over the archived game logs (table ``score_log``: one row per
physical line, ``log_file, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.functions.parsing import EVENT_ZONE
from tally.functions.text import is_blank
from tally.functions.time import format_local, local_date
from tally.operators import events as ev
from tally.operators.outliers import iterative_outliers
from tally.operators.sessions import DEFAULT_GAP_MINUTES, session_summary, sessions
from tally.sinks.text import labelled_line, read_window_lines, write_text, write_windowed_text
from tally.sources.tables import read_table, read_text_lines, spread

TABLE = "score_log"


def _events(spark: SparkSession, base_dir: str, observation: Observation | None = None) -> DataFrame:
    return ev.score_log_events(spread(read_table(spark, base_dir, TABLE)), observation)


def parse_score_lines(spark: SparkSession, base_dir: str,
                      observation: Observation | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Typed events of every valid log line; rejected lines are counted in
    ``observation`` (metric ``rejected``) and, with ``quarantine_path``,
    written there with file, line number and reason."""
    if quarantine_path:
        write_rejects(spark, base_dir, quarantine_path)
    return _events(spark, base_dir, observation)


def write_rejects(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the rejected log lines with their reason to ``path`` (the
    quarantine table)."""
    parse_errors(spark, base_dir).write.mode("overwrite").parquet(path)


def parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected log lines with the first reason each fails."""
    return ev.score_log_rejects(spread(read_table(spark, base_dir, TABLE)))


def user_score(spark: SparkSession, base_dir: str, output: str | None = None,
               observation: Observation | None = None,
               quarantine_path: str | None = None) -> DataFrame:
    """Total score per user over all valid lines; with ``output`` the rows
    are also written as ``user: NAME, total_score: N`` text lines, with
    ``quarantine_path`` rejected lines are written there, and
    ``observation`` counts them (metric ``rejected``)."""
    if quarantine_path:
        write_rejects(spark, base_dir, quarantine_path)
    totals = ev.sum_per_key(_events(spark, base_dir, observation), "user_name")
    if output:
        write_text(render_user_score(totals), output)
    return totals


def render_user_score(totals: DataFrame) -> DataFrame:
    return totals.select(labelled_line([("user", "user_name"),
                                        ("total_score", "total_score")]).alias("value"))


def team_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total score and valid line count per team."""
    return ev.sum_score("team", events=_events(spark, base_dir))


def filter_time_range(spark: SparkSession, base_dir: str,
                      start_min: str = ev.DEFAULT_START_MIN,
                      stop_min: str = ev.DEFAULT_STOP_MIN) -> DataFrame:
    """Valid events strictly between two Los Angeles local minutes."""
    return (ev.filter_time_range(_events(spark, base_dir), start_min, stop_min)
            .select("log_file", "line_no", "user_name", "team", "score", "ts_ms"))


def hourly_team_score(spark: SparkSession, base_dir: str,
                      start_min: str = ev.DEFAULT_START_MIN,
                      stop_min: str = ev.DEFAULT_STOP_MIN,
                      window: str = ev.HOUR, output: str | None = None) -> DataFrame:
    """Team totals per event-time window within a local-time range; with
    ``output`` also written as labelled text in Los Angeles time."""
    kept = ev.filter_time_range(_events(spark, base_dir), start_min, stop_min)
    totals = ev.sum_score("window_start", "team", events=ev.with_window(kept, window),
                          count_name=None)
    if output:
        write_text(render_hourly_team_score(totals), output, num_shards=3)
    return totals.select("window_start", "team", "total_score")


def render_hourly_team_score(totals: DataFrame) -> DataFrame:
    return totals.select(hourly_team_line().alias("value"))


def hourly_team_line() -> Column:
    return labelled_line([("team", "team"), ("total_score", "total_score"),
                          ("window_start", format_local(F.col("window_start"), EVENT_ZONE))])


def hourly_user_totals(spark: SparkSession, base_dir: str, window: str = ev.HOUR) -> DataFrame:
    """Score total and event count per user and window."""
    return ev.window_user_totals(_events(spark, base_dir), window)


def hourly_mean_user_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and their mean total per window."""
    return ev.window_means(hourly_user_totals(spark, base_dir))


def hourly_outlier_users(spark: SparkSession, base_dir: str,
                         weight: float = ev.DEFAULT_OUTLIER_WEIGHT,
                         observation: Observation | None = None) -> DataFrame:
    """Users whose window total exceeds ``weight`` times the window mean;
    ``observation`` receives ``flagged_user_windows``."""
    flagged = ev.flag_outliers(hourly_user_totals(spark, base_dir), weight).select(
        "window_start", "user_name", "total_score", "mean_total")
    if observation is not None:
        flagged = flagged.observe(observation, F.count(F.lit(1)).alias("flagged_user_windows"))
    return flagged


def outlier_counts(spark: SparkSession, base_dir: str,
                   weight: float = ev.DEFAULT_OUTLIER_WEIGHT) -> DataFrame:
    """Users and flagged users per window."""
    return ev.outlier_counts(hourly_user_totals(spark, base_dir), weight)


def clean_hourly_team_score(spark: SparkSession, base_dir: str,
                            weight: float = ev.DEFAULT_OUTLIER_WEIGHT) -> DataFrame:
    """Hourly team totals without the events of each hour's outliers."""
    return ev.clean_team_totals(_events(spark, base_dir), ev.HOUR, weight)


def iterative_outlier_removal(spark: SparkSession, base_dir: str,
                              weight: float = ev.DEFAULT_OUTLIER_WEIGHT) -> DataFrame:
    """Outliers found round after round until a round flags nobody."""
    totals = hourly_user_totals(spark, base_dir).select("window_start", "user_name", "total_score")
    return iterative_outliers(totals, weight)


def user_sessions(spark: SparkSession, base_dir: str,
                  gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Play sessions per user with their length in whole minutes."""
    return sessions(_events(spark, base_dir), "user_name", "ts", gap_minutes)


def user_session_summary(spark: SparkSession, base_dir: str,
                         gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Session count and lengths per user."""
    return session_summary(user_sessions(spark, base_dir, gap_minutes))


def team_score_local_day(spark: SparkSession, base_dir: str, zone: str = EVENT_ZONE) -> DataFrame:
    """Team totals per Los Angeles calendar day (one day lasts 25 hours when
    clocks go back)."""
    d = _events(spark, base_dir).withColumn("local_date", local_date(F.col("ts"), zone))
    return ev.sum_score("team", "local_date", events=d)


def approx_user_total_quantiles(spark: SparkSession, base_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Per window: user count and approximate median and 99th percentile of
    user totals (rank error at most 1/accuracy of the users)."""
    totals = hourly_user_totals(spark, base_dir)
    return totals.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("total_score", 0.5, accuracy).alias("p50"),
        F.percentile_approx("total_score", 0.99, accuracy).alias("p99"))


def log_quality_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file: lines, blanks, rejects, valid events, time span and the
    smallest other file with the identical ordered sequence of lines.

    Files are compared by a 128-bit fingerprint of their ordered lines (two
    64-bit hashes of each line combined with its line number, summed), so no
    file's lines are ever gathered in one place.  Fingerprint matches are
    then confirmed line by line with a join on (fingerprint, line_no).
    """
    raw = spread(read_table(spark, base_dir, TABLE))
    parsed = ev.parse_events(raw, "line")
    per_file = parsed.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(F.col("line"))).alias("blank"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
        F.min(F.when(F.col("reject_reason").isNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("reject_reason").isNull(), F.col("ts"))).alias("last_ts"))
    return per_file.join(duplicate_files(raw), "log_file", "left").select(
        "log_file", "lines", "blank", "rejected", "valid", "first_ts", "last_ts", "duplicate_of")


def duplicate_files(raw: DataFrame) -> DataFrame:
    """``log_file, duplicate_of`` for files whose ordered lines equal those of
    another file; ``duplicate_of`` is the smallest such other file.

    Files are grouped by an order-sensitive fingerprint; within a group every
    file is compared with one other file only (the group's smallest name,
    or the second smallest for that file itself), so a group of many copies
    costs one line-by-line join per file, never one per pair.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    prints = raw.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
        F.sum(h1).alias("f1"), F.sum(h2).alias("f2"))
    fp = ["n", "lo", "hi", "f1", "f2"]
    first = prints.groupBy(*fp).agg(F.min("log_file").alias("m1"), F.count(F.lit(1)).alias("k"))
    grouped = prints.join(first.where(F.col("k") > 1), fp)
    second = (grouped.where(F.col("log_file") != F.col("m1")).groupBy(*fp)
              .agg(F.min("log_file").alias("m2")))
    cand = (grouped.join(second, fp)
            .select("log_file", "n", F.when(F.col("log_file") == F.col("m1"), F.col("m2"))
                    .otherwise(F.col("m1")).alias("other")))
    la = raw.select("log_file", "line_no", F.col("line").alias("la"))
    lb = raw.select(F.col("log_file").alias("other"), "line_no", F.col("line").alias("lb"))
    confirmed = (cand.join(la, "log_file").join(lb, ["other", "line_no"])
                 .groupBy("log_file", "other", "n")
                 .agg(F.count_if(F.col("la") == F.col("lb")).alias("same"))
                 .where(F.col("same") == F.col("n")))
    return confirmed.select("log_file", F.col("other").alias("duplicate_of"))


def write_labelled_text(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write user totals as ``user: NAME, total_score: N`` lines and return
    the lines as read back from the files."""
    from tally.session import job_dir
    path = output or job_dir(spark, "labelled_text")
    write_text(render_user_score(ev.sum_per_key(_events(spark, base_dir), "user_name")), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def hourly_score_files(spark: SparkSession, input: str | list[str], output: str | None = None,
                       start_min: str = ev.DEFAULT_START_MIN, stop_min: str = ev.DEFAULT_STOP_MIN,
                       window: str = ev.HOUR, num_shards: int = 3,
                       observation: Observation | None = None) -> DataFrame:
    """Turn game log files into text files of team totals, one file set of
    ``num_shards`` files per window, and return the lines as read back.

    ``input`` is a path or glob, or several, of UTF-8 event lines ended by a line
    feed, a carriage return or both.  Each total becomes a line ``team: T,
    total_score: N, window_start: S`` in Los Angeles time.  ``observation``
    receives the number of ``rows`` and of those ``rejected``.  Running again with
    the same ``output`` (by default a fresh job folder) replaces each window's files.
    """
    from tally.functions.time import duration_micros
    from tally.session import job_dir
    path = output or job_dir(spark, "hourly_score_files")
    events, _ = ev.split_valid(ev.parse_events(read_text_lines(spark, input), "value"), observation)
    totals = ev.sum_per_key(ev.with_window(ev.filter_time_range(events, start_min, stop_min), window),
                            "team", "window_start")
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(duration_micros(window)))
    lines = totals.select("window_start", end.alias("window_end"), hourly_team_line().alias("value"))
    write_windowed_text(lines, path, num_shards)
    return read_window_lines(spark, path).select("window_start", "window_end", "shard", "line")


def load_score_archive(spark: SparkSession, base_dir: str, table: str | None = None,
                       batches: list[list[str]] | None = None) -> DataFrame:
    """Load log files into a typed event table partitioned by ``event_date``,
    once per file name, with rejected lines in a quarantine table.

    ``batches`` lists the file names offered in each load (default: every
    file, offered once per date folder); a file already committed is
    skipped.  Returns the committed table.
    """
    from tally.session import job_dir
    from tally.sinks import tables as tb
    from tally.functions.time import utc_date
    path = table or job_dir(spark, "score_archive")
    raw = spread(read_table(spark, base_dir, TABLE))
    if batches is None:
        batches = _date_batches(raw)
    for files in batches:
        offered = spark.createDataFrame([(f,) for f in files], "source string")
        fresh = tb.new_sources(spark, path, offered)
        lines = raw.join(F.broadcast(fresh.withColumnRenamed("source", "log_file")), "log_file",
                         "left_semi")
        parsed = ev.parse_events(lines, "line")
        valid = (parsed.where(F.col("reject_reason").isNull())
                 .select("log_file", "line_no", "user_name", "team", "score", "ts")
                 .withColumn("event_date", utc_date(F.col("ts"))))
        rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
            "log_file", "line_no", "line", F.col("reject_reason").alias("reason"))
        tb.append_once(spark, path, valid, fresh, ["event_date"], {"quarantine": rejects})
    return tb.read_committed(spark, path).select(
        "log_file", "line_no", "user_name", "team", "score", "ts", "event_date")


def _date_batches(raw: DataFrame) -> list[list[str]]:
    # File names only (one per file), grouped by their date folder.
    names = [r[0] for r in raw.select("log_file").distinct().collect()]
    by_dir: dict[str, list[str]] = {}
    for n in sorted(names):
        by_dir.setdefault(n.rsplit("/", 1)[0], []).append(n)
    return list(by_dir.values())


def user_totals_incremental(spark: SparkSession, base_dir: str, table: str | None = None,
                            batches: list[list[str]] | None = None) -> DataFrame:
    """Keep per-user totals up to date as batches of log files arrive.

    Each batch's per-user partial totals are appended once per file name
    (committed like ``load_score_archive``); the table is the merge of the
    committed partials by user: summed totals and counts, latest event time.
    """
    from tally.session import job_dir
    from tally.sinks import tables as tb
    path = table or job_dir(spark, "user_totals")
    raw = spread(read_table(spark, base_dir, TABLE))
    if batches is None:
        batches = _date_batches(raw)
    for files in batches:
        offered = spark.createDataFrame([(f,) for f in files], "source string")
        fresh = tb.new_sources(spark, path, offered)
        lines = raw.join(F.broadcast(fresh.withColumnRenamed("source", "log_file")), "log_file",
                         "left_semi")
        partial = ev.score_log_events(lines).groupBy("user_name").agg(
            F.sum(F.col("score").cast("long")).alias("total_score"),
            F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts"))
        tb.append_once(spark, path, partial, fresh)
    return merged_user_totals(spark, path)


def merged_user_totals(spark: SparkSession, path: str) -> DataFrame:
    """The per-user totals table: committed partial totals merged by user."""
    from tally.sinks import tables as tb
    return tb.read_committed(spark, path).groupBy("user_name").agg(
        F.sum("total_score").alias("total_score"), F.sum("events").alias("events"),
        F.max("last_ts").alias("last_ts"))


# Idle gaps compared by ``session_gap_sensitivity``, in minutes.
GAP_CANDIDATES = (1, 2, 5, 10, 15, 30)


def session_gap_sensitivity(spark: SparkSession, base_dir: str,
                            gaps: tuple[float, ...] = GAP_CANDIDATES) -> DataFrame:
    """How sessions change with the idle gap: per gap, the number of users
    and sessions, the mean session length in whole minutes and the mean
    events per session, over the archived logs.

    The parsed events are kept once in the shared checkpoint folder (two
    narrow columns), and each gap is one sessionization over them.
    """
    from functools import reduce

    from tally.session import materialize
    events = materialize(_events(spark, base_dir).select("user_name", "ts"))
    per_gap = []
    for g in gaps:
        s = sessions(events, "user_name", "ts", g, score=None)
        per_gap.append(s.agg(
            F.count_distinct("user_name").alias("users"),
            F.count(F.lit(1)).alias("sessions"),
            F.avg(F.col("minutes").cast("double")).alias("mean_minutes"),
            F.avg(F.col("events").cast("double")).alias("mean_events"))
            .select(F.lit(float(g)).alias("gap_minutes"), "*"))
    return reduce(lambda a, b: a.unionByName(b), per_gap)
