"""Streaming jobs over table folders that act as topics.

Each ``run_*`` function builds the stream, runs it to the end of the
available input (``availableNow``) with its checkpoint in ``job_path``, and
returns the job's output table as a batch DataFrame.  Rerunning with the same
``job_path`` resumes from the checkpoint: already processed input is not
read again and committed output is not written twice.  With
``interval`` set, the query keeps running on a processing-time trigger
instead and is returned for the caller to manage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import messages as msg
from tally.operators import text as tx
from tally.session import job_dir, ship_library
from tally.sources import kafka as kf
from tally.functions.time import window_start
from tally.sources.tables import arrival_position, read_table, read_table_stream, table_bytes
from tally.streaming import runner
from tally.streaming.closed_windows import closed_session_means, closed_window_sums
from tally.streaming.panes import latest_panes, team_panes

log = logging.getLogger("tally.streaming")

# How far arrivals may be out of order before a window counts as closed.
ARRIVAL_DELAY = "1 minute"


def _path(spark: SparkSession, name: str, job_path: str | None) -> str:
    return job_path or job_dir(spark, name)


def message_stream(spark: SparkSession, base_dir: str, table: str = "score_messages",
                   with_position: bool = False, max_files_per_trigger: int | None = None,
                   dedupe: bool = True) -> DataFrame:
    """The topic as a stream watermarked on arrival; with ``dedupe`` each
    message once (a stateful consumer may instead recognise copies itself).

    Copies are recognised by id before the watermark applies, so a message that
    arrives in a later batch than newer ones still counts.  The ids stay in the
    state store."""
    s = read_table_stream(spark, base_dir, table, max_files_per_trigger)
    if with_position:
        s = s.withColumn("pos", arrival_position())
    if dedupe:
        s = s.dropDuplicates(["msg_id"])
    return s.withWatermark("publish_time", ARRIVAL_DELAY)


def _run(spark: SparkSession, base_dir: str, path: str, table: str, start, finish: bool, timeout_s: float | None) -> None:
    """Run the query that ``start(clock)`` starts to the end of its input, and with
    ``finish`` once more with a clock that has run on until every window closed."""
    def query():
        return runner.drain(start(runner.clock_stream(spark, f"{path}/clock")), timeout_s)

    query()
    if finish:
        runner.tick(read_table(spark, base_dir, table).agg(F.max("publish_time")), f"{path}/clock")
        query()


def valid_event_stream(messages: DataFrame) -> DataFrame:
    """Valid events of a distinct-message stream, with ``reject_reason``
    dropped."""
    p = msg.parse_messages(messages)
    return p.where(F.col("reject_reason").isNull()).drop("reject_reason")


def run_dedupe_messages(spark: SparkSession, base_dir: str, job_path: str | None = None,
                        timeout_s: float | None = None) -> DataFrame:
    """Land each message of the game topic once in a Parquet table.  The
    file sink commits through its own log, so output is exactly once across
    restarts."""
    path = _path(spark, "dedupe_score_messages", job_path)
    q = runner.start(message_stream(spark, base_dir).select(*msg.MESSAGE_COLUMNS),
                     f"{path}/checkpoint", fmt="parquet", path=f"{path}/table")
    runner.drain(q, timeout_s)
    return spark.read.parquet(f"{path}/table")


def run_parse_messages(spark: SparkSession, base_dir: str, job_path: str | None = None,
                       timeout_s: float | None = None) -> DataFrame:
    """Parse the topic as a stream: valid events to ``events``, rejected
    messages with their reason to ``quarantine``; returns the events.  The
    number of rejected messages of each batch is logged as a metric."""
    path = _path(spark, "parse_score_messages", job_path)
    parsed = msg.parse_messages(message_stream(spark, base_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok = batch.where(F.col("reject_reason").isNull()).select(*msg.EVENT_COLUMNS)
            bad = batch.where(F.col("reject_reason").isNotNull()).select(
                *msg.MESSAGE_COLUMNS, F.col("reject_reason").alias("reason"))
            ok.write.mode("overwrite").parquet(f"{path}/events/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{path}/quarantine/batch_id={batch_id}")
            log.info("batch %d: %d rejected messages", batch_id, bad.count())
        finally:
            batch.unpersist()

    runner.drain(runner.start(parsed, f"{path}/checkpoint", sink=sink), timeout_s)
    return runner.read_batches(spark, f"{path}/events").drop("batch_id")


def run_user_totals(spark: SparkSession, base_dir: str, job_path: str | None = None,
                    interval: str | None = None, timeout_s: float | None = None):
    """All-time user totals in update mode: each trigger appends the totals
    of the users that changed, with their processing time, to table
    ``leaderboard_user``.  No watermark limits the aggregate, so no message
    is ever too late.  Returns the latest total per user."""
    path = _path(spark, "leaderboard_user", job_path)
    ev = valid_event_stream(message_stream(spark, base_dir))
    totals = ev.groupBy("user_name").agg(F.sum(F.col("score").cast("long")).alias("total_score"))
    sink = runner.batch_writer(f"{path}/table")
    q = runner.start(totals, f"{path}/checkpoint", sink=sink, output_mode="update",
                     interval=interval)
    if interval:
        return q
    runner.drain(q, timeout_s)
    rows = runner.read_batches(spark, f"{path}/table")
    return rows.groupBy("user_name").agg(
        F.max_by("total_score", "batch_id").alias("total_score"))


def run_team_pane_history(spark: SparkSession, base_dir: str, job_path: str | None = None,
                          interval: str | None = None, max_files_per_trigger: int | None = None,
                          finish: bool = True, timeout_s: float | None = None):
    """The live team leaderboard: every pane appended, with its processing time,
    to table ``leaderboard_team``.

    Returns the table's panes or, with ``interval``, the query, which then runs
    until it is stopped.  ``finish`` says that the input ends here: the clock runs
    on until all panes are out.  Without it a later run on the same ``job_path``
    goes on as if there had been no stop.
    """
    path = _path(spark, "leaderboard_team", job_path)
    # Input that goes on later may outgrow what is there now.
    ends = finish and not interval
    partitions = runner.state_partitions(spark, table_bytes(spark, base_dir, "score_messages")) if ends else None

    def start(clock: DataFrame):
        messages = read_table_stream(spark, base_dir, "score_messages", max_files_per_trigger).dropDuplicates(["msg_id"])
        return runner.start(team_panes(valid_event_stream(messages), clock, ARRIVAL_DELAY), f"{path}/checkpoint",
                            sink=runner.batch_writer(f"{path}/table"), interval=interval, partitions=partitions)

    if interval:
        return start(runner.clock_stream(spark, f"{path}/clock"))
    _run(spark, base_dir, path, "score_messages", start, finish, timeout_s)
    return runner.read_batches(spark, f"{path}/table").select(
        "team", "window_start", "pane_seq", "timing", "pane_time", "total_score")


def run_team_panes(spark: SparkSession, base_dir: str, job_path: str | None = None,
                   max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """The latest pane per team and window of the live team leaderboard."""
    return latest_panes(run_team_pane_history(spark, base_dir, job_path, None, max_files_per_trigger,
                                              timeout_s=timeout_s))


def run_team_milestones(spark: SparkSession, base_dir: str, threshold: int = 5000,
                        job_path: str | None = None, windowed: bool = False,
                        max_files_per_trigger: int | None = None,
                        timeout_s: float | None = None) -> DataFrame:
    """Threshold crossings as a stream appended to table
    ``leaderboard_team_leader``; running totals survive restarts.

    Team totals run across micro-batches: each batch applies the two-level
    running sum of the batch job to its own messages (so a hot team is
    split over many tasks), starting from the totals and crossing counts the
    previous batch left in the job folder.  Redeliveries are recognised by
    id and arrival time, and a message keeps its first position.  The
    windowed variant keys totals by (team, hourly window) and counts a message
    only if it arrived before window end plus two hours.  Totals are kept for
    every window, because a later batch may hold older arrivals.
    """
    path = _path(spark, "leaderboard_team_leader", job_path)
    src = (read_table_stream(spark, base_dir, "score_messages", max_files_per_trigger)
           .withColumn("pos", arrival_position()))
    q = runner.start(src, f"{path}/checkpoint", sink=_milestone_batches(path, threshold, windowed))
    runner.drain(q, timeout_s)
    return runner.read_batches(spark, f"{path}/table").select(
        *(["team", "window_start"] if windowed else ["team"]), "crossing_seq", "total_score")


def _unseen(messages: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The messages whose id no earlier batch has taken; each batch keeps its
    own ids in a folder, so nothing is rewritten and a replay finds the same."""
    seen = messages.sparkSession.read.schema("msg_id string, batch_id long").parquet(f"{path}/seen")
    return messages.join(seen.where(F.col("batch_id") < batch_id).select("msg_id"), "msg_id", "left_anti")


def _milestone_batches(path: str, threshold: int, windowed: bool = False,
                       lateness: str = msg.DEFAULT_ALLOWED_LATENESS):
    from tally.operators.milestones import threshold_crossings
    keys = ["team", "window_start"] if windowed else ["team"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = runner.latest_batch_before(spark, f"{path}/state", batch_id)
        msgs = batch.select(*msg.MESSAGE_COLUMNS, "pos")
        state = None
        if prev is not None:
            state = spark.read.parquet(f"{path}/state/batch_id={prev}")
            msgs = _unseen(msgs, path, batch_id)
        parsed = msg.parse_messages(msg.distinct_messages(msgs, order="pos"))
        counted = F.col("reject_reason").isNull()
        if windowed:
            parsed = msg.with_lateness_bound(parsed, "1 hour", lateness)
            counted &= F.col("counted")
        # Kept as parsed, for the totals read the events several times.
        firsts = parsed.select("msg_id", *keys, "pos", "score", counted.alias("counts")).persist()
        try:
            events = firsts.where("counts").select(*keys, "pos", "score")
            crossings = threshold_crossings(events, keys, "pos", threshold=threshold,
                                            start=state).persist()
            crossings.withColumn("processing_time", F.current_timestamp()).write.mode(
                "overwrite").parquet(f"{path}/table/batch_id={batch_id}")
            step = events.groupBy(*keys).agg(F.sum(F.col("score").cast("long")).alias("_add")).join(
                crossings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), keys, "full")
            base = state if state is not None else spark.createDataFrame(
                [], ("team string, " + ("window_start timestamp, " if windowed else "")
                     + "start_total bigint, start_crossings bigint"))
            new_state = base.join(step, keys, "full").select(
                *keys,
                (F.coalesce("start_total", F.lit(0)) + F.coalesce("_add", F.lit(0))).alias("start_total"),
                (F.coalesce("start_crossings", F.lit(0)) + F.coalesce("_n", F.lit(0)))
                .cast("long").alias("start_crossings"))
            new_state.write.mode("overwrite").parquet(f"{path}/state/batch_id={batch_id}")
            firsts.select("msg_id").write.mode("overwrite").parquet(f"{path}/seen/batch_id={batch_id}")
        finally:
            firsts.unpersist()

    return sink


def run_text_window_counts(spark: SparkSession, base_dir: str, job_path: str | None = None,
                           window: str = "5 minutes", tolerance: str = "30 minutes",
                           num_shards: int = 1, finish: bool = True, timeout_s: float | None = None) -> DataFrame:
    """Streaming word counts per window of publish time.  Windows are
    emitted once, after arrivals pass their end plus ``tolerance``, and each
    is written as its own file set of ``word: count`` lines; returns the
    counts.  ``finish`` closes the windows that are open at the end of the input;
    without it a later run on the same ``job_path`` goes on with them."""
    from tally.sinks.text import write_windowed_text
    path = _path(spark, "streaming_word_count", job_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{path}/counts/batch_id={batch_id}")
            lines = batch.withColumn("value", F.concat_ws(": ", "word", F.col("count").cast("string")))
            if not lines.isEmpty():
                write_windowed_text(lines, f"{path}/files", num_shards)
        finally:
            batch.unpersist()

    def start(clock: DataFrame):
        texts = runner.add_clock(read_table_stream(spark, base_dir, "text_messages"), clock, "publish_time")
        messages = texts.withWatermark("publish_time", tolerance).dropDuplicates(["msg_id", "publish_time"])
        toks = tx.tokenize(messages.withColumn("_w", F.window("publish_time", window)), "data", ["_w"])
        counts = (toks.groupBy("_w", "word").agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "word", "count"))
        return runner.start(counts, f"{path}/checkpoint", sink=sink)

    _run(spark, base_dir, path, "text_messages", start, finish, timeout_s)
    return runner.read_batches(spark, f"{path}/counts").select("window_start", "word", "count")


def run_kafka_passthrough(spark: SparkSession, source: DataFrame, job_path: str | None = None,
                          timeout_s: float | None = None) -> tuple[DataFrame, int]:
    """Decode and log every record of a record stream (from ``read_kafka``
    or a file stream with the record schema).  Returns the decoded records
    written and the number of records that this run has read.

    Each batch is read from the source once; the log and the number come from
    what was written.  The tasks log to their worker's standard error."""
    path = _path(spark, "kafka_passthrough", job_path)
    ship_library(spark)
    read = 0

    def sink(batch: DataFrame, batch_id: int) -> None:
        nonlocal read
        folder = f"{path}/records/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.schema(batch.schema).parquet(folder)
        written.foreachPartition(_log_records)
        read += written.count()

    runner.drain(runner.start(kf.decode_records(source), f"{path}/checkpoint", sink=sink), timeout_s)
    return runner.read_batches(spark, f"{path}/records").drop("batch_id"), read


def _log_records(rows) -> None:
    logger = logging.getLogger("tally.records")
    if not logger.hasHandlers():
        # A worker starts without any logging set up.
        logger.addHandler(logging.StreamHandler())
        logger.setLevel(logging.INFO)
    for r in rows:
        logger.info("record %s/%s@%s key=%r value=%r", r.topic, r.partition, r.offset, r.key, r.value)


def run_kafka_ingest(spark: SparkSession, source: DataFrame, job_path: str | None = None,
                     timeout_s: float | None = None) -> DataFrame:
    """Land every record once, however old it is: duplicates of (topic,
    partition, offset) are dropped, and the file sink commits exactly once."""
    path = _path(spark, "kafka_ingest", job_path)
    rows = source.dropDuplicates(kf.RECORD_ID)
    q = runner.start(kf.ingest_rows(rows), f"{path}/checkpoint", fmt="parquet", path=f"{path}/table")
    runner.drain(q, timeout_s)
    return spark.read.parquet(f"{path}/table")


def run_clean_team_score(spark: SparkSession, base_dir: str, job_path: str | None = None,
                         disorder: str = "0 minutes", weight: float = 2.5, finish: bool = True,
                         max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Hourly team totals without each hour's outliers, one emission per
    window when it closes.  A message counts if it arrived before its window's
    end plus ``disorder``.  Each micro-batch holds every (user, team) sum of
    the windows that closed in it; the sink flags outliers among them,
    appends clean team totals to ``game_stats_team`` and the flagged users
    to ``alerts``, and logs the number of flagged user-windows.  ``finish``
    closes the windows that are open at the end of the input; without it a later
    run on the same ``job_path`` goes on with them."""
    from tally.operators import events as ev
    path = _path(spark, "game_stats_team", job_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            totals = batch.groupBy("window_start", "user_name").agg(
                F.sum("total_score").alias("total_score"), F.count(F.lit(1)).alias("teams"))
            means = ev.window_means(totals).select("window_start", "mean_total")
            flagged = (totals.join(means, "window_start")
                       .where(F.col("total_score") > F.col("mean_total") * F.lit(weight)))
            kept = batch.join(flagged.select("window_start", "user_name"),
                              ["window_start", "user_name"], "left_anti")
            clean = kept.groupBy("team", "window_start").agg(
                F.sum("total_score").alias("total_score"))
            stamp = F.current_timestamp().alias("processing_time")
            clean.select("*", stamp).write.mode("overwrite").parquet(
                f"{path}/table/batch_id={batch_id}")
            flagged.select("window_start", "user_name", "total_score", "mean_total", "teams",
                           stamp).write.mode("overwrite").parquet(f"{path}/alerts/batch_id={batch_id}")
            log.info("batch %d: flagged user-windows %d", batch_id, flagged.count())
        finally:
            batch.unpersist()

    def start(clock: DataFrame):
        messages = read_table_stream(spark, base_dir, "score_messages", max_files_per_trigger).dropDuplicates(["msg_id"])
        sums = closed_window_sums(valid_event_stream(messages), clock, lateness=disorder)
        return runner.start(sums, f"{path}/checkpoint", sink=sink)

    _run(spark, base_dir, path, "score_messages", start, finish, timeout_s)
    return runner.read_batches(spark, f"{path}/table").select("team", "window_start", "total_score")


def run_player_status(spark: SparkSession, base_dir: str, job_path: str | None = None,
                      timeout_s: float | None = None) -> DataFrame:
    """Keep the current status per player from the status topic.

    Each micro-batch's last applied change per player (a set or a delete,
    in record order) is written under its batch id, replacing that batch's
    earlier attempt; the table is the latest change per player over all
    batches, deletes removing the player, so replaying a batch leaves it
    unchanged."""
    from tally.plans.records import record_stream, status_changes
    path = _path(spark, "player_status", job_path)
    changes = status_changes(record_stream(spark, base_dir), keep_raw=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _merge_status(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge_status(all_rows: DataFrame, batch_id: int) -> None:
        # Values that are not status objects change nothing; undecodable ones
        # are kept aside with their record id.
        (all_rows.where((F.col("kind") == "skip") & ~F.col("_utf8"))
         .select("player", "partition", "offset", "record_time", F.col("_raw").alias("value"))
         .write.mode("overwrite").parquet(f"{path}/quarantine/batch_id={batch_id}"))
        batch = all_rows.where(F.col("kind") != "skip")
        order = F.struct("record_time", "partition", "offset")
        last = batch.groupBy("player").agg(
            F.max_by(F.struct("kind", "status", "status_at", "record_time", "partition", "offset"),
                     order).alias("c"))
        last.select("player", "c.*").write.mode("overwrite").parquet(
            f"{path}/changes/batch_id={batch_id}")

    runner.drain(runner.start(changes, f"{path}/checkpoint", sink=sink), timeout_s)
    return current_status(spark, path)


def current_status(spark: SparkSession, path: str) -> DataFrame:
    """The player status table: latest change per player, deletes applied."""
    rows = runner.read_batches(spark, f"{path}/changes")
    order = F.struct("record_time", "partition", "offset")
    last = rows.groupBy("player").agg(
        F.max_by(F.struct("kind", "status", "status_at", "record_time"), order).alias("c"))
    return last.where(F.col("c.kind") == "set").select(
        "player", F.col("c.status").alias("status"), F.col("c.status_at").alias("status_at"),
        F.col("c.record_time").alias("updated_at"))


def run_windowed_team_milestones(spark: SparkSession, base_dir: str, threshold: int = 5000,
                                 job_path: str | None = None) -> DataFrame:
    """Threshold crossings restarting per team and hourly window, as a
    stateful stream."""
    return run_team_milestones(spark, base_dir, threshold, job_path, windowed=True)


def run_session_lengths(spark: SparkSession, base_dir: str, job_path: str | None = None, finish: bool = True,
                        max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Mean session length per half-hour of session end, as a stream.

    Each half-hour is appended once, with the processing time, to table
    ``game_stats_sessions`` when it closes.  ``finish`` closes those that are open
    at the end of the input; without it a later run on the same ``job_path`` goes
    on with them.
    """
    path = _path(spark, "game_stats_sessions", job_path)

    def start(clock: DataFrame):
        messages = read_table_stream(spark, base_dir, "score_messages", max_files_per_trigger).dropDuplicates(["msg_id"])
        return runner.start(closed_session_means(valid_event_stream(messages), clock), f"{path}/checkpoint",
                            sink=runner.batch_writer(f"{path}/game_stats_sessions"))

    _run(spark, base_dir, path, "score_messages", start, finish, timeout_s)
    return runner.read_batches(spark, f"{path}/game_stats_sessions").select("window_start", "sessions", "mean_duration")


def run_live_outlier_alerts(spark: SparkSession, base_dir: str, job_path: str | None = None,
                            timeout_s: float | None = None) -> DataFrame:
    """Outlier alerts of the live topic, emitted once per window when it
    closes; the same stream also appends the clean team totals.  Returns the
    alerts table."""
    path = _path(spark, "game_stats_team", job_path)
    run_clean_team_score(spark, base_dir, job_path=path, timeout_s=timeout_s)
    return runner.read_batches(spark, f"{path}/alerts").select(
        "window_start", "user_name", "total_score", "mean_total", "teams")
