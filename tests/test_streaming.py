"""Streaming jobs on topic folders written one file per micro-batch."""

import datetime as dt
import logging
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tally.operators.quality import multiset_difference
from tally.plans import live
from tally.streaming import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
_seq = [0]


def _msg(user, team, score, event_min, publish_min, msg_id=None):
    """A game message: event time and arrival in minutes after T0."""
    ev = T0 + dt.timedelta(minutes=event_min)
    ms = int(ev.timestamp() * 1000)
    _seq[0] += 1
    return {"msg_id": msg_id or f"m{_seq[0]:06d}",
            "publish_time": T0 + dt.timedelta(minutes=publish_min),
            "ts_attr": str(ms), "payload": f"{user},{team},{score},{ms},x"}


def _write_batches(batches, table="score_messages"):
    base = tempfile.mkdtemp(prefix="tally-topic-")
    folder = os.path.join(base, table)
    os.makedirs(folder)
    add_batches(folder, batches, 0)
    return base, folder


def add_batches(folder, batches, start):
    schema = pa.schema([("msg_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                        ("ts_attr", pa.string()), ("payload", pa.string())])
    for i, rows in enumerate(batches, start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


# Navy and sky play for blue, scarlet for red.
SCRIPT = [
    [_msg("navy", "blue", 3, 3, 5), _msg("sky", "blue", 5, 4, 5), _msg("scarlet", "red", 4, 2, 5)],
    [_msg("navy", "blue", 2, 20, 30)],
    [_msg("sky", "blue", 7, 50, 70), _msg("scarlet", "red", 1, 65, 70)],
    [_msg("navy", "blue", 9, 40, 210), _msg("scarlet", "red", 2, 200, 210)],
    [_msg("scarlet", "red", 1, 300, 400)],
]


def test_team_panes_early_on_time_late(spark):
    base, _ = _write_batches(SCRIPT)
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_team_panes(spark, base, job_path=job, max_files_per_trigger=1)
    rows = {(r.team, r.total_score, r.timing) for r in got.collect()
            if r.window_start.replace(tzinfo=None) == T0.replace(tzinfo=None)}
    # blue: 3 + 5 + 2 on time, 7 arrives after the window end (counted, late),
    # 9 arrives after end + lateness (dropped); red: 4 on time.
    assert rows == {("blue", 17, "LATE"), ("red", 4, "ON_TIME")}
    panes = jobs.runner.read_batches(spark, f"{job}/table")
    timings = {r.timing for r in panes.where("team = 'blue'").collect()}
    assert "EARLY" in timings
    batch = live.leaderboard_team_scores(spark, base)
    closed = "window_start < timestamp'2024-01-01 02:00:00'"
    assert multiset_difference(got.where(closed), batch.where(closed)).count() == 0


def test_older_arrivals_in_a_later_batch_still_count(spark):
    rows = [[_msg("navy", "blue", 5500, 3, 5)], [_msg("scarlet", "red", 1, 395, 400)],
            [_msg("sky", "blue", 4500, 40, 50)], [_msg("sky", "blue", 5000, 50, 100)]]
    base, _ = _write_batches(rows)
    job = tempfile.mkdtemp(prefix="tally-job-")
    panes = jobs.run_team_panes(spark, base, job_path=job, max_files_per_trigger=1)
    assert multiset_difference(panes.where("team = 'blue'"),
                               live.leaderboard_team_scores(spark, base).where("team = 'blue'")).count() == 0
    seqs = jobs.runner.read_batches(spark, f"{job}/table").where("team = 'blue'").orderBy("pane_seq")
    assert [r.total_score for r in seqs.collect()][-2:] == [10_000, 15_000]
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_team_milestones(spark, base, job_path=job, windowed=True, max_files_per_trigger=1)
    assert sorted((r.team, r.crossing_seq, r.total_score) for r in got.collect()) == [
        ("blue", 1, 5500), ("blue", 2, 10_000), ("blue", 3, 15_000)]


def test_team_panes_resume_after_stop(spark):
    base, folder = _write_batches(SCRIPT[:2])
    job = tempfile.mkdtemp(prefix="tally-job-")
    jobs.run_team_panes(spark, base, job_path=job, max_files_per_trigger=1)
    add_batches(folder, SCRIPT[2:], 2)
    got = jobs.run_team_panes(spark, base, job_path=job, max_files_per_trigger=1)
    rows = {(r.team, r.total_score, r.timing) for r in got.collect()
            if r.window_start.replace(tzinfo=None) == T0.replace(tzinfo=None)}
    assert rows == {("blue", 17, "LATE"), ("red", 4, "ON_TIME")}


def test_dedupe_is_exactly_once_across_restarts(spark):
    a = _msg("navy", "blue", 3, 3, 5, "dup-1")
    batches = [[a, _msg("sky", "blue", 1, 4, 5)], [a, _msg("sky", "blue", 2, 6, 7)]]
    base, folder = _write_batches(batches)
    job = tempfile.mkdtemp(prefix="tally-job-")
    first = jobs.run_dedupe_messages(spark, base, job_path=job).count()
    again = jobs.run_dedupe_messages(spark, base, job_path=job).count()
    assert first == again == 3
    add_batches(folder, [[a, _msg("navy", "blue", 1, 8, 9)]], 2)
    assert jobs.run_dedupe_messages(spark, base, job_path=job).count() == 4


def test_stream_milestones_equal_batch(spark):
    rows = [[_msg("p", "red", s, i, i) for i, s in enumerate([60, 50, 3000, 2000, -10, 10, 4999])],
            [_msg("q", "blue", 2600, 30, 30), _msg("q", "blue", 2600, 31, 31),
             _msg("p", "red", 1, 32, 32)]]
    base, _ = _write_batches(rows)
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_team_milestones(spark, base, job_path=job, max_files_per_trigger=1)
    want = live.team_milestones(spark, base)
    assert multiset_difference(got.select(*want.columns), want).count() == 0
    assert sorted((r.team, r.crossing_seq, r.total_score) for r in want.collect()) == [
        ("blue", 1, 5200), ("red", 1, 5110), ("red", 2, 10109)]


def test_stream_user_totals(spark):
    base, _ = _write_batches([[_msg("a", "x", 3, 0, 1), _msg("b", "x", 4, 0, 1)],
                              [_msg("a", "y", -1, 2, 900)]])
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = {(r.user_name, r.total_score) for r in jobs.run_user_totals(spark, base, job_path=job).collect()}
    assert got == {("a", 2), ("b", 4)}


def test_clean_team_score_stream_equals_batch(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_clean_team_score(spark, base, job_path=job)
    want = live.clean_team_score(spark, base)
    assert multiset_difference(got, want.select(got.columns)).count() == 0


def test_player_status_replay_leaves_table_unchanged(spark):
    from tally.plans import records
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job = tempfile.mkdtemp(prefix="tally-job-")
    first = jobs.run_player_status(spark, base, job_path=job)
    want = records.player_status_latest(spark, base)
    assert multiset_difference(first, want).count() == 0
    again = jobs.run_player_status(spark, base, job_path=job)
    assert multiset_difference(again, want).count() == 0


def _text_batches(batches):
    base = tempfile.mkdtemp(prefix="tally-topic-")
    folder = os.path.join(base, "text_messages")
    os.makedirs(folder)
    schema = pa.schema([("msg_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                        ("data", pa.string())])
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(
            [{"msg_id": m, "publish_time": T0 + dt.timedelta(minutes=t), "data": d}
             for m, t, d in rows], schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return base


def test_stream_word_counts_emit_closed_windows_once(spark):
    from tally.plans import text
    # Short messages (made up for the test); m2 is delivered twice.
    batches = [[("m1", 1, "the cat"), ("m2", 2, "the dog")],
               [("m2", 2, "the dog"), ("m3", 6, "a cat")],
               [("m4", 50, "later words")]]
    base = _text_batches(batches)
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_text_window_counts(spark, base, job_path=job, finish=False)
    rows = sorted((r.window_start.minute, r.word, r["count"]) for r in got.collect())
    # Windows 0-5 and 5-10 are closed once arrivals pass their end plus 30
    # minutes; the window of minute 50 is still open.
    assert rows == [(0, "cat", 1), (0, "dog", 1), (0, "the", 2), (5, "a", 1), (5, "cat", 1)]
    for _ in range(2):
        got = jobs.run_text_window_counts(spark, base, job_path=job)
        want = text.streaming_word_count(spark, base)
        assert multiset_difference(got.select(*want.columns), want).count() == 0
    assert any(n.startswith("window=") for n in os.listdir(os.path.join(job, "files")))


def test_stream_parse_quarantines_rejects(spark):
    bad = _msg("x", "y", 1, 1, 1)
    bad["payload"] = "only,two"
    base, _ = _write_batches([[bad, _msg("a", "b", 2, 1, 1)], [_msg("c", "d", 3, 2, 2)]])
    job = tempfile.mkdtemp(prefix="tally-job-")
    ok = jobs.run_parse_messages(spark, base, job_path=job)
    assert sorted(r.user_name for r in ok.collect()) == ["a", "c"]
    q = jobs.runner.read_batches(spark, f"{job}/quarantine").collect()
    assert [(r.msg_id, r.reason) for r in q] == [(bad["msg_id"], "too_few_fields")]


def test_stream_session_means_equal_batch(spark):
    # One user's bursts spread over micro-batches, one late arrival that
    # still counts and one that comes too late for its half-hour.
    rows = [[_msg("u", "t", 1, 0, 1), _msg("u", "t", 1, 3, 4), _msg("v", "t", 1, 2, 4)],
            [_msg("u", "t", 1, 7, 8), _msg("u", "t", 1, 20, 21)],
            [_msg("v", "t", 1, 6, 25), _msg("v", "t", 1, 12, 40)],
            [_msg("w", "t", 1, 200, 201)]]
    base, _ = _write_batches(rows)
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_session_lengths(spark, base, job_path=job)
    want = live.mean_session_length(spark, base)
    g = sorted((r.window_start, r.sessions, round(r.mean_duration, 9)) for r in got.collect())
    w = sorted((r.window_start, r.sessions, round(r.mean_duration, 9)) for r in want.collect())
    assert g == w and len(g) == 2


def _closed_once(spark, run, batches):
    """Run a stream over one file at a time, stopping after each; the rows of the
    table so far after every stop."""
    base, folder = _write_batches(batches[:1])
    job = tempfile.mkdtemp(prefix="tally-job-")
    seen = []
    for i in range(1, len(batches) + 1):
        got = run(spark, base, job_path=job, finish=i == len(batches))
        seen.append(sorted(tuple(r) for r in got.collect()))
        if i < len(batches):
            add_batches(folder, batches[i:i + 1], i)
    return base, seen


# Hours and half-hours close between the files; the third file holds messages that
# arrived before some in the second.
DISORDERED = [
    [_msg("navy", "blue", 3, 3, 5), _msg("sky", "blue", 5, 4, 5), _msg("scarlet", "red", 4, 28, 30)],
    [_msg("navy", "blue", 90, 75, 76), _msg("scarlet", "red", 1, 70, 77)],
    [_msg("sky", "blue", 7, 50, 55), _msg("navy", "blue", 2, 58, 59), _msg("navy", "blue", 8, 57, 62)],
    [_msg("scarlet", "red", 2, 200, 201)], [_msg("scarlet", "red", 2, 203, 204)]]


def test_clean_totals_survive_stops_and_disorder(spark):
    base, seen = _closed_once(spark, jobs.run_clean_team_score, DISORDERED)
    want = live.clean_team_score(spark, base)
    assert seen[-1] == sorted((r.team, r.window_start, r.total_score) for r in want.collect())
    assert all(set(a) <= set(b) for a, b in zip(seen, seen[1:]))
    assert [len(rows) for rows in seen[:4]] == [0, 0, 0, 4]


def test_session_means_survive_stops_and_disorder(spark):
    base, seen = _closed_once(spark, jobs.run_session_lengths, DISORDERED)
    want = live.mean_session_length(spark, base)
    assert seen[-1] == sorted((r.window_start, r.sessions, r.mean_duration) for r in want.collect())
    assert all(set(a) <= set(b) for a, b in zip(seen, seen[1:]))
    assert len(seen[-2]) >= 3


def test_redelivery_keeps_first_position(spark):
    a = _msg("p", "red", 150, 1, 1, "first")
    rows = [[a, _msg("q", "red", -100, 2, 2), a]]
    base, _ = _write_batches(rows)
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_team_milestones(spark, base, threshold=100, job_path=job)
    assert [(r.team, r.crossing_seq, r.total_score) for r in got.collect()] == [("red", 1, 150)]
    want = live.team_milestones(spark, base, threshold=100)
    assert [(r.team, r.crossing_seq, r.total_score) for r in want.collect()] == [("red", 1, 150)]


def test_stream_alerts_equal_batch(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_live_outlier_alerts(spark, base, job_path=job)
    want = live.live_outlier_alerts(spark, base)
    last = spark.read.parquet(f"{base}/score_messages.parquet").agg({"publish_time": "max"}).first()[0]
    closed = want.where(F.col("window_start") + F.expr("INTERVAL 62 MINUTES") <= F.lit(last))
    assert multiset_difference(got, closed).count() == 0


def test_milestones_resume_after_stop(spark):
    a = _msg("p", "red", 60, 1, 1, "r-1")
    first = [[a, _msg("p", "red", 50, 2, 2)]]
    later = [[a, _msg("q", "red", 100, 3, 3)], [_msg("q", "red", 5, 4, 4)]]
    base, folder = _write_batches(first)
    job = tempfile.mkdtemp(prefix="tally-job-")
    one = jobs.run_team_milestones(spark, base, threshold=100, job_path=job, max_files_per_trigger=1)
    assert [(r.crossing_seq, r.total_score) for r in one.collect()] == [(1, 110)]
    add_batches(folder, later, 1)
    two = jobs.run_team_milestones(spark, base, threshold=100, job_path=job, max_files_per_trigger=1)
    assert sorted((r.crossing_seq, r.total_score) for r in two.collect()) == [(1, 110), (2, 210)]
    want = live.team_milestones(spark, base, threshold=100)
    assert multiset_difference(two, want).count() == 0


def test_windowed_stream_milestones_equal_batch(spark):
    rows = [[_msg("p", "red", 3000, 1, 2), _msg("q", "red", 2500, 5, 6)],
            [_msg("p", "red", 3000, 30, 31), _msg("p", "red", 4000, 70, 71)],
            [_msg("q", "red", 9000, 10, 200), _msg("q", "red", 6000, 80, 200)]]
    base, _ = _write_batches(rows)
    job = tempfile.mkdtemp(prefix="tally-job-")
    got = jobs.run_team_milestones(spark, base, threshold=5000, job_path=job, windowed=True,
                                   max_files_per_trigger=1)
    want = live.windowed_team_milestones(spark, base, threshold=5000)
    assert multiset_difference(got, want).count() == 0
    # 9000 at minute 10 arrives after its window's end plus two hours: dropped.
    assert sorted((r.window_start.hour, r.crossing_seq, r.total_score) for r in want.collect()) == [
        (0, 1, 5500), (1, 1, 10000)]


def test_state_store_milestones_operator(spark):
    from tally.streaming.milestones import team_milestones_stream
    rows = [[_msg("p", "red", 60, 1, 1, "s-1"), _msg("q", "red", 50, 2, 2)],
            [_msg("p", "red", 60, 1, 1, "s-1"), _msg("q", "red", 100, 3, 3)]]
    base, _ = _write_batches(rows)
    job = tempfile.mkdtemp(prefix="tally-job-")
    ev = jobs.valid_event_stream(jobs.message_stream(spark, base, with_position=True,
                                                     max_files_per_trigger=1, dedupe=False))
    q = jobs.runner.start(team_milestones_stream(ev, 100), f"{job}/checkpoint",
                          sink=jobs.runner.batch_writer(f"{job}/table"))
    jobs.runner.drain(q)
    got = sorted((r.crossing_seq, r.total_score) for r in jobs.runner.read_batches(
        spark, f"{job}/table").collect())
    assert got == [(1, 110), (2, 210)]


def test_passthrough_reads_and_counts_each_record_once(spark, tmp_path):
    from tally.sources.tables import read_table_stream
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = spark.read.parquet(f"{base}/kafka_records.parquet").limit(90)
    records.repartition(3).write.parquet(str(tmp_path / "kafka_records"))
    source = lambda: read_table_stream(spark, str(tmp_path), "kafka_records", 1)
    job = str(tmp_path / "job")
    found, read = jobs.run_kafka_passthrough(spark, source(), job)
    assert (found.count(), read) == (90, 90)
    records.limit(7).coalesce(1).write.mode("append").parquet(str(tmp_path / "kafka_records"))
    found, read = jobs.run_kafka_passthrough(spark, source(), job)
    assert (found.count(), read) == (97, 7)


def test_records_are_logged_by_workers_without_logging(capfd):
    from pyspark.sql import Row
    logger = logging.getLogger("tally.records")
    logger.propagate = False
    try:
        jobs._log_records([Row(topic="t", partition=0, offset=5, key=None, value="v")])
    finally:
        logger.propagate = True
        logger.handlers.clear()
        logger.setLevel(logging.NOTSET)
    assert capfd.readouterr().err == "record t/0@5 key=None value='v'\n"


@pytest.mark.parametrize("windowed", [False, True])
def test_milestones_parse_each_message_once(spark, monkeypatch, windowed):
    base, _ = _write_batches(SCRIPT)
    parsed = spark.sparkContext.accumulator(0)

    def counted(payload):
        parsed.add(1)
        return payload

    parse, count = jobs.msg.parse_messages, F.udf(counted, "string").asNondeterministic()
    monkeypatch.setattr(jobs.msg, "parse_messages", lambda m: parse(m.withColumn("payload", count("payload"))))
    assert jobs.run_team_milestones(spark, base, threshold=5, windowed=windowed).count() > 0
    assert parsed.value == spark.read.parquet(f"{base}/score_messages").select("msg_id").distinct().count()
