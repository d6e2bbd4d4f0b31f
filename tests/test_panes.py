"""Panes of the live team leaderboard against the rules applied message by message."""

import os
import subprocess
import sys
import tempfile
from collections import defaultdict

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tally.operators.quality import multiset_difference
from tally.operators.messages import message_events
from tally.plans import live
from tally.streaming import jobs, runner
from tally.streaming.panes import PaneProcessor
from tests.test_streaming import SCRIPT, _msg, _write_batches, add_batches

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _plain_panes(messages):
    """Panes of (arrival, score) messages whose window ends at HOUR."""
    untold, panes, on_time = sorted(messages), [], False
    while True:
        first = untold[0][0] if untold else None
        if first is not None and not on_time and first + 5 * MINUTE < HOUR:
            at, timing = first + 5 * MINUTE, "EARLY"
        elif not on_time and any(t < HOUR for t, _ in messages):
            at, timing, on_time = HOUR, "ON_TIME", True
        elif first is not None:
            at, timing, on_time = min(first + 10 * MINUTE, 3 * HOUR), "LATE", True
        else:
            return panes
        panes.append((len(panes) + 1, timing, at, sum(s for t, s in messages if t < at)))
        untold = [m for m in untold if m[0] >= at]


def _rows(panes):
    return sorted((r.team, r.window_start, r.pane_seq, r.timing, r.at, r.total_score)
                  for r in panes.withColumn("at", F.unix_micros("pane_time")).collect())


def test_history_equals_the_rules(spark, sf):
    panes = jobs.run_team_pane_history(spark, sf)
    windows = defaultdict(list)
    events = message_events(spark.read.parquet(f"{sf}/score_messages.parquet"))
    for r in events.select("team", "score", F.date_trunc("hour", "ts").alias("start"), F.unix_micros("publish_time").alias("at"),
                           F.unix_micros(F.date_trunc("hour", "ts")).alias("zero")).collect():
        if r.at - r.zero < 3 * HOUR:
            windows[r.team, r.start, r.zero].append((r.at - r.zero, r.score))
    want = sorted((team, start, seq, timing, at + zero, total) for (team, start, zero), messages in windows.items()
                  for seq, timing, at, total in _plain_panes(messages))
    assert _rows(panes) == want
    assert {r[3] for r in want} == {"EARLY", "ON_TIME", "LATE"}
    last = jobs.latest_panes(panes)
    assert multiset_difference(last, live.leaderboard_team_scores(spark, sf).select(last.columns)).count() == 0


def test_a_stop_neither_loses_nor_repeats_panes(spark):
    base, folder = _write_batches(SCRIPT)
    want = _rows(jobs.run_team_pane_history(spark, base, max_files_per_trigger=1))
    base, folder = _write_batches(SCRIPT[:2])
    job = tempfile.mkdtemp(prefix="tally-job-")
    jobs.run_team_pane_history(spark, base, job_path=job, finish=False)
    for i in range(2, len(SCRIPT)):
        add_batches(folder, SCRIPT[i:i + 1], i)
        panes = jobs.run_team_pane_history(spark, base, job_path=job, finish=i == len(SCRIPT) - 1)
    assert _rows(panes) == want
    assert [r[2:4] + r[5:] for r in want if r[0] == "blue"] == [
        (1, "EARLY", 8), (2, "EARLY", 10), (3, "ON_TIME", 10), (4, "LATE", 17)]


def test_keeps_running_until_stopped(spark):
    base, folder = _write_batches([[_msg("navy", "blue", 3, 3, 5)]])
    job = tempfile.mkdtemp(prefix="tally-job-")
    query = jobs.run_team_pane_history(spark, base, job_path=job, interval="1 second")
    query.processAllAvailable()
    add_batches(folder, [[_msg("navy", "blue", 4, 15, 20)]], 1)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    panes = jobs.run_team_pane_history(spark, base, job_path=job)
    assert [(r[3], r[5]) for r in _rows(panes)] == [("EARLY", 3), ("EARLY", 7), ("ON_TIME", 7)]


def test_the_processor_loads_where_the_library_is_missing(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    load = "import pickle, sys; print(pickle.load(sys.stdin.buffer).window)"
    out = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(PaneProcessor(HOUR, 0, 1, 1)),
                         cwd=tmp_path, env=env, capture_output=True, check=True)
    assert int(out.stdout) == HOUR


def test_history_needs_no_state_store_setting(spark):
    base, _ = _write_batches(SCRIPT[:2])
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    name = "spark.sql.streaming.stateStore.providerClass"
    with runner.settings(spark, {name: default}):
        assert jobs.run_team_pane_history(spark, base).count() > 0
        assert spark.conf.get(name) == default


def test_state_is_parted_by_the_input_and_not_by_the_session(spark):
    base, _ = _write_batches(SCRIPT[:1])
    job = tempfile.mkdtemp(prefix="tally-job-")
    cores = spark.sparkContext.defaultParallelism
    with runner.settings(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        assert jobs.run_team_pane_history(spark, base, job_path=job).count() > 0
    parts = [name for name in os.listdir(f"{job}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == cores
    assert runner.state_partitions(spark, 100 * cores * runner.STATE_BYTES) == 100 * cores
