"""Outliers, sessions and threshold crossings on hand-made rows, and the
crossing job against a brute-force walk over real rows."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from tally.operators import events as ev
from tally.operators.milestones import threshold_crossings
from tally.operators.outliers import iterative_outliers
from tally.operators.sessions import mean_session_minutes, sessions, sessions_by_end_window
from tally.plans import live

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


def test_outliers_exceed_the_weighted_mean(spark):
    # Ten users hold 180 in all: the mean is 18 and the cut-off 45.
    scores = [("crane", 60), ("crane", 30)] + [(f"user{i}", 10) for i in range(9)]
    df = spark.createDataFrame([(u, s, BASE) for u, s in scores], "user_name string, score int, ts timestamp")
    assert [r.user_name for r in ev.flag_outliers(ev.window_user_totals(df)).collect()] == ["crane"]


def test_outlier_needs_strictly_more(spark):
    df = spark.createDataFrame([("a", 5, BASE), ("b", 1, BASE), ("c", 1, BASE), ("d", 1, BASE)],
                               "user_name string, score int, ts timestamp")
    assert ev.flag_outliers(ev.window_user_totals(df)).count() == 0


def test_clean_team_totals_example(spark):
    rows = [("bot", "red", 100), ("a", "red", 1), ("b", "blue", 2), ("c", "blue", 3)]
    df = spark.createDataFrame([(u, t, s, BASE) for u, t, s in rows],
                               "user_name string, team string, score int, ts timestamp")
    got = {(r.team, r.total_score) for r in ev.clean_team_totals(df).collect()}
    assert got == {("red", 1), ("blue", 5)}


def _brute_iterative(totals: pd.DataFrame, w: float):
    out = []
    for win, g in totals.groupby("window_start"):
        left = g.copy()
        rnd = 0
        while len(left):
            rnd += 1
            m = left.total_score.mean()
            hit = left[left.total_score > m * w]
            if hit.empty:
                break
            out += [(win, u, t, rnd, m) for u, t in zip(hit.user_name, hit.total_score)]
            left = left[~left.user_name.isin(hit.user_name)]
    return sorted((pd.Timestamp(a), b, int(c), d, round(e, 6)) for a, b, c, d, e in out)


def test_iterative_outliers_match_brute_force(spark):
    rows = [("w1", "bot", 1000), ("w1", "big", 300)] + [("w1", f"u{i}", 10 + i) for i in range(20)]
    rows += [("w2", "solo", 50)]
    rows += [("w3", "a", 10), ("w3", "b", 10)]
    win = {"w1": BASE, "w2": _at(60), "w3": _at(120)}
    df = spark.createDataFrame([(win[w], u, t) for w, u, t in rows],
                               "window_start timestamp, user_name string, total_score bigint")
    got = sorted((r.user_name, r.total_score, r["round"], round(r.mean_total, 6))
                 for r in iterative_outliers(df).collect())
    want = sorted(w[1:] for w in _brute_iterative(df.toPandas(), 2.5))
    assert got == want
    assert {g[0] for g in got} == {"bot", "big"}


def test_session_boundaries(spark):
    ev_rows = [("a", 0), ("a", 2.5), ("b", 25), ("c", 0), ("c", 5)]
    df = spark.createDataFrame([(u, _at(m), 1) for u, m in ev_rows],
                               "user_name string, ts timestamp, score int")
    s = sessions(df)
    got = sorted((r.user_name, r.minutes, r.events) for r in s.collect())
    assert got == [("a", 7, 2), ("b", 5, 1), ("c", 5, 1), ("c", 5, 1)]
    m = mean_session_minutes(s, "30 minutes").collect()
    assert len(m) == 1 and m[0].sessions == 4 and abs(m[0].mean_duration - 5.5) < 1e-12
    ends = {r.window_start for r in sessions_by_end_window(s).collect()}
    assert len(ends) == 1


def _crossings(spark, scores, keys=("team",), threshold=100, bucket_rows=2):
    rows = [(k, i, s) for i, (k, s) in enumerate(scores)]
    df = (spark.createDataFrame(rows, "team string, row long, score int")
          .withColumn("pos", F.struct(F.lit("f").alias("file"), F.col("row").alias("row"))))
    out = threshold_crossings(df, list(keys), "pos", threshold=threshold, bucket_rows=bucket_rows)
    return sorted((r.team, r.crossing_seq, r.total_score) for r in out.collect())


def test_crossings_of_one_and_two_teams(spark):
    # Running totals 40, 110, 125, 305.
    assert _crossings(spark, [("oak", 40), ("oak", 70), ("oak", 15), ("oak", 180)]) == [
        ("oak", 1, 110), ("oak", 2, 305)]
    mixed = [("oak", 30), ("elm", 120), ("oak", 90), ("elm", 60), ("elm", 30)]
    assert _crossings(spark, mixed) == [("elm", 1, 120), ("elm", 2, 210), ("oak", 1, 120)]
    # A total that falls back below a multiple reaches it again.
    assert _crossings(spark, [("oak", 130), ("oak", -60), ("oak", 45)]) == [("oak", 1, 130), ("oak", 2, 115)]


def _trunc(v: int, t: int) -> int:
    return -((-v) // t) if v < 0 else v // t


def _brute_crossings(events: pd.DataFrame, threshold: int):
    out = []
    for team, g in events.sort_values("order").groupby("team", sort=False):
        total = n = 0
        for s in g.score:
            old, total = total, total + int(s)
            if _trunc(old, threshold) < _trunc(total, threshold):
                n += 1
                out.append((team, n, total))
    return sorted(out)


def test_team_milestones_match_brute_force(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ev_df = live._ordered_events(spark, base).select(
        "team", "score", F.col("pos.file").alias("f"), F.col("pos.row").alias("order")).toPandas()
    want = _brute_crossings(ev_df, 5000)
    got = sorted((r.team, r.crossing_seq, r.total_score)
                 for r in live.team_milestones(spark, base).collect())
    assert got == want and len(got) > 0


def test_sessions_merge_across_bucket_edges(spark):
    # Every 4 minutes for three hours: one session although it spans many
    # one-hour buckets; then a pause of exactly one gap starts a new one.
    times = [i * 4 for i in range(46)] + [180 + 5]
    df = spark.createDataFrame([("r", _at(m), 1) for m in times],
                               "user_name string, ts timestamp, score int")
    got = sorted((r.events, r.minutes, r.total_score)
                 for r in sessions(df, bucket="1 hour").collect())
    assert got == [(1, 5, 1), (46, 185, 46)]
    same = sorted((r.events, r.minutes) for r in sessions(df, bucket="7 minutes").collect())
    assert same == [(1, 5), (46, 185)]


def test_windowed_milestones_match_brute_force(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ev_df = live._ordered_events(spark, base).select(
        "team", "score", "ts", "publish_time",
        F.col("pos.file").alias("f"), F.col("pos.row").alias("order")).toPandas()
    hour = pd.Timedelta(hours=1)
    ev_df["window_start"] = ev_df.ts.dt.floor("h")
    ev_df = ev_df[ev_df.publish_time < ev_df.window_start + hour + pd.Timedelta(minutes=120)]
    want = []
    for (team, w), g in ev_df.sort_values("order").groupby(["team", "window_start"], sort=False):
        total = n = 0
        for s in g.score:
            old, total = total, total + int(s)
            if _trunc(old, 5000) < _trunc(total, 5000):
                n += 1
                want.append((team, pd.Timestamp(w), n, total))
    got = [(r.team, pd.Timestamp(r.window_start), r.crossing_seq, r.total_score)
           for r in live.windowed_team_milestones(spark, base).collect()]
    assert sorted(got) == sorted(want)
