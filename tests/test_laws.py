"""Estimates within their stated error and laws between jobs, checked
against exact or brute-force computations on the same tables."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tally.operators.quality import expect_rows
from tally.plans import archive, live, text


def _base(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _within(est, exact, rel=0.05, small=40, slack=2):
    return abs(est - exact) <= (slack if exact < small else rel * exact)


def test_approx_active_users(spark):
    for scale in ("sf0.01", "odd"):
        base = _base(scale)
        est = {r.window_start: (r.approx_users, r.events)
               for r in live.approx_hourly_active_users(spark, base).collect()}
        exact = {r.window_start: (r.users, r.events)
                 for r in live.hourly_active_users(spark, base).collect()}
        assert est.keys() == exact.keys()
        for w, (a, n) in est.items():
            assert _within(a, exact[w][0]) and n == exact[w][1]


def test_approx_distinct_words(spark):
    base = _base("sf0.01")
    est = {r.doc_name: r for r in text.approx_distinct_words_per_doc(spark, base).collect()}
    exact = text.word_count_per_doc(spark, base).groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("d"), F.sum("count").alias("t")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert _within(est[r.doc_name].approx_distinct, r.d)
        assert est[r.doc_name].exact_tokens == r.t


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    allowed = max(1, tol * n)
    return lo - allowed <= target <= hi + allowed


def test_quantiles_are_within_rank_error(spark):
    base = _base("sf0.01")
    totals = archive.hourly_user_totals(spark, base).toPandas()
    by_w = totals.groupby("window_start")["total_score"].apply(list).to_dict()
    for r in archive.approx_user_total_quantiles(spark, base).collect():
        vals = by_w[pd.Timestamp(r.window_start)]
        assert r.users == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.99, r.p99)


def test_session_quantiles_are_within_rank_error(spark):
    base = _base("sf0.01")
    sess = live._live_sessions(spark, base, 5).toPandas()
    by_w = sess.groupby("window_start")["minutes"].apply(list).to_dict()
    rows = live.session_length_quantiles(spark, base).collect()
    assert len(rows) == len(by_w)
    for r in rows:
        vals = by_w[pd.Timestamp(r.window_start)]
        assert r.sessions == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def test_top_words_are_exact_top(spark):
    base = _base("sf0.01")
    top = [(r.word, r.approx_count) for r in text.approx_top_words(spark, base).orderBy("rank").collect()]
    exact = sorted(((r.word, r["count"]) for r in text.word_count(spark, base).collect()),
                   key=lambda x: (-x[1], x[0]))[:100]
    assert top == exact


def test_windowed_counts_sum_to_word_counts(spark):
    import datetime as dt
    base = _base("sf0.001")
    lo = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    w = text.windowed_word_count(spark, base, lo, lo + dt.timedelta(hours=1))
    assert w.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).count() == 0
    summed = w.groupBy("word").agg(F.sum("count").alias("count"))
    expect_rows(summed, text.word_count(spark, base))


def test_first_round_equals_outlier_users(spark):
    base = _base("sf0.001")
    rounds = archive.iterative_outlier_removal(spark, base)
    first = rounds.where(F.col("round") == 1).select("window_start", "user_name", "total_score",
                                                     "mean_total")
    expect_rows(first, archive.hourly_outlier_users(spark, base))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_log_quality_against_brute_force(spark, scale):
    base = _base(scale)
    got = {r.log_file: r for r in archive.log_quality_metrics(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/score_log.parquet").toPandas()
    seqs = {f: tuple(g.sort_values("line_no").line) for f, g in raw.groupby("log_file")}
    for f, r in got.items():
        assert r.rejected + r.valid == r.lines == len(seqs[f])
        others = sorted(o for o, s in seqs.items() if o != f and s == seqs[f])
        assert r.duplicate_of == (others[0] if others else None)
    if scale == "sf0.001":
        assert any(r.duplicate_of for r in got.values())


def test_parse_partitions_the_log(spark):
    base = _base("odd")
    ok = archive.parse_score_lines(spark, base).select("log_file", "line_no")
    bad = archive.parse_errors(spark, base).select("log_file", "line_no")
    everything = spark.read.parquet(f"{base}/score_log.parquet").select("log_file", "line_no")
    expect_rows(ok.unionByName(bad), everything)
