"""Bucketed "next row per key" against a plain sorted shift, with buckets
small enough that most neighbours sit in different buckets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators.ordered import next_in_order

rows_st = st.lists(st.tuples(st.sampled_from(["p", "q", "hot"]), st.integers(0, 500)),
                   min_size=1, max_size=120, unique_by=lambda r: r[1])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_st, st.integers(min_value=1, max_value=40))
def test_next_matches_shift(spark, rows, width):
    df = (spark.createDataFrame(rows, "k string, t long")
          .withColumn("_bucket", F.floor(F.col("t") / width)))
    got = {(r.k, r.t): r.nxt for r in next_in_order(df, ["k"], "t", "_bucket", "t", "nxt").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        for a, b in zip(ts, ts[1:] + [None]):
            want[(k, a)] = b
    assert got == want
