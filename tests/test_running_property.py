"""Two-level running totals and crossings against a row-by-row walk, with
tiny position buckets so many bucket edges are crossed; and UTF-16 line
lengths against Python's encoder."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators import text as tx
from tally.operators.milestones import threshold_crossings


def _trunc(v: int, t: int) -> int:
    return -((-v) // t) if v < 0 else v // t


def _walk(rows, threshold):
    totals, counts, out = {}, {}, []
    for team, score in rows:
        old = totals.get(team, 0)
        new = old + score
        totals[team] = new
        if _trunc(old, threshold) < _trunc(new, threshold):
            counts[team] = counts.get(team, 0) + 1
            out.append((team, counts[team], new))
    return sorted(out)


events = st.lists(st.tuples(st.sampled_from(["red", "blue", "hot"]),
                            st.integers(min_value=-60, max_value=160)), min_size=1, max_size=120)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(events, st.integers(min_value=1, max_value=7), st.sampled_from([50, 100, 250]))
def test_crossings_match_walk(spark, rows, bucket_rows, threshold):
    df = (spark.createDataFrame([(t, i, s) for i, (t, s) in enumerate(rows)],
                                "team string, row long, score int")
          .withColumn("pos", F.struct(F.lit("f").alias("file"), F.col("row").alias("row"))))
    got = threshold_crossings(df, ["team"], "pos", threshold=threshold, bucket_rows=bucket_rows)
    assert sorted((r.team, r.crossing_seq, r.total_score) for r in got.collect()) == _walk(
        rows, threshold)


@settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(max_size=30), min_size=5, max_size=60))
def test_line_lengths_in_utf16_units(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    s = tx.line_stats(df).first()
    lengths = [len(l.encode("utf-16-le")) // 2 for l in lines]
    blank = sum(1 for l in lines if l.strip("".join(chr(c) for c in range(0x21))) == "")
    assert (s.lines, s.total_length, s.min_length, s.max_length, s.blank_lines) == (
        len(lines), sum(lengths), min(lengths), max(lengths), blank)
