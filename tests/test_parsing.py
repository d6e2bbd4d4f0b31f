"""Event-line parsing and word splitting on small hand-made rows."""

from pyspark.sql import functions as F

from tally.operators import events as ev
from tally.operators import text as tx
from tally.functions.time import timestamp_from_millis


def _parse(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no long, line string")
    return {r.line_no: r for r in ev.parse_events(df, "line").collect()}


def test_valid_lines_reach_every_number_limit(spark):
    rows = _parse(spark, [
        f"ana,oak,{2**31 - 1},{2**63 - 1}", f"ben,elm,{-2**31},{-2**63}", "cy,fir,0,0,local time,more"])
    assert [(r.user_name, r.team, r.score, r.ts_ms, r.reject_reason) for _, r in sorted(rows.items())] == [
        ("ana", "oak", 2**31 - 1, 2**63 - 1, None), ("ben", "elm", -2**31, -2**63, None), ("cy", "fir", 0, 0, None)]


def test_times_beyond_timestamps_are_null(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-2**63,), (1000,)], "ms long")
    assert [r[0] is None for r in df.select(timestamp_from_millis(F.col("ms"))).collect()] == [True, True, False]


def test_delete_character_is_no_part_of_a_number(spark):
    rows = _parse(spark, ["ana,oak,5\x7f,9", "ana,oak,5,9\x7f"])
    assert [rows[i].reject_reason for i in range(2)] == ["bad_score", "bad_time"]


def test_rejected_lines(spark):
    reasons = {
        "": "too_few_fields",
        "p,t,3": "too_few_fields",
        "p,t,,5": "bad_score",
        "p,t,1.0,5": "bad_score",
        "p,t,1e3,5": "bad_score",
        "p,t,2147483648,5": "bad_score",
        "p,t,3,": "bad_time",
        "p,t,3,5.5": "bad_time",
        "p,t,3,9223372036854775808": "bad_time",
    }
    rows = _parse(spark, list(reasons))
    assert [rows[i].reject_reason for i in range(len(reasons))] == list(reasons.values())


def test_edge_lines_are_valid(spark):
    rows = _parse(spark, [",,+5,7", " \tname ,\x01team\r,007,-3", "a,b,-4,9,extra,fields",
                          "﻿bom,t,1,2"])
    r = rows[0]
    assert (r.user_name, r.team, r.score, r.ts_ms, r.reject_reason) == ("", "", 5, 7, None)
    r = rows[1]
    assert (r.user_name, r.team, r.score, r.ts_ms) == ("name", "team", 7, -3)
    assert rows[2].score == -4 and rows[2].reject_reason is None
    assert rows[3].user_name == "﻿bom"


def test_words_are_letter_runs(spark):
    df = spark.createDataFrame([("Été don't x2y",), ("snake_case 漢字。ok",), ("ét",),
                                ("",), ("   ",)], "line string")
    got = [r.word for r in tx.tokenize(df, "line").collect()]
    assert got == ["Été", "don", "t", "x", "y", "snake", "case", "漢字", "ok", "e", "t"]


def test_word_counts_as_lines(spark):
    df = spark.createDataFrame([("rain, rain; tea",), ("Tea 4 two",), (" ",), ("two-rain",)], "line string")
    got = {r.value for r in tx.format_counts(tx.count_words(df)).collect()}
    assert got == {"rain: 3", "tea: 1", "Tea: 1", "two: 2"}


def test_full_match_is_anchored(spark):
    counts = tx.count_words(spark.createDataFrame([("tea teas rain train rain Tea",)], "line string"))
    kept = {(r.word, r["count"]) for r in tx.filter_full_match(counts, "tea|rain").collect()}
    assert kept == {("tea", 1), ("rain", 2)}
    m = tx.match_counts(counts, "tea|rain").first()
    assert (m.matched, m.unmatched) == (2, 3)


def test_line_stats_counts_utf16_units(spark):
    df = spark.createDataFrame([("ab",), (" \t\r",), ("😀",), ("",)], "line string")
    s = tx.line_stats(df).first()
    assert (s.lines, s.blank_lines, s.total_length, s.min_length, s.max_length) == (4, 2, 7, 0, 3)
    assert abs(s.mean_length - 7 / 4) < 1e-12


def test_time_range_bounds_are_exclusive(spark):
    df = spark.createDataFrame([(1447965680000,), (1447965690000,), (1447965700000,)], "ts_ms long")
    # 2015-11-19 20:41 UTC is 1447965660000; both ends are exclusive.
    kept = ev.filter_time_range(df, "2015-11-19-20-41", "2015-11-19-20-41", "UTC")
    assert kept.count() == 0
    exact = ev.filter_time_range(
        spark.createDataFrame([(1447965660000,), (1447965661000,)], "ts_ms long"),
        "2015-11-19-20-41", "2015-11-19-20-42", "UTC")
    assert [r.ts_ms for r in exact.collect()] == [1447965661000]
    kept = [r.ts_ms for r in ev.filter_time_range(df.withColumn("x", F.lit(1)),
                                                   "1970-01-01-00-00", "2100-01-01-00-00").collect()]
    assert kept == [1447965680000, 1447965690000, 1447965700000]
