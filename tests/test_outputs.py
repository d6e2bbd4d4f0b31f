"""Writers, committed loads, record decoding and the robot model."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tally.operators.quality import ExpectationFailed, expect_rows
from tally.plans import archive, records, reviews, text
from tally.sinks.text import labelled_line


def _base(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_labelled_lines_keep_names_and_nulls(spark):
    df = spark.createDataFrame([("a, b", 3), (None, None)], "user_name string, total_score bigint")
    got = {r.v for r in df.select(labelled_line([("user", "user_name"),
                                                 ("total_score", "total_score")]).alias("v")).collect()}
    assert got == {"user: a, b, total_score: 3", "user: null, total_score: null"}


def test_labelled_text_reads_back(spark):
    base = _base("odd")
    out = tempfile.mkdtemp(prefix="tally-out-") + "/users"
    lines = archive.write_labelled_text(spark, base, out)
    totals = archive.user_score(spark, base)
    assert lines.count() == totals.count()
    want = {f"user: {r.user_name}, total_score: {r.total_score}" for r in totals.collect()}
    assert {r.line for r in lines.collect()} == want


def test_windowed_files_have_every_shard(spark):
    out = tempfile.mkdtemp(prefix="tally-out-") + "/windows"
    back = text.windowed_text_files(spark, _base(), out, num_shards=3)
    counts = text.streaming_word_count(spark, _base())
    assert back.count() == counts.count()
    for w in os.listdir(out):
        if w.startswith("window="):
            shards = sorted(os.listdir(os.path.join(out, w)))
            assert shards == ["shard=0", "shard=1", "shard=2"]
    lines = {(r.window_start, r.line) for r in back.collect()}
    want = {(r.window_start, f"{r.word}: {r['count']}") for r in counts.collect()}
    assert lines == want


def test_archive_load_is_once_per_file(spark):
    base = _base("odd")
    table = tempfile.mkdtemp(prefix="tally-table-") + "/archive"
    names = [r[0] for r in spark.read.parquet(f"{base}/score_log.parquet")
             .select("log_file").distinct().collect()]
    first = archive.load_score_archive(spark, base, table, batches=[names[:2], names])
    again = archive.load_score_archive(spark, base, table, batches=[names])
    want = archive.parse_score_lines(spark, base)
    assert first.count() == again.count() == want.count()
    assert first.select("log_file", "line_no").distinct().count() == want.count()


def test_incremental_user_totals_equal_full_run(spark):
    base = _base("odd")
    table = tempfile.mkdtemp(prefix="tally-table-") + "/totals"
    names = sorted(r[0] for r in spark.read.parquet(f"{base}/score_log.parquet")
                   .select("log_file").distinct().collect())
    archive.user_totals_incremental(spark, base, table, batches=[names[:3]])
    got = archive.user_totals_incremental(spark, base, table, batches=[names[2:], names])
    want = archive.user_score(spark, base)
    expect_rows(got.select("user_name", "total_score"), want)


def test_expect_rows_detects_differences(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "w string, c int")
    expect_rows(a, a)
    try:
        expect_rows(a, a.limit(1))
    except ExpectationFailed:
        pass
    else:
        raise AssertionError("difference not detected")


def test_filtered_word_count_checks_expected(spark):
    base = _base()
    kept = text.filtered_word_count(spark, base, pattern="the|and")
    rows = [(r.word, r["count"]) for r in kept.collect()]
    text.filtered_word_count(spark, base, pattern="the|and", expected=rows)
    try:
        text.filtered_word_count(spark, base, pattern="the|and", expected=rows[:-1])
    except ExpectationFailed:
        pass
    else:
        raise AssertionError("a wrong expected set passed")


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_record_text_matches_python_decoding(spark):
    base = _base("odd")
    got = records.kafka_passthrough(spark, base).collect()
    raw = spark.read.parquet(f"{base}/kafka_records.parquet").collect()
    assert len(got) == len(raw)
    want = sorted((r.topic, r.partition, r.offset, _decode(r.key), _decode(r.value)) for r in raw)
    assert sorted(tuple(r) for r in got) == want


def test_spread_timestamps_are_repeatable_and_even(spark):
    lo = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(hours=1)
    a = text.spread_timestamps(spark, _base("sf0.01"), lo, hi)
    b = text.spread_timestamps(spark, _base("sf0.01"), lo, hi)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    tenth = F.floor((F.unix_millis("ts") - int(lo.timestamp() * 1000)) * 10 / 3_600_000)
    shares = [r["count"] / n for r in a.groupBy(tenth.alias("t")).count().collect()]
    assert len(shares) == 10 and all(0.08 <= s <= 0.12 for s in shares)


def test_robot_scores_agree_with_labels(spark):
    base = _base("sf0.01")
    model = tempfile.mkdtemp(prefix="tally-model-") + "/robots"
    scores = reviews.robot_classifier(spark, base, model_path=model)
    labels = reviews.latest_review_verdicts(spark, base).where(F.col("verdict").isNotNull())
    j = scores.join(labels, "user_name").collect()
    agree = sum((r.verdict == "robot") == r.is_robot for r in j) / len(j)
    robots = [r for r in j if r.verdict == "robot"]
    assert agree >= 0.9
    assert sum(r.is_robot for r in robots) >= 0.75 * len(robots)
    assert os.path.isdir(model)


def test_verdict_upsert_replay_changes_nothing(spark):
    base = _base("odd")
    table = tempfile.mkdtemp(prefix="tally-table-") + "/verdicts"
    first = reviews.upsert_verdicts(spark, base, table)
    again = reviews.upsert_verdicts(spark, base, table)
    want = reviews.latest_review_verdicts(spark, base)
    expect_rows(first, want)
    expect_rows(again, want)


def test_ingested_records_decode_like_python(spark):
    base = _base("odd")
    got = records.kafka_ingest_table(spark, base).collect()
    raw = spark.read.parquet(f"{base}/kafka_records.parquet").collect()
    want = {}
    for r in raw:
        hdr = next((h.value for h in (r.headers or []) if h.key == "timestamp_ms"), None)
        want[(r.topic, r.partition, r.offset)] = (_decode(r.key), _decode(r.value),
                                                  None if r.value is None else bytes(r.value),
                                                  _decode(hdr))
    assert len(got) == len(want)
    for g in got:
        vb = None if g.value_bytes is None else bytes(g.value_bytes)
        assert (g.key, g.value, vb, g.ts_header) == want[(g.topic, g.partition, g.offset)]


def test_hourly_labels_in_los_angeles_time(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq
    # Two log lines (made up for the test) one hour apart across the end of
    # daylight saving: both print 01:00 local time but stay separate windows.
    base = tempfile.mkdtemp(prefix="tally-log-")
    t1 = int(dt.datetime(2025, 11, 2, 8, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    t2 = t1 + 3_600_000
    pq.write_table(pa.table({"log_file": ["f", "f"], "line_no": [1, 2],
                             "line": [f"a,red,3,{t1}", f"b,red,4,{t2}"]}),
                   os.path.join(base, "score_log.parquet"))
    out = tempfile.mkdtemp(prefix="tally-out-") + "/hourly"
    rows = archive.hourly_team_score(spark, base, output=out).collect()
    assert sorted(r.total_score for r in rows) == [3, 4]
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["team: red, total_score: 3, window_start: 2025-11-02 01:00:00.000",
                     "team: red, total_score: 4, window_start: 2025-11-02 01:00:00.000"]
    days = archive.team_score_local_day(spark, base).collect()
    assert [(str(r.local_date), r.total_score) for r in days] == [("2025-11-02", 7)]
