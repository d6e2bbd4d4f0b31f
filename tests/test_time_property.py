"""Los Angeles dates and labels against Python's zone database, around both
daylight-saving changes."""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.time import format_local, local_date, utc_date, window_start

LA = ZoneInfo("America/Los_Angeles")
EDGES = [dt.datetime(2025, 3, 9, 10, tzinfo=dt.timezone.utc),
         dt.datetime(2025, 11, 2, 9, tzinfo=dt.timezone.utc)]

offsets = st.lists(st.tuples(st.sampled_from([0, 1]), st.integers(-36 * 3_600_000, 36 * 3_600_000)),
                   min_size=5, max_size=80)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(offsets)
def test_local_dates_and_labels(spark, picks):
    instants = [EDGES[e] + dt.timedelta(milliseconds=ms) for e, ms in picks]
    ms = [int(t.timestamp() * 1000) for t in instants]
    df = spark.createDataFrame([(m,) for m in ms], "ms long").withColumn("ts", F.timestamp_millis("ms"))
    rows = df.select("ms", local_date(F.col("ts"), "America/Los_Angeles").alias("d"),
                     format_local(F.col("ts"), "America/Los_Angeles").alias("label"),
                     utc_date(F.col("ts")).alias("u"),
                     F.unix_millis(window_start(F.col("ts"), "1 hour")).alias("w")).collect()
    for r in rows:
        t = dt.datetime.fromtimestamp(r.ms / 1000, dt.timezone.utc)
        local = t.astimezone(LA)
        assert r.d == local.date()
        assert r.label == local.strftime("%Y-%m-%d %H:%M:%S.") + f"{local.microsecond // 1000:03d}"
        assert r.u == t.date()
        assert r.w == r.ms - r.ms % 3_600_000
