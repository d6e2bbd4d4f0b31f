"""Two-level sessions against a sorted walk over each user's events, with
buckets much shorter than sessions so partial sessions must be merged."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators.sessions import sessions

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GAP_MS = 5 * 60_000


def _walk(rows):
    out = []
    for user in sorted({u for u, _ in rows}):
        ts = sorted(t for u, t in rows if u == user)
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last < GAP_MS:
                last, n = t, n + 1
            else:
                out.append((user, start, n, (last + GAP_MS - start) // 60_000))
                start = last = t
                n = 1
        out.append((user, start, n, (last + GAP_MS - start) // 60_000))
    return sorted(out)


def _ms_after_base(t: dt.datetime) -> int:
    # Collected timestamps are wall-clock times in the session zone (UTC here).
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - BASE) // dt.timedelta(milliseconds=1)


events = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]),
                            st.one_of(st.integers(min_value=0, max_value=4 * 3_600_000),
                                      st.sampled_from([0, GAP_MS, 2 * GAP_MS, GAP_MS - 1]))),
                  min_size=1, max_size=150)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(events, st.sampled_from(["7 minutes", "1 hour", "1 day"]))
def test_sessions_match_walk(spark, rows, bucket):
    df = spark.createDataFrame(
        [(u, BASE + dt.timedelta(milliseconds=t), 1) for u, t in rows],
        "user_name string, ts timestamp, score int")
    got = sorted((r.user_name, _ms_after_base(r.session_start), r.events, r.minutes)
                 for r in sessions(df, bucket=bucket).collect())
    assert got == _walk(rows)
