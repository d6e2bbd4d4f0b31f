"""The event-line parse against a plain Python statement of the same rule,
on generated lines (dirty fields, signs, padding, overflow, extra fields)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators import events as ev

C0 = "".join(chr(c) for c in range(0x21))
INT32 = (-(1 << 31), (1 << 31) - 1)
INT64 = (-(1 << 63), (1 << 63) - 1)


def python_rule(line: str):
    parts = line.split(",")
    if len(parts) < 4:
        return "too_few_fields", None
    f = [p.strip(C0) for p in parts]

    def num(s, lo, hi):
        if re.fullmatch(r"[+-]?[0-9]+", s) and lo <= int(s) <= hi:
            return int(s)
        return None

    score, ts = num(f[2], *INT32), num(f[3], *INT64)
    if score is None:
        return "bad_score", None
    if ts is None:
        return "bad_time", None
    return None, (f[0], f[1], score, ts)


pad = st.text(alphabet=" \t\r\x00\x1f", max_size=2)
number = st.one_of(
    st.integers(min_value=-(1 << 64), max_value=1 << 64).map(str),
    st.integers(min_value=0, max_value=999).map(lambda i: f"+{i:05d}"),
    st.sampled_from(["1.0", "1e3", "", "+", "-", "0x1f", "１２", "٣", "12a", " 7 ", "9" * 25]))
name = st.text(alphabet=st.sampled_from(list("abcÉé_ -'\"") + ["́", "﻿"]), max_size=6)
field = st.one_of(name, number)
line = st.one_of(
    st.tuples(pad, name, pad, name, pad, number, pad, number, pad,
              st.lists(field, max_size=2)).map(
        lambda t: ",".join([t[0] + t[1] + t[2], t[3], t[4] + t[5] + t[6], t[7] + t[8]] + t[9])),
    st.lists(field, max_size=4).map(",".join),
    st.text(max_size=12))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=50, max_size=200))
def test_parse_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no long, line string")
    parsed = ev.parse_events(df, "line").select("line_no", "reject_reason", "user_name", "team",
                                                "score", "ts_ms")
    got = {r.line_no: r for r in parsed.collect()}
    for i, l in enumerate(lines):
        reason, fields = python_rule(l)
        r = got[i]
        assert r.reject_reason == reason, (l, r.reject_reason, reason)
        if fields:
            assert (r.user_name, r.team, r.score, r.ts_ms) == fields, l
