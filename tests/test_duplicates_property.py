"""Duplicate log files by fingerprint against a comparison of whole line
sequences, with groups of several copies and near copies."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.plans.archive import duplicate_files

contents = st.lists(st.lists(st.sampled_from(["a", "b", "a,b", ""]), min_size=1, max_size=4),
                    min_size=1, max_size=4)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(contents, st.lists(st.integers(0, 3), min_size=1, max_size=12))
def test_duplicates_match_sequences(spark, bodies, picks):
    files = {f"f{i:02d}": bodies[p % len(bodies)] for i, p in enumerate(picks)}
    rows = [(name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "log_file string, line_no long, line string")
    got = {r.log_file: r.duplicate_of for r in duplicate_files(df).collect()}
    want = {}
    for name, lines in files.items():
        others = sorted(o for o, ls in files.items() if o != name and ls == lines)
        if others:
            want[name] = others[0]
    assert got == want
