"""Word splitting against Python's `regex` module on generated lines mixing
scripts, marks, digits, emoji and punctuation."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators import text as tx

ALPHABET = list("abcXYZ éèÉñß ΑβγЖжя 漢字かな 0123456789 _-'.,!?\t") + [
    "́", " ", "　", "\U0001F600", "\U0001D400", "ǅ", "ʰ", "ª"]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=40), min_size=20, max_size=100))
def test_words_match_letter_runs(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no long, line string")
    got = {}
    for r in tx.tokenize(df, "line", ["line_no"], with_pos=True).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, l in enumerate(lines):
        want = regex.findall(r"\p{L}+", l)
        assert [w for _, w in sorted(got.get(i, []))] == want, l
