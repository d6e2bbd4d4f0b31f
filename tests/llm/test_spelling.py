"""Spelling variants against comparing all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from tally.llm import spelling
from tally.llm.spelling import group_variants, vocabulary, words_of


def _near(a, b):
    """Whether one inserted, deleted or replaced character makes a and b equal."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[same + 1:] == b[same + 1:] and len(a) == len(b) or a[same + 1:] == b[same:])


def _plain(counts):
    forms, out = {}, {}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (n, len(near[word]), forms[word], counts.get(forms[word]), root)
    return out


@pytest.mark.parametrize("block", [25, 40_000])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = np.random.default_rng(2)
    counts = {"a": 9, "ab": 4, "ba": 1, "b": 1, "x" * 300: 7, "x" * 299: 3, "漢字": 5, "漢": 2, "漢字x": 11, "\U0001F600a": 1}
    for size in (2, 3, 5, 6, 7):
        for _ in range(150):
            counts["".join(rng.choice(list("abcé"), size))] = int(2 ** rng.integers(0, 12))
    words = spark.createDataFrame([*counts.items(), (None, 3), ("", 3), ("ab", 2)], "word string, n long")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_variants(words).collect()}
    assert found == _plain(counts)


def test_vocabulary_equals_the_plain_rule(spark):
    texts = [None, "", "1 2", "Éa ÉA éa don't ABC-abc ×x", "naïve " * 40 + "漢字ok\U0001F600Ok", "word " * 3, "WORDS " * 3]
    want = Counter()
    for text in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = vocabulary(words_of(docs), least_length=1, least_count=1)
    assert {r.word: r.n for r in words.collect()} == want
    assert {r.word: r.n for r in vocabulary(words_of(docs)).collect()} == {"naïve": 40, "words": 3}


def test_no_rows(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
