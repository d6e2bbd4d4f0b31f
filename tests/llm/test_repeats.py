"""Repeated passages against a plain search through all strings."""

import numpy as np
import pytest

from tally.llm import repeats
from tally.llm.repeats import WINDOW, remove_repeats


def _plain(texts):
    """Per text the bytes left and the removed spans, by a set of all strings."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - WINDOW + 1):
            string = data[at:at + WINDOW]
            if string in seen:
                gone[at:at + WINDOW] = True
            seen.add(string)
        edges = np.flatnonzero(np.diff(gone, prepend=False))
        out.append((bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def _texts():
    rng = np.random.default_rng(3)

    def prose(n):
        return " ".join("".join(rng.choice(list("abcdeéß漢"), rng.integers(2, 9))) for _ in range(n))

    passages = [prose(n) for n in (18, 25, 60, 200)]
    line = prose(9)
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "b" * 1500, "ab" * 300]
    for i in range(60):
        passage = passages[i % 4]
        start = int(rng.integers(len(passage) // 2))
        texts.append(prose(8) + " " + passage[start:] + line + prose(10) + passage[:start + 60] + line)
    texts += [texts[20], texts[20][:-7] + "x", texts[30] + texts[31], prose(3000) + passages[2] + prose(3000)]
    return texts


@pytest.mark.parametrize("common", [3, 10_000])
def test_equals_plain_search(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    texts = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in remove_repeats(docs).collect()}
    for i, want in enumerate(_plain(texts)):
        assert found[i] == want, i
    assert sum(len(spans) for _, spans in found.values()) > 60


def test_repeated_rows_and_null_ids(spark):
    text = "one passage of some length that is long enough to be found again. " * 2
    rows = [(None, text), (4, text), (4, text), (7, "seven:" + text), (7, "other;" + text)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [bytes(r.kept).decode() for r in found if r.doc_id is None] == [text]
    assert [len(r.kept) for r in found if r.doc_id == 4] == [0, 0]
    assert sorted(bytes(r.kept).decode() for r in found if r.doc_id == 7) == ["other;", "seven:"]


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
