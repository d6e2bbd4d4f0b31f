"""SentencePiece segmentation: exact round trips and chunked against whole."""

import os
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm.pieces import GROUP, Pieces, best_crossings, combine, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, ids string"
TEXTS = [None, "", " ", "Hello world", "  two  spaces ", "línea\nsiguiente\t▁ 中文 🙂", "x" * 700,
         "the cat sat on the mat and internationalisation went on " * 30, "Hello world"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(PATH)


def test_round_trip(pieces):
    @settings(max_examples=200, deadline=None)
    @given(st.text(st.sampled_from("the an\n▁é") | st.characters(codec="utf-8"), max_size=40))
    def check(text):
        assert pieces.decode(np.frombuffer(pieces.encode(" " + text), np.int32)) == text
    check()


def test_segmentation_has_the_largest_score(pieces):
    for word in (" other", " inthe", "tion"):
        best = -np.inf
        for cuts in product([0, 1], repeat=len(word) - 1):
            at = [0] + [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            parts = [word[a:b] for a, b in zip(at, at[1:])]
            if all(p in pieces.ids for p in parts):
                best = max(best, sum(pieces.ids[p][1] for p in parts))
        assert abs(pieces.score(word) - best) < 1e-9


@pytest.mark.parametrize("chunk", [7, 16, 33, 100_000])
def test_chunked_texts_score_like_whole_ones(spark, pieces, chunk):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no key " * 9, None)], SCHEMA)
    found = decode(encode(docs, PATH, chunk=chunk), PATH).collect()
    assert len(found) == len(TEXTS) + 1
    scores = {i: s for i, s in pieces.ids.values()}
    for row in found:
        assert row.decoded == (row.text or "")
        if row.text:
            own = sum(scores.get(i, 0) for i in row.ids)
            whole = sum(scores.get(i, 0) for i in np.frombuffer(pieces.encode(" " + row.text), np.int32).tolist())
            assert abs(own - whole) < 1e-6


def test_no_rows(spark):
    assert encode(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def test_crossings_of_random_matrices():
    rng = np.random.default_rng(0)
    matrices = [rng.normal(size=(3, 3)) for _ in range(5)]
    score = lambda path: sum(m[a, b] for m, a, b in zip(matrices, (0,) + path, path))
    want = max((p + (0,) for p in product(range(3), repeat=4)), key=score)
    assert tuple(best_crossings(matrices)) == want
    halves = [combine(matrices[:2]), combine(matrices[2:])]
    assert best_crossings(halves)[0] == want[1]
    assert np.isclose(combine(halves)[0, 0], score(want))


def test_transfer_without_spaces(pieces):
    chunk, ahead = "internationalisationé中" * 3, "alised" * 9
    found = pieces.transfer(chunk, ahead)
    for enter, leave in ((0, 0), (3, 2), (7, 5)):
        assert np.isclose(found[enter, leave], pieces.score(chunk[enter:] + ahead[:leave]))


def test_a_text_of_many_groups(spark, pieces):
    text = "the cat sat on internationalisation " * 4 * GROUP
    assert len(text) // pieces.longest > 2 * GROUP
    found = encode(spark.createDataFrame([(1, text, None)], SCHEMA), PATH, chunk=1).first()
    scores = lambda ids: pieces.scores[np.array(ids)].sum()
    assert np.isclose(scores(found.ids), pieces.score(" " + text))
