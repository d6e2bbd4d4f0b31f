"""Disguised words and toxicity scores.  All texts, their insults and their
spelling tricks are made up for the tests."""

import numpy as np
import pytest

from tally.llm.toxicity import Decoder, fit_letters, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, Score string"
PLAIN = "morning river stone garden bread window letter summer winter yellow paper idle rides lot".split()
BAD = ["dimwit", "nitwit"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        words = list(rng.choice(PLAIN, 25))
        if i % 4 == 0:
            words[rng.integers(25)] = str(rng.choice(BAD))
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def model(docs):
    return fit_toxicity(docs, fit_letters(docs))


def test_disguises_are_undone(docs):
    decoder = Decoder(fit_letters(docs))
    assert decoder.restore("A d1mw1t, yes") == "a dimwit, yes"
    assert decoder.restore("d i m w i t") == "dimwit"
    assert decoder.restore("dimmmmwiiit!") == "dimwit!"
    assert decoder.restore("n.i.t.w.1.t") == "nitwit"
    for plain in ("The river, the stone!", "room 12 at 10:30", "*** %%% 2024", "über été"):
        assert decoder.restore(plain) == plain.lower()


def test_look_alikes_at_any_place(docs):
    decoder = Decoder(fit_letters(docs))
    for noisy, plain in (("n17w17", "nitwit"), ("d1mw17", "dimwit"), ("570n3", "stone"), ("1dl3", "idle")):
        assert decoder.restore(noisy) == plain
    codes = docs.sparkSession.createDataFrame([("mp3 b12 x86",)] * 200, "text string")
    decoder = Decoder(fit_letters(docs.select("text").union(codes)))
    for plain in ("stone!!", "**river**", "mp3", "b12", "x86", "2024"):
        assert decoder.restore(plain) == plain


def test_spaced_letters_keep_word_boundaries(docs):
    decoder = Decoder(fit_letters(docs))
    assert decoder.restore("r i v e r n i t w i t") == "river nitwit"
    assert decoder.restore("g.a.r.d.e.n.d.1.m.w.i.t") == "garden.dimwit"


def test_scores(spark, docs, model):
    texts = ["river stone dimwit garden", "river stone d1mwit garden", "window n i t w i t paper",
             "river stone garden", None, "", "paper " * 100_000 + "nitwit"]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in score_toxicity(rows, model).collect()}
    assert [found[i].predicted for i in range(len(texts))] == [1, 1, 1, 0, 0, 0, 1]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[4].score == found[5].score
    assert score_toxicity(rows.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(docs):
    model = fit_toxicity(docs.limit(0), fit_letters(docs.limit(0)))
    assert not model.weights
