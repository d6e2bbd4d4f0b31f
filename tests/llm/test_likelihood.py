"""Lattice likelihoods against brute force, on texts that the tests build."""

import os
import re
from collections import Counter
from itertools import product
from math import exp, log10

import numpy as np
import pytest

from tally.llm import likelihood
from tally.llm.likelihood import Spelling, score_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, training boolean, score string"


def test_word_probability_sums_over_all_segmentations():
    pieces = [" ", " a", "a", "b", "ab", "ba", "aba"]
    scores = np.log([0.1, 0.2, 0.1, 0.2, 0.15, 0.15, 0.05, 0.05])
    spelling = Spelling(pieces, scores)
    word = " abab"
    total = 0.0
    for cuts in product([0, 1], repeat=len(word) - 1):
        at = [0] + [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        parts = [word[a:b] for a, b in zip(at, at[1:])]
        if all(p in pieces for p in parts):
            total += exp(sum(scores[pieces.index(x)] for x in parts))
    assert abs(exp(spelling.score("abab")) - total) < 1e-12


@pytest.mark.parametrize("frequent", [3, 200_000])
def test_base_score_and_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent)
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice("the river The stone\tgarden bread été x".split(" "), 12)) for _ in range(30)]
    texts += [None, "", "never seen before", "the the"]
    rows = [(i if i != 5 else None, t, i % 3 != 0, "x") for i, t in enumerate(texts)] + [(1, "the", None, "x")]
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
    counts = Counter(w for _, t, learn, _ in rows if learn for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    found = score_texts(spark.createDataFrame(rows, SCHEMA), PATH, "training").collect()
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found)
    want = sorted((i or -1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
                   round(sum(log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 6)) for i, t, _, _ in rows)
    assert got == want
    assert all(r.score < 0 for r in found)


def test_likelier_text_scores_higher(spark):
    rows = [(i, "the river and the stone", True, None) for i in range(40)]
    rows += [(100, "the river", False, None), (101, "the rivers", False, None), (102, "the xqzjkw", False, None)]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA), PATH, "training").collect()}
    assert found[100] > found[101] > found[102]


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some words", False, None), (2, None, False, None)], SCHEMA)
    found = sorted(score_texts(rows, PATH, "training").collect(), key=lambda r: r.doc_id)
    assert [r.n_known for r in found] == [0, 0]
    assert -40 < found[0].score < found[1].score < 0
    assert score_texts(rows.limit(0), PATH, "training").count() == 0
