"""Language identification on small texts that the tests build."""

import numpy as np
import pytest

from tally.llm.language import codewords, fit_language_codes, identify_language

SCHEMA = "doc_id long, text string, lang string, SCORE string"
WORDS = {"aa": "lo mi ka tora", "bb": "zent krug wolz stam", "cc": "fyi quex vyth oxy"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(120):
        lang = sorted(WORDS)[i % 3]
        rows.append((i, " ".join(rng.choice(WORDS[lang].split(), 8)), lang, "x"))
    return spark.createDataFrame(rows + [(900, None, "aa", "x"), (901, "lo mi", None, "x")], SCHEMA)


def test_held_out_texts_get_their_language(spark, labelled):
    model = fit_language_codes(labelled.filter("doc_id % 4 <> 0"))
    found = identify_language(labelled.filter("doc_id % 4 = 0 and doc_id < 900"), model).collect()
    assert len(found) == 30
    assert all(r.lang == r.lang_pred and r.score > 0.9 and not r.ambiguous for r in found)


def test_odd_texts(spark, labelled):
    model = fit_language_codes(labelled)
    texts = [None, "", "123 !?", "lo " * 600_000, "lo mi ka", "lo mi ka"]
    rows = spark.createDataFrame([(i, t, None, "old") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in identify_language(rows, model).collect()}
    assert len(found) == len(texts)
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "aa", "aa"]
    assert [found[i].score for i in range(3)] == [0, 0, 0]
    assert found[4].score == found[5].score > 0.9
    assert identify_language(rows.limit(0), model).count() == 0


def test_no_labelled_rows(spark, labelled):
    model = fit_language_codes(labelled.limit(0))
    assert {r.lang_pred for r in identify_language(labelled, model).collect()} == {"und"}


@pytest.mark.parametrize("n", [2, 3, 4, 5, 8, 40])
def test_codewords_differ_in_several_bits(n):
    codes = codewords(n)
    apart = [(codes[a] != codes[b]).sum() for a in range(n) for b in range(a)]
    assert min(apart) >= min(2 ** (n - 2), 5)
