"""Importance resampling on small texts that the tests build."""

import numpy as np
import pyarrow as pa

from tally.llm.quality import importance_weights, kth_largest, resample
from tally.llm.texts import padded_bytes, word_hashes

SCHEMA = "doc_id long, text string, Log_Weight string"


def _texts(n, seed):
    rng = np.random.default_rng(seed)
    words = "the cat saw a bird in our old garden today".split()
    return [" ".join(rng.permutation(words)) for _ in range(n)]


def test_good_texts_stay_and_noise_goes(spark):
    good = _texts(200, 1)
    bad = [t.replace(" ", "%% ") for t in _texts(20, 2)] + ["garden " * 80, " ".join(["old"] * 90)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + bad)], SCHEMA)
    weights = importance_weights(docs, docs.filter("doc_id < 100"))
    kept = {r.doc_id for r in resample(docs, weights).collect()}
    assert kept == set(range(200))


def test_odd_rows(spark):
    texts = [None, "", " \n", "the cat saw", "the cat saw", "a bird " * 200_000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(None, "the cat", None)], SCHEMA)
    weights = importance_weights(docs, docs)
    assert np.allclose(weights, 0)
    assert sorted((r.doc_id or 0) for r in resample(docs, weights).collect()) == [0, 3, 4, 5]
    assert resample(docs.limit(0), weights).count() == 0


def test_kth_largest_equals_sorting(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=500), np.full(40, 0.25), rng.normal(size=5) * 1e6])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 3, 200, 230, 545, 900):
        assert kth_largest(df, "v", k) == np.sort(values)[::-1][min(k, len(values)) - 1]
    assert kth_largest(df.limit(0), "v", 3) is None


def test_equal_words_have_equal_hashes():
    data, _ = padded_bytes(pa.array(["one two", "two  one\ttwo", "", "x"]))
    hashes, starts, ends = word_hashes(data)
    words = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert words == ["one", "two", "two", "one", "two", "x"]
    assert len({(w, h) for w, h in zip(words, hashes)}) == len(set(hashes)) == 3
