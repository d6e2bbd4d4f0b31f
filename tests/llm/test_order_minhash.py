"""Order MinHash on small texts that the tests build."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tally.llm.order_minhash import as_text, edit_likeness, likeness, order_minhash

SCHEMA = "doc_id long, text string, near_next string"


def _likeness(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i long, a string, b string")
    return [r[0] for r in df.orderBy("i").select(likeness(order_minhash(F.col("a")), order_minhash(F.col("b")))).collect()]


def test_likeness_falls_with_edits_and_moved_passages(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in rng.integers(0, 5000, 800)]
    text = " ".join(words)
    few = list(words)
    for i in rng.integers(0, 800, 10):
        few[i] = "new"
    blocks = [words[i:i + 10] for i in range(0, 800, 10)]
    moved = " ".join(w for i in rng.permutation(80) for w in blocks[i])
    other = " ".join(f"v{i}" for i in rng.integers(0, 5000, 800))
    same, edited, shuffled, half, far = _likeness(spark, [
        (text, text), (text, " ".join(few)), (text, moved), (text, " ".join(words[:400]) + " " + other), (text, other)])
    assert same == 1 and far < 0.02
    assert 0.85 < edited < 1
    # Most k-mers survive the move, but about half the pairs change their order.
    assert 0.25 < shuffled < 0.65
    assert far < half < edited


def test_repeats_count(spark):
    once, more = "a b c d", "a b c d a b c d a b c d"
    assert _likeness(spark, [(once, more), (more, more)])[0] < 1


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", " \n", "one", "one two", "\tone  two ", "a b " * 100_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    found = [r[0] for r in df.orderBy("i").select(as_text(order_minhash(F.col("text")))).collect()]
    assert found[0] == found[1] == found[2] != found[3]
    assert found[4] == found[5] and all(found)


def test_edited_texts(spark):
    texts = {1: "abcdé fgh", 2: None, 5: "0123456789 🙂 xyz", 9: "q", 12: "last one here"}
    rows = [(k, t, "x") for k, t in texts.items()]
    found = {r.doc_id: r for r in edit_likeness(spark.createDataFrame(rows, SCHEMA)).collect()}
    keys = sorted(texts)
    assert sorted(found) == keys
    for key, after in zip(keys, keys[1:] + keys[:1]):
        own, other = texts[key] or "", texts[after] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert found[key].n_chars == len(own)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[2].near_edited == 1


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(1, "a b c d", None), (1, "a b c d", None), (1, "other text", None), (None, "no key", None), (2, "x y", None)]
    found = edit_likeness(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert edit_likeness(spark.createDataFrame([], SCHEMA)).count() == 0
