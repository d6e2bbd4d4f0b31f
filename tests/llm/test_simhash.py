"""SimHash groups against brute force, on texts that the tests build."""

import re

import numpy as np
import pytest
import xxhash

from tally.llm.components import connected_components
from tally.llm.simhash import near_duplicates, near_pairs, plan_parts, simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def _plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _texts():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "One", "one", "two words", "É É é"]
    for _ in range(40):
        base = list(rng.choice(words, 60))
        texts += [" ".join(base), "  ".join(base).upper()]
        for _ in range(4):
            base[rng.integers(60)] = str(rng.choice(words))
            texts.append("\n".join(base))
    return texts


def test_fingerprints_equal_the_plain_rule():
    for text in _texts() + ["long word list " * 60_000]:
        assert simhash(text) % (1 << 64) == _plain_simhash(text)


def test_groups_equal_brute_force(spark):
    texts = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[10], None)]
    prints = [_plain_simhash(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if bin(prints[a] ^ prints[b]).count("1") <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    want = sorted((r[0] if r[0] is not None else -1, least[g]) for r, g in zip(rows, group))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.component_id) for r in found) == want
    assert len({g for g in group}) < len(texts) - 40


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_every_close_pair_is_found(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(-2**63, 2**63 - 1, 150)
    flipped = [int(v) ^ (1 << int(b)) for v in base for b in rng.integers(0, 63, 4)]
    values = sorted({int(v) for v in base} | set(flipped))
    want = {(a, b) for i, b in enumerate(values) for a in values[:i] if bin((a ^ b) % 2**64).count("1") <= distance}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert {(r.a, r.b) for r in near_pairs(df, distance).collect()} == want


def test_plan_is_complete_at_every_size():
    sample = np.random.default_rng(2).integers(0, 2**63, 500).astype(np.uint64)
    for rows in (10, 10**6, 10**10):
        parts = plan_parts(sample, rows, 3)
        assert sum(p.threshold + 1 for p in parts) == 4
        bits = [b for p in parts for b in p.bits]
        assert len(bits) == len(set(bits))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}
