"""Nearest neighbours against brute force, on vectors that the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.neighbours import fit_centroids, nearest, unit

SCHEMA = "vec_id long, embedding array<float>, score string"


def _brute(rows, top):
    kept = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    want = {}
    for q, a in kept:
        if q % 10 == 0:
            scores = sorted((-(a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()), i) for i, b in kept if i != q)
            want[q] = [(i, round(-s, 9)) for s, i in scores[:top]]
    return want


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16)) * 2
    made = [(i, (centres[i % 12] + rng.normal(size=16)).tolist(), "x") for i in range(3000)]
    same = made[7][1]
    made += [(i, same, "x") for i in range(3000, 3400)]
    return made + [(5000, None, "x"), (5010, [0.0] * 16, "x"), (5020, [1.0, None] * 8, "x"),
                   (5030, [float("nan")] * 16, None), (5040, [float("inf")] * 16, None)]


def test_recall_and_exact_scores(spark, rows):
    found = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(found[r.query_id])
    want = _brute(rows, 5)
    assert found.keys() == want.keys()
    assert np.mean([len(set(found[q]) & set(want[q])) / 5 for q in want]) > 0.95
    assert found[3000] == want[3000] and found[3390] == want[3390]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x"), (10, [2.0, 0.0], "x")], SCHEMA)
    found = nearest(few, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 10), (0, 1), (10, 0), (10, 1)]
    assert nearest(few.limit(0), F.lit(True)).count() == 0
    assert nearest(few.limit(1), F.lit(True)).count() == 0


def test_graph_walk_meets_the_near_centroids():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(4000, 16))
    graph = fit_centroids(sample, 200)
    queries = unit(rng.normal(size=(100, 16)))
    seen, near = graph.within(queries, 0.2)
    plain = np.sqrt(2 - 2 * queries @ graph.centroids.T)
    want = plain <= plain.min(axis=1, keepdims=True) * 1.2
    assert (near & want).sum() / want.sum() > 0.95
    held = np.bincount((unit(sample) @ graph.centroids.T).argmax(axis=1), minlength=200)
    assert held.max() < 10 * held.mean()
