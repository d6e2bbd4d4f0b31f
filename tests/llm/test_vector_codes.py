"""Vector codes against Lloyd's rounds written out plainly."""

import math

import numpy as np
import pytest

from tally.llm.vector_codes import ENTRIES, PARTS, ROUNDS, assign, compress


def _plain(vectors):
    """Codes, squared distances and codebooks of {vec_id: components}."""
    cut = {i: [[math.floor(256 * x) for x in v[p * len(v) // PARTS:(p + 1) * len(v) // PARTS]] for p in range(PARTS)]
           for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:ENTRIES]] for p in range(PARTS)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for left in range(ROUNDS, -1, -1):
        found = {i: [nearest(parts[p], books[p]) for p in range(PARTS)] for i, parts in cut.items()}
        for p in range(PARTS if left else 0):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    return found, books


@pytest.mark.parametrize("n", [5, 400])
def test_equals_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    # Coarse components, so that equal distances are common.
    vectors = {int(i): [float(x) for x in rng.integers(-3, 4, 32) / 256] for i in rng.permutation(n * 3)[:n]}
    odd = [(1000, None), (1001, [None] * 32), (1002, [float("nan")] * 32), (1003, [float("-inf")] * 32), (1004, [])]
    rows = [(i, v, "x") for i, v in list(vectors.items()) + odd]
    codes, books = compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, entry string"))
    want, want_books = _plain(vectors)
    assert books.tolist() == want_books
    found = {r["row"].vec_id: list(zip(r.distance, r.entry)) for r in codes.collect()}
    assert found == want


def test_unmoved_entries_need_no_rescan():
    rng = np.random.default_rng(1)
    parts = rng.integers(-4, 5, (500, 2))
    old, new = rng.integers(-4, 5, (20, 2)), None
    none, zero = np.full(500, -1), np.zeros(500, np.int64)
    entry, distance = assign(parts, old, np.ones(20, bool), none, zero)
    new = old.copy()
    new[[3, 11]] += 1
    quick = assign(parts, new, (new != old).any(axis=1), entry, distance)
    whole = assign(parts, new, np.ones(20, bool), none, zero)
    assert all((a == b).all() for a, b in zip(quick, whole))


def test_no_rows_and_repeated_ids(spark):
    schema = "vec_id long, embedding array<float>"
    codes, books = compress(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0
    rows = [(1, [0.5] * 16), (1, [0.25] * 16), (None, [0.5] * 16), (1, [0.5] * 16)]
    codes, books = compress(spark.createDataFrame(rows, schema))
    assert [r.distance for r in codes.collect()] == [[0] * 16] * 4
    assert books[0, :, 0].tolist() == [64, 128, 128, 128]
