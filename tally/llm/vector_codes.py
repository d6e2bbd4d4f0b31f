"""Compress vectors to one codebook entry per part.

Every vector is cut into equal parts, and each part position has a codebook of
entries that Lloyd's rounds move towards the parts assigned to them.  A part
keeps its assigned entry and the exact distance to it between rounds.  While
that entry has not moved, only entries that did move can be nearer, so only
those are compared; parts whose entry moved are compared with the whole codebook.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialize, ship_library

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components up to this size keep all sums of squares exact.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (row, parts) of the vectors without null or non-finite components:
    the input row and its components as integers, floor(SCALE * x)."""
    value = F.col("row.embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"))
    large = F.exists("parts", lambda x: F.abs(x) > LARGEST)
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE))
    return (rows.filter(value.isNotNull() & (F.size(value) > 0) & finite).withColumn("parts", scaled)
            .withColumn("parts", F.when(large, F.raise_error(F.lit(f"vector components above {LARGEST // SCALE}")))
                        .otherwise(F.col("parts").cast("array<int>"))))


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every part (rows) to every entry (columns)."""
    out = np.empty((len(parts), len(entries)), np.int64)
    for number, entry in enumerate(entries):
        apart = parts - entry
        out[:, number] = np.einsum("ij,ij->i", apart, apart)
    return out


def assign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray,
           distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its distance, the lower index on ties.

    ``entry`` and ``distance`` hold for the entries before those in ``moved``
    moved; an entry of -1 stands for none."""
    entry, distance = entry.copy(), distance.copy()
    anew = (entry < 0) | moved[entry]
    if anew.any():
        found = _distances(parts[anew], entries)
        entry[anew] = found.argmin(axis=1)
        distance[anew] = found.min(axis=1)
    active = np.flatnonzero(moved)
    if len(active) and not anew.all():
        kept = np.flatnonzero(~anew)
        found = _distances(parts[kept], entries[active])
        rival, apart = active[found.argmin(axis=1)], found.min(axis=1)
        nearer = (apart < distance[kept]) | (apart == distance[kept]) & (rival < entry[kept])
        entry[kept[nearer]], distance[kept[nearer]] = rival[nearer], apart[nearer]
    return entry, distance


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with every part assigned to its nearest entry."""
    n_parts, _, length = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            parts, entry, distance = (batch.column(c).flatten().to_numpy().astype(np.int64).reshape(n, n_parts, -1)
                                      for c in ("parts", "entry", "distance"))
            for part in range(n_parts if n else 0):
                entry[:, part, 0], distance[:, part, 0] = assign(
                    parts[:, part], books[part], moved[part], entry[:, part, 0], distance[:, part, 0])
            ends = pa.array(np.arange(n + 1) * n_parts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("parts"),
                 pa.ListArray.from_arrays(ends, pa.array(entry.ravel().astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(distance.ravel()))],
                names=["row", "parts", "entry", "distance"])

    return materialize(state.mapInArrow(run, state.schema))


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the floored mean of its parts; unused entries stay.

    Every task adds up its own parts, so only sums per entry and component are
    shuffled and read back, a number that the codebooks' size fixes."""
    n_parts, n_entries, length = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, length + 1), np.int64)
        for batch in batches:
            slot = (batch.column("entry").flatten().to_numpy().reshape(-1, n_parts)
                    + np.arange(n_parts) * n_entries).ravel()
            np.add.at(sums[:, 0], slot, 1)
            parts = batch.column("parts").flatten().to_numpy().reshape(-1, length)
            np.add.at(sums[:, 1:], slot, parts)
        used = np.flatnonzero(np.repeat(sums[:, 0] > 0, length + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], names=["slot", "total"])

    rows = state.select("parts", "entry").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total"))
    sums = np.zeros(n_parts * n_entries * (length + 1), np.int64)
    for slot, total in rows.collect():
        sums[slot] = total
    sums = sums.reshape(n_parts, n_entries, length + 1)
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to ``vectors`` (vec_id, embedding, ...) and encode them.

    Returns (codes, codebooks).  ``codes`` has one row (row, entry, distance) per
    vector without null or non-finite components: the input row, and per part its
    entry's index and the squared distance to it.  The codebooks, of shape (PARTS,
    ENTRIES, part length), start as the vectors with the least ids (ties and null
    ids, which come last, by components); with fewer vectors there are fewer
    entries.  All vectors must have one length that PARTS divides; components
    may be up to LARGEST / SCALE.
    """
    ship_library(vectors.sparkSession)
    rows = whole_vectors(vectors)
    first = rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "parts").select("parts").limit(ENTRIES).collect()
    books = np.array([r.parts for r in first], np.int64)
    if len(books) == 0:
        books = np.zeros((0, PARTS), np.int64)
    if books.shape[1] % PARTS:
        raise ValueError(f"{books.shape[1]} components can't be cut into {PARTS} equal parts")
    books = books.reshape(len(books), PARTS, -1 if len(books) else 1).transpose(1, 0, 2)
    state = rows.withColumn("entry", F.array_repeat(F.lit(-1), PARTS)).withColumn(
        "distance", F.array_repeat(F.lit(0).cast("long"), PARTS))
    moved = np.ones(books.shape[:2], bool)
    for _ in range(ROUNDS):
        state = _assigned(state, books, moved)
        new = _moved_books(state, books)
        moved, books = (new != books).any(axis=2), new
    return _assigned(state, books, moved).select("row", "entry", "distance"), books
