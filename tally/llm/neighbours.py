"""Approximate nearest neighbours by cosine over balanced posting lists.

Centroids fitted on a bounded sample stay in memory with a graph that links each
to its nearest ones.  Every vector is stored in the list of its nearest centroid
and, near a boundary, in the lists of others almost as close.  A query walks the
graph to the centroids whose distance is within a ratio of the nearest one's and
scans only their lists, with exact cosines in double precision.

Spark joins queries and lists in blocks of bounded size on both sides, so neither
a popular list nor many queries for it end up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.texts import map_texts
from tally.session import materialize

FIT_ROWS = 20_000
MAX_LISTS = 4096
# Vectors per list when the lists are made, and per block when they are searched.
LIST_ROWS = 500
BLOCK_ROWS = 2000
QUERY_ROWS = 2000
# A vector also joins lists whose centroids are this much farther than the
# nearest; a query scans the lists of centroids up to that much farther.
BOUNDARY_RATIO = 0.05
SEARCH_RATIO = 0.35
MAX_COPIES = 8
WALK_SLACK = 1.05
LINKS = 16


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass
class CentroidGraph:
    """Unit centroids and, per centroid, the numbers of those it links to."""
    centroids: np.ndarray
    links: np.ndarray

    def within(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances from each unit vector to all centroids it met (infinite for
        the others), and whether they lie within ``1 + ratio`` of the nearest.

        All vectors walk at once from the first few centroids: each step opens
        the nearest one not yet opened, until none within the ratio, or slightly
        outside it, is left.
        """
        rows = np.arange(len(vectors))
        seen = np.full((len(vectors), len(self.centroids)), np.inf)
        opened = np.zeros(seen.shape, bool)
        seen[:, :LINKS] = np.sqrt(np.maximum(2 - 2 * vectors @ self.centroids[:LINKS].T, 0))
        while True:
            bar = seen.min(axis=1) * (1 + ratio)
            ahead = np.where(opened, np.inf, seen)
            step = ahead.argmin(axis=1)
            going = ahead[rows, step] <= bar * WALK_SLACK
            if not going.any():
                return seen, seen <= bar[:, None]
            at, node = rows[going], step[going]
            opened[at, node] = True
            near = self.links[node]
            cosine = np.einsum("rd,rld->rl", vectors[at], self.centroids[near])
            seen[at[:, None], near] = np.sqrt(np.maximum(2 - 2 * cosine, 0))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> CentroidGraph:
    """Balanced spherical k-means: a centroid that holds more than its share
    counts as farther away in the next round."""
    rng = np.random.default_rng(0)
    sample = unit(sample)
    lists = min(lists, len(sample))
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    handicap = np.zeros(lists)
    for _ in range(rounds):
        own = (sample @ centroids.T - handicap).argmax(axis=1)
        held = np.bincount(own, minlength=lists)
        handicap = np.maximum(handicap + 0.02 * (held * lists / len(sample) - 1), 0)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(held[:, None] > 0, unit(sums), centroids)
    near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1:LINKS + 1]
    # A ring keeps the graph connected.
    ring = (np.arange(lists)[:, None] + [1, -1]) % lists
    return CentroidGraph(centroids, np.hstack([near, ring]))


def usable(vector: Column) -> Column:
    """Whether every component is finite and one isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _listed(rows: DataFrame, graph: CentroidGraph, ratio: float, most: int) -> DataFrame:
    """Rows (id, vector, list): each vector with the lists it belongs to."""
    def make(vectors: pa.Array) -> list:
        found = []
        for at in range(0, len(vectors), 1000):
            seen, near = graph.within(unit(_matrix(vectors.slice(at, 1000))), ratio)
            found += [sorted(np.flatnonzero(n), key=s.__getitem__)[:most] for s, n in zip(seen, near)]
        return [pa.array(found, pa.list_(pa.int32()))]

    return map_texts(rows, "vector", "lists array<int>", make).select(
        "id", "vector", F.explode("lists").alias("list"))


def _blocks(rows: DataFrame, size: int) -> list[int]:
    """How many blocks of about ``size`` rows each list needs."""
    counts = {r["list"]: r["count"] for r in rows.groupBy("list").count().collect()}
    return [-(-counts.get(i, 0) // size) or 1 for i in range(max(counts, default=0) + 1)]


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding",
            top: int = 5) -> DataFrame:
    """Rows (query_id, rank, key, score): for each row that meets ``queries``,
    the ``top`` other rows with the largest cosine, ties to the smaller key.

    Vectors that are null, zero, hold a null or non-finite component, or differ
    in length from the longest-keyed usable ones take no part, nor do null keys.
    Fewer rows come back where fewer candidates exist.
    """
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .filter(F.col("id").isNotNull() & usable(F.col("vector"))))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"query_id {vectors.schema[key].dataType.simpleString()}, rank int, {key} long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = materialize(rows.filter(F.size("vector") == size[0]))
    # Of equal vectors only the first few keys can be among the nearest, and
    # equal queries are searched once.
    same = Window.partitionBy("vector").orderBy("id")
    stored = (rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= top + 1)
              .select("id", "vector"))
    asked = rows.filter("asks")
    first = asked.withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("id", "vector")

    total = rows.count()
    sample = _matrix(pa.array(rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS)
                              .toPandas()["vector"].tolist(), pa.list_(pa.float64())))
    graph = fit_centroids(sample, min(MAX_LISTS, -(-total // LIST_ROWS)))
    stored = materialize(_listed(stored, graph, BOUNDARY_RATIO, MAX_COPIES))
    first = materialize(_listed(first, graph, SEARCH_RATIO, len(graph.centroids)))
    blocks, query_blocks = _blocks(stored, BLOCK_ROWS), _blocks(first, QUERY_ROWS)

    def dealt(rows: DataFrame, own: list[int], own_name: str, other: list[int], other_name: str) -> DataFrame:
        """Put each row in one block of its list, once for every block of the other side."""
        count = lambda sizes: F.coalesce(F.get(F.lit(sizes), F.col("list")), F.lit(1))
        return (rows.withColumn(own_name, F.pmod(F.xxhash64("id"), count(own)).cast("int"))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), count(other) - 1))))

    group = ["list", "block", "query_block"]
    stored = dealt(stored, blocks, "block", query_blocks, "query_block")
    first = dealt(first, query_blocks, "query_block", blocks, "block")

    def scan(_, asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(asked) and len(held):
            ids = held["id"].to_numpy()
            there = unit(_matrix(held["vector"].combine_chunks()))
            plain = _matrix(held["vector"].combine_chunks())
            norms = np.sqrt((plain * plain).sum(axis=1))
            mine = _matrix(asked["vector"].combine_chunks())
            for at in range(0, len(mine), 500):
                rough = unit(mine[at:at + 500]) @ there.T
                keep = min(top + 1, len(ids))
                bar = np.partition(rough, -keep, axis=1)[:, -keep] - 1e-9
                for query, vec, near in zip(asked["id"].slice(at, 500).to_pylist(), mine[at:at + 500],
                                            rough >= bar[:, None]):
                    near = np.flatnonzero(near)
                    # Summed row by row, so equal vectors get equal scores.
                    score = (plain[near] * vec).sum(axis=1) / (norms[near] * np.sqrt((vec * vec).sum()))
                    best = np.lexsort((ids[near], -score))[:keep]
                    out[0] += [query] * len(best)
                    out[1] += ids[near][best].tolist()
                    out[2] += score[best].tolist()
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
                        names=["first", "id", "score"])

    found = (first.groupBy(*group).cogroup(stored.groupBy(*group))
             .applyInArrow(scan, "first long, id long, score double").distinct())
    best = Window.partitionBy("first").orderBy(F.desc("score"), "id")
    found = materialize(found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top + 1))
    lead = F.min("id").over(Window.partitionBy("vector"))
    answers = (asked.select(F.col("id").alias("query_id"), lead.alias("first")).distinct()
               .join(found, "first").filter("id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
