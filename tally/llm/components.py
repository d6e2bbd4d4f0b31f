"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialize


def _towards(edges: DataFrame, outward: bool) -> DataFrame:
    """One star step over edges (a, b) with a > b.

    Outward, every node links its larger neighbours to the least node it knows;
    inward, it links itself and its smaller neighbours to the least of them.
    """
    seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if outward else edges
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = seen.join(least, "a")
    if outward:
        made = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        made = (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.withColumnRenamed("least", "b")))
    return made.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root): every node of ``edges`` (a, b), apart from the roots
    themselves, with the least node it is connected to.

    Star steps alternate until nothing changes, which takes a number of rounds
    that grows with the logarithm of the graph's size.  Each round is written
    to the checkpoint folder, so neither lineage nor the driver grows.
    """
    edges = materialize(edges.filter("a is not null and b is not null and a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        edges = materialize(_towards(_towards(edges, outward=True), outward=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
