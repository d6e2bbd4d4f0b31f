"""Folds of labelled players."""

from pyspark.sql import functions as F

from tally.operators.classifier import _assign_folds


def test_classes_of_every_size_are_dealt_evenly(spark):
    players = spark.range(5007).select(F.concat(F.lit("p"), "id").alias("user_name"),
                                       (F.col("id") < 7).cast("double").alias("label"))
    sizes = {}
    for r in _assign_folds(players, 5).groupBy("label", "fold").count().collect():
        sizes.setdefault(r.label, []).append(r["count"])
    assert sorted(sizes[0.0]) == [1000] * 5 and sorted(sizes[1.0]) == [1, 1, 1, 2, 2]
