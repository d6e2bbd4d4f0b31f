"""Repeated outlier removal: flag, drop, recompute the mean, until stable."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.events import DEFAULT_OUTLIER_WEIGHT, window_means
from tally.session import ensure_checkpoint_dir


def iterative_outliers(totals: DataFrame, weight: float = DEFAULT_OUTLIER_WEIGHT) -> DataFrame:
    """Flag users round after round, per window.

    Round 1 compares every user total with the mean of all totals in its
    window; each later round recomputes the mean over users not flagged yet.
    A window drops out as soon as a round flags nobody in it, so later rounds
    only touch the windows still changing.  Each round is a distributed
    aggregate and join; the driver only counts new flags to decide whether to
    go on, and each round's result is checkpointed to the shared checkpoint
    folder so lineage stays short and a lost executor recomputes one round.

    Returns ``window_start, user_name, total_score, round, mean_total``.
    """
    spark = totals.sparkSession
    ensure_checkpoint_dir(spark)
    remaining = totals.select("window_start", "user_name", "total_score").checkpoint()
    found: list[DataFrame] = []
    for rnd in count(1):
        means = window_means(remaining).select("window_start", "mean_total")
        flagged = (remaining.join(means, "window_start")
                   .where(F.col("total_score") > F.col("mean_total") * F.lit(weight))
                   .withColumn("round", F.lit(rnd))
                   .select("window_start", "user_name", "total_score", "round", "mean_total")
                   .checkpoint())
        if flagged.isEmpty():
            break
        found.append(flagged)
        active = flagged.select("window_start").distinct()
        remaining = (remaining.join(active, "window_start", "left_semi")
                     .join(flagged.select("window_start", "user_name"),
                           ["window_start", "user_name"], "left_anti")
                     .checkpoint())
    if not found:
        return spark.createDataFrame(
            [], "window_start timestamp, user_name string, total_score bigint, "
                "round int, mean_total double")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
