"""Moderation verdicts on players (table ``account_reviews``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """One row per reviewed user: the verdict of the latest review (by
    ``reviewed_at``, ties to the larger ``review_id``), even when null, and
    the number of reviews.  A partial-aggregated ``max_by``: replaying
    reviews changes nothing."""
    order = F.struct("reviewed_at", "review_id")
    return (reviews.groupBy("user_name").agg(
        F.max_by(F.struct("verdict", "reviewed_at", "review_id"), order).alias("l"),
        F.count_distinct("review_id").alias("reviews"))
        .select("user_name", F.col("l.verdict").alias("verdict"),
                F.col("l.reviewed_at").alias("reviewed_at"),
                F.col("l.review_id").alias("review_id"), "reviews"))
