"""Jobs that combine game activity with moderation verdicts (table
``account_reviews``: ``review_id, user_name, reviewed_at, verdict, note``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.classifier import fit_and_score, player_features
from tally.operators.reviews import latest_verdicts
from tally.plans import archive, live
from tally.session import job_dir
from tally.sources.tables import read_table

TABLE = "account_reviews"


def latest_review_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current verdict per reviewed player."""
    return latest_verdicts(read_table(spark, base_dir, TABLE))


def upsert_verdicts(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Add a batch of reviews to a per-user verdict table and return the
    table.  Reviews are appended as one committed load; the table keeps the
    latest review per user, so replaying reviews changes nothing."""
    from tally.sinks import tables as tb
    reviews = read_table(spark, base_dir, TABLE)
    load = spark.createDataFrame([(base_dir,)], "source string")
    tb.append_once(spark, table, reviews.drop("note"), load)
    return latest_verdicts(tb.read_committed(spark, table))


def unreviewed_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly outliers of the archived logs with no conclusive verdict yet."""
    flagged = archive.hourly_outlier_users(spark, base_dir)
    verdicts = latest_review_verdicts(spark, base_dir).where(F.col("verdict").isNotNull())
    return (flagged.join(verdicts.select("user_name"), "user_name", "left_anti")
            .groupBy("user_name").agg(
                F.count(F.lit(1)).alias("flagged_windows"),
                F.min("window_start").alias("first_flagged"),
                F.max("total_score").alias("max_total")))


def robot_classifier(spark: SparkSession, base_dir: str, model_path: str | None = None,
                     folds: int = 5) -> DataFrame:
    """Robot probability for every player of the live topic, learned from
    the current verdicts; the model trained on all labels is saved to
    ``model_path`` (by default a job folder below the checkpoint root)."""
    feats = player_features(live.parse_score_messages(spark, base_dir)).cache()
    labels = (latest_review_verdicts(spark, base_dir).where(F.col("verdict").isNotNull())
              .select("user_name", (F.col("verdict") == "robot").alias("is_robot_label")))
    path = model_path or job_dir(spark, "robot_classifier") + "/model"
    return fit_and_score(feats, labels, folds, path)
