"""Robot scoring: per-player activity features and a logistic model learned
from moderation verdicts with Spark ML.

Predictions for labelled players are cross-fitted: players are split into
folds (stratified by label, so every training set holds both classes), and
each fold is scored by a model trained on the other folds only.  Unlabelled
players are scored by a model trained on every label, which is also the
model saved for scoring new players.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["log_events", "mean_score", "max_score", "high_share", "score_std",
            "log_events_per_hour", "teams"]
# Scores at or above this count as high for the ``high_share`` feature.
HIGH_SCORE = 40


def player_features(events: DataFrame) -> DataFrame:
    """Activity features per player from their valid events."""
    hours = F.count_distinct(F.window("ts", "1 hour").start)
    s = F.col("score").cast("double")
    return (events.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(s).alias("mean_score"), F.max(s).alias("max_score"),
        F.avg((F.col("score") >= HIGH_SCORE).cast("double")).alias("high_share"),
        F.coalesce(F.stddev_pop(s), F.lit(0.0)).alias("score_std"),
        hours.alias("_hours"), F.count_distinct("team").cast("double").alias("teams"))
        .withColumn("log_events", F.log1p(F.col("_n").cast("double")))
        .withColumn("log_events_per_hour", F.log1p(F.col("_n") / F.col("_hours")))
        .drop("_n", "_hours"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, maxIter=100)])


def _fit(labelled: DataFrame) -> PipelineModel:
    """A fitted pipeline without its training summary, which holds on to the
    session and can't be sent to tasks once the session has observed a metric."""
    model = _pipeline().fit(labelled)
    model.stages[-1]._java_obj.setSummary(labelled.sparkSession._jvm.scala.Option.empty())
    return model


def _weighted(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    total = labelled.count()
    return (labelled.join(F.broadcast(counts), "label")
            .withColumn("weight", F.lit(total) / (F.lit(2.0) * F.col("_c"))).drop("_c"))


def _assign_folds(lab: DataFrame, k: int) -> DataFrame:
    """Fold per labelled player: each class is dealt evenly in hash order, so
    that every fold (and every training set) holds some of it.  Players are
    numbered within ranges of the hash, after the players of lower ranges, so a
    large class is numbered by many tasks."""
    ranged = lab.withColumn("_hash", F.xxhash64("user_name")).withColumn("_range", F.shiftright("_hash", 52))
    earlier = ranged.groupBy("label", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "label", "_range", F.coalesce(F.sum("_n").over(
            Window.partitionBy("label").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy("label", "_range").orderBy("_hash", "user_name"))
    return (ranged.withColumn("_within", within).join(F.broadcast(earlier), ["label", "_range"])
            .withColumn("fold", ((F.col("_earlier") + F.col("_within") - 1) % k).cast("int"))
            .drop("_hash", "_range", "_within", "_earlier"))


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn(
        "p_robot", vector_to_array(F.col("probability"))[1])


def fit_and_score(features: DataFrame, labels: DataFrame, folds: int = 5,
                  model_path: str | None = None) -> DataFrame:
    """``user_name, p_robot, is_robot, labelled`` for every player.

    ``labels`` has ``user_name, is_robot_label`` (boolean, non-null).
    """
    lab = (features.join(labels, "user_name")
           .withColumn("label", F.col("is_robot_label").cast("double")).drop("is_robot_label"))
    per_class = lab.groupBy("label").count().collect()
    smallest = min((r["count"] for r in per_class), default=0)
    k = max(2, min(folds, smallest)) if len(per_class) == 2 else 0
    if k == 0:
        raise ValueError("need labelled players of both classes to learn a model")
    lab = _weighted(_assign_folds(lab, k)).cache()
    scored = []
    for i in range(k):
        m = _fit(lab.where(F.col("fold") != i))
        scored.append(_score(m, lab.where(F.col("fold") == i)).select("user_name", "p_robot"))
    full = _fit(lab)
    if model_path:
        full.write().overwrite().save(model_path)
    unlabelled = features.join(lab.select("user_name"), "user_name", "left_anti")
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    labelled_scores = out.withColumn("labelled", F.lit(True))
    rest = _score(full, unlabelled).select("user_name", "p_robot").withColumn("labelled", F.lit(False))
    return (labelled_scores.unionByName(rest)
            .select("user_name", "p_robot", (F.col("p_robot") >= 0.5).alias("is_robot"), "labelled"))
