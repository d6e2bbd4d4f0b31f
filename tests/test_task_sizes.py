"""What one task sorts does not grow with the input."""

from pyspark.sql import functions as F

from tally.operators.messages import distinct_messages
from tally.operators.milestones import threshold_crossings
from tally.sources import tables


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    row = F.struct(F.lit("f").alias("file"), F.col("id").alias("row")).alias("pos")
    messages = spark.range(1000).select(F.col("id").cast("string").alias("msg_id"), row)
    assert distinct_messages(messages, "pos").rdd.getNumPartitions() == 20
    scores = spark.range(1000).select((F.col("id") % 100).alias("team"), row, F.lit(7).alias("score"))
    assert threshold_crossings(scores, ["team"], threshold=10).rdd.getNumPartitions() == 20
