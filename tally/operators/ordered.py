"""Per-key "next row" in an order, without putting a hot key in one task.

``lead`` over a window partitioned only by key would send all rows of a key
to one task.  Here rows are also cut into order buckets: inside a
(key, bucket) the next row is an ordinary ``lead``; for the last row of a
bucket it is the first row of the key's next non-empty bucket, found on the
small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_in_order(df: DataFrame, keys: list[str], order: str, bucket: str,
                  value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order``
    (null for the key's last row).  ``bucket`` must be non-decreasing in
    ``order`` (for example a day or a position block)."""
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    firsts = (df.groupBy(*keys, bucket)
              .agg(F.min_by(F.col(value), F.col(order)).alias("_first")))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    nxt = firsts.select(*keys, bucket, F.lead("_first").over(wb).alias("_next_bucket_first"))
    return (df.withColumn("_lead", F.lead(value).over(w))
            .join(nxt, keys + [bucket])
            .withColumn(out, F.coalesce(F.col("_lead"), F.col("_next_bucket_first")))
            .drop("_lead", "_next_bucket_first"))
