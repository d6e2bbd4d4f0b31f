"""Threshold crossings of running totals, in a given order.

A row is emitted when a key's running total passes a new multiple of the
threshold (``old div t < new div t``, integer division truncating toward
zero); jumping several multiples gives one row.

The running total is a prefix sum in the order column.  A single window
partitioned by key would put a hot key (a team with a third of all rows) in
one task, so the sum is taken in two levels: rows are cut into position
buckets, each (key, bucket) is summed, the bucket sums are prefix-summed per
key (a small table), and each bucket then runs its own short running sum
starting from that offset.  Crossing numbers are assigned the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.tables import deal

DEFAULT_THRESHOLD = 5000
DEFAULT_BUCKET_ROWS = 1 << 20


def _bucket_of(order: str, bucket_rows: int) -> Column:
    # Arrival positions are (file, row); buckets are runs of rows in a file.
    o = F.col(order)
    return F.struct(o["file"].alias("file"),
                    F.floor(o["row"] / F.lit(bucket_rows)).alias("block"))


def _prefix_before(df: DataFrame, keys: list[str], value: str, bucket: str) -> DataFrame:
    """Per (keys, bucket): the sum of ``value`` over earlier buckets."""
    sums = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_sum"))
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*keys, bucket,
                       F.coalesce(F.sum("_bucket_sum").over(w), F.lit(0)).alias("_offset"))


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                bucket_rows: int = DEFAULT_BUCKET_ROWS, rows: int | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``order``,
    current row included.  ``order`` is an arrival-position struct
    ``(file, row)``.  ``rows``, about how many there are, sets the number of
    tasks."""
    b = df.withColumn("_bucket", _bucket_of(order, bucket_rows))
    offsets = _prefix_before(b, keys, value, "_bucket")
    if rows is not None:
        b = deal(b, rows, *keys, "_bucket")
    w = (Window.partitionBy(*keys, "_bucket").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (b.join(offsets, keys + ["_bucket"])
            .withColumn(out, F.col("_offset") + F.sum(value).over(w))
            .drop("_offset", "_bucket"))


def threshold_crossings(events: DataFrame, keys: list[str], order: str = "pos",
                        score: str = "score", threshold: int = DEFAULT_THRESHOLD,
                        bucket_rows: int = DEFAULT_BUCKET_ROWS,
                        start: DataFrame | None = None) -> DataFrame:
    """``*keys, crossing_seq, total_score`` for every crossing, per key, of a
    new multiple of ``threshold`` by the running total in ``order``.

    ``start`` (``*keys, start_total, start_crossings``, one row per key)
    continues totals and crossing numbers from earlier input, as a stream
    does from one micro-batch to the next.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    rows = events.count()
    ev = events.select(*keys, order, F.col(score).cast("long").alias("_v"))
    if start is not None:
        ev = ev.join(start.select(*keys, "start_total", "start_crossings"), keys, "left")
    else:
        ev = ev.withColumn("start_total", F.lit(None)).withColumn("start_crossings", F.lit(None))
    ev = (ev.withColumn("_t0", F.coalesce(F.col("start_total").cast("long"), F.lit(0).cast("long")))
          .withColumn("_c0", F.coalesce(F.col("start_crossings").cast("long"), F.lit(0).cast("long")))
          .drop("start_total", "start_crossings"))
    run = running_sum(ev, keys, order, "_v", "_run", bucket_rows, rows).withColumn(
        "total_score", F.col("_t0") + F.col("_run"))
    crossed = (run.where(F.expr(f"(total_score - _v) div {threshold}")
                         < F.expr(f"total_score div {threshold}"))
               .withColumn("_one", F.lit(1).cast("long")))
    numbered = running_sum(crossed, keys, order, "_one", "_seq", bucket_rows, rows)
    return numbered.select(*keys, (F.col("_c0") + F.col("_seq")).cast("int").alias("crossing_seq"),
                           "total_score")
