"""Top-k reports.

``row_number() <= k`` over a window is planned by Spark with a partial
group limit before the shuffle, so each task forwards at most k rows per
group and a hot group never arrives whole in one task.  A global top-k is a
``TakeOrderedAndProject``: per-task top k, merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (no gaps)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
