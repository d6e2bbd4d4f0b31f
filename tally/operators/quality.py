"""Checks on results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ExpectationFailed(AssertionError):
    """A result differed from the rows it was expected to equal."""


def multiset_difference(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose count differs between the two inputs, with ``surplus`` =
    count in ``actual`` minus count in ``expected``.  One aggregate over the
    union; grouping treats nulls as equal values."""
    cols = actual.columns
    tagged = (actual.withColumn("_s", F.lit(1))
              .unionByName(expected.select(*cols).withColumn("_s", F.lit(-1))))
    return (tagged.groupBy(*cols).agg(F.sum("_s").alias("surplus"))
            .where(F.col("surplus") != 0))


def expect_rows(actual: DataFrame, expected: DataFrame, show: int = 10) -> None:
    """Fail unless ``actual`` equals ``expected`` as a multiset of rows; only
    up to ``show`` differing rows reach the driver for the message."""
    diff = multiset_difference(actual, expected).limit(show).collect()
    if diff:
        raise ExpectationFailed(f"result differs from the expected rows: {diff}")
