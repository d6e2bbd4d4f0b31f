"""User functions over rows, for logic that built-in expressions cannot say.

Prefer Column expressions; these wrappers run Python on Arrow batches
(vectorized pandas), never one row at a time through the JVM boundary.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, fn: Callable[..., pd.Series], return_type: str, inputs: list[str],
             out: str) -> DataFrame:
    """Add column ``out`` = ``fn(*input_series)``; ``fn`` maps pandas Series
    of one Arrow batch to a Series of the same length (a one-to-one user
    function)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                  setup: Callable[[], object] | None = None) -> DataFrame:
    """Apply a one-to-many user function batch by batch.

    ``fn(batch)`` (or ``fn(batch, resource)`` with ``setup``) returns any
    number of rows per input row, in ``schema``.  ``setup`` runs once per
    task, for example to load a model or open a client.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        for pdf in batches:
            out = fn(pdf, resource) if setup else fn(pdf)
            if len(out):
                yield out
    return df.mapInPandas(run, schema)


def explode_column(df: DataFrame, arr: Column, name: str, keep: list[str]) -> DataFrame:
    """One-to-many with a built-in generator: one row per array element."""
    return df.select(*keep, F.explode(arr).alias(name))
