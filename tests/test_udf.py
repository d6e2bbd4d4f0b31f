"""User functions over Arrow batches."""

import pandas as pd

from tally.operators.udf import flat_map_rows, map_rows


def _upper(s: pd.Series) -> pd.Series:
    return s.str.upper()


def _split_words(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = [(k, w) for k, v in zip(pdf["k"], pdf["v"]) for w in (v or "").split()]
    return pd.DataFrame(rows, columns=["k", "w"])


def test_map_and_flat_map(spark):
    df = spark.createDataFrame([("a", "x y"), ("b", ""), ("c", None)], "k string, v string")
    up = {r.k: r.u for r in map_rows(df, _upper, "string", ["v"], "u").collect()}
    assert up == {"a": "X Y", "b": "", "c": None}
    words = sorted(tuple(r) for r in flat_map_rows(df, _split_words, "k string, w string").collect())
    assert words == [("a", "x"), ("a", "y")]
