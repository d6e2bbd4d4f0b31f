"""Word counts and line statistics over text.

Words come from ``regexp_extract_all`` on Unicode letter runs, exploded with
``posexplode`` – no Python on the hot path.  Counting is a partial-then-final
hash aggregate, so a very common word never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tally.functions.text import (WORD_PATTERN, format_pair, full_match, is_blank,
                                  utf16_length, words)

DEFAULT_FILTER_PATTERN = "Flourish|stomach"


def tokenize(df: DataFrame, line: str = "line", keep: list[str] | None = None,
             pattern: str = WORD_PATTERN, with_pos: bool = False) -> DataFrame:
    """One row per word occurrence: ``*keep, [pos,] word``; pos is 1-based."""
    keep = keep or []
    arr = words(F.col(line), pattern)
    if with_pos:
        return (df.select(*keep, F.posexplode(arr).alias("_i", "word"))
                .select(*keep, (F.col("_i") + 1).cast("int").alias("pos"), "word"))
    return df.select(*keep, F.explode(arr).alias("word"))


def count_per_element(df: DataFrame, *cols: str | Column, name: str = "count") -> DataFrame:
    """Occurrences of each distinct value (per window if one is a column)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_words(lines: DataFrame, line: str = "line", by: list[str] | None = None,
                pattern: str = WORD_PATTERN) -> DataFrame:
    """``*by, word, count`` over all lines."""
    by = by or []
    return count_per_element(tokenize(lines, line, by, pattern), *by, "word")


def format_counts(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Render each row as ``word: count`` in column ``value``."""
    return counts.select(format_pair(F.col(word), F.col(count)).alias("value"))


def filter_full_match(df: DataFrame, pattern: str = DEFAULT_FILTER_PATTERN,
                      col: str = "word", observation: Observation | None = None) -> DataFrame:
    """Keep rows whose whole ``col`` matches ``pattern`` (case-sensitive).

    With an ``Observation`` the matched and unmatched rows are reported as
    metrics ``matched`` and ``unmatched`` (distinct words when applied to
    word counts).
    """
    m = full_match(F.col(col), pattern)
    if observation is not None:
        df = df.observe(observation, F.count_if(m).alias("matched"),
                        F.count_if(~m).alias("unmatched"))
    return df.where(m)


def match_counts(counts: DataFrame, pattern: str = DEFAULT_FILTER_PATTERN,
                 col: str = "word") -> DataFrame:
    """One row ``matched, unmatched`` of distinct values."""
    m = full_match(F.col(col), pattern)
    return counts.agg(F.count_if(m).alias("matched"), F.count_if(~m).alias("unmatched"))


def line_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``lines, blank_lines, total_length, min_length, max_length,
    mean_length``; length in UTF-16 code units of the untrimmed line."""
    n = utf16_length(F.col(line))
    return (lines.select(n.alias("_n"), is_blank(F.col(line)).alias("_b"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("_b").alias("blank_lines"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_length"),
                 F.min("_n").alias("min_length"),
                 F.max("_n").alias("max_length"))
            .withColumn("mean_length", F.col("total_length") / F.col("lines")))


def distinct_line_counts(lines: DataFrame, line: str = "line", doc: str = "doc_name") -> DataFrame:
    """``line, count, files`` per exact line value.

    Pre-aggregates (line, doc) pairs so the distinct-file count needs no
    second pass over the raw rows.
    """
    per_doc = lines.groupBy(line, doc).agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy(line).agg(F.sum("_n").alias("count"),
                                     F.count(F.lit(1)).alias("files"))


def spread_timestamps(df: DataFrame, key_cols: list[str], min_ms: int, max_ms: int,
                      name: str = "ts") -> DataFrame:
    """Give each row a stand-in millisecond time in ``[min_ms, max_ms)``.

    The time is a 64-bit hash of the row key mapped onto the interval, so it
    depends only on the key and the interval: reruns and retried tasks agree,
    and the hash spreads keys evenly.
    """
    if max_ms <= min_ms:
        raise ValueError("max_time must be after min_time")
    span = max_ms - min_ms
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(min_ms), F.lit(max_ms))
    return df.withColumn(name, F.timestamp_millis(F.lit(min_ms) + F.pmod(h, F.lit(span))))


def approx_distinct_words(lines: DataFrame, by: str, line: str = "line",
                          rsd: float = 0.01) -> DataFrame:
    """``by, approx_distinct, exact_tokens``: HyperLogLog++ estimate of the
    distinct words per group, exact token count."""
    toks = tokenize(lines, line, [by])
    return toks.groupBy(by).agg(F.approx_count_distinct("word", rsd).alias("approx_distinct"),
                                F.count(F.lit(1)).alias("exact_tokens"))
