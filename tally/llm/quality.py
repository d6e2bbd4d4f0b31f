"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of texts labelled good and one
of the raw corpus, give each document the log-ratio of its probabilities under
them.  Adding Gumbel noise and keeping the documents with the largest sums
draws a sample without replacement that follows the good texts.

An n-gram is a run of four bytes; inside a word that repeats the word before
it, every position counts as one special gram, so that texts which say the same
word over and over look unlike good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import gram_buckets, map_texts, padded_bytes, text_blocks, word_hashes
from tally.session import materialize, ship_library

BUCKET_BITS = 14
REPEATED = (1 << BUCKET_BITS) - 1
# Every text carries the same weight in a model, however long it is.
TEXT_WEIGHT = 1 << 24
PRIOR_TEXTS = 30
# A text's grams depend on each other (neighbours share bytes, one language or
# topic runs through it), so a text counts as this many independent ones at most.
EVIDENCE = 75


def quality_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Gram buckets of the texts, and where each text starts."""
    buckets, starts = gram_buckets(texts, BUCKET_BITS)
    hashes, first, last = word_hashes(padded_bytes(texts)[0])
    again = np.flatnonzero((hashes[1:] == hashes[:-1])
                           & (np.searchsorted(starts, first[1:]) == np.searchsorted(starts, first[:-1]))) + 1
    marks = np.zeros(len(buckets) + 1, np.int8)
    marks[first[again]] += 1
    marks[last[again]] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8).view(bool)
    buckets[inside & (buckets < 1 << BUCKET_BITS)] = REPEATED
    return buckets, starts


def gram_totals(docs: DataFrame, text: str) -> np.ndarray:
    """The share of each gram bucket, summed over all texts of ``docs``."""
    ship_library(docs.sparkSession)
    size = 1 << BUCKET_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                buckets, starts = quality_grams(block)
                length = np.diff(np.append(starts, len(buckets)))
                total += np.bincount(buckets, np.repeat(TEXT_WEIGHT // length, length), size + 1)
        used = np.flatnonzero(total[:size])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))],
                                         names=["bucket", "n"])

    counts = (docs.select(text).filter(F.col(text).isNotNull()).mapInArrow(run, "bucket long, n long")
              .groupBy("bucket").agg(F.sum(F.col("n").cast("double")).alias("n")).toPandas())
    shares = np.zeros(size)
    shares[counts["bucket"].to_numpy(int)] = counts["n"].to_numpy(float) / TEXT_WEIGHT
    return shares


def importance_weights(docs: DataFrame, good: DataFrame, text: str = "text") -> np.ndarray:
    """Per gram bucket, the log-ratio of its shares in ``good`` and in ``docs``.

    The good model starts from PRIOR_TEXTS texts like the raw ones, so few good
    texts can't rule out grams that they merely happen to lack.
    """
    size = 1 << BUCKET_BITS
    raw = gram_totals(docs, text) + 1 / size
    raw /= raw.sum()
    model = gram_totals(good, text) + 1 / size + PRIOR_TEXTS * raw
    return np.append(np.log(model / model.sum()) - np.log(raw), 0.0)


def weigh(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``log_weight``, the log-ratio of each text's probabilities under the
    two models, for EVIDENCE grams of it or a quarter of its own if fewer."""
    def make(texts: pa.Array) -> list:
        total, grams = np.zeros(len(texts)), np.zeros(len(texts))
        for rows, block in text_blocks(texts):
            buckets, starts = quality_grams(block)
            np.add.at(total, rows, np.add.reduceat(weights[buckets], starts))
            np.add.at(grams, rows, np.diff(np.append(starts, len(buckets))))
        return [total / np.maximum(grams, 1) * np.minimum(grams / 4, EVIDENCE)]

    return map_texts(docs, text, "log_weight double", make)


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest value of ``column`` (the smallest for a larger ``k``).

    Spark counts values in a thousand bins and then looks only inside the bin
    that holds the rank, until all values there are equal; nothing is sorted.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None:
        return None
    k = min(k, values.filter(F.col(column).isNotNull()).count())
    while low < high:
        width = (high - low) / 1000
        inside = F.col(column).between(low, high)
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(999)) if width else F.lit(0)
        bins = (values.filter(inside).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for b in bins:
            if k <= b.n:
                low, high = b.low, b.high
                break
            k -= b.n
    return low


def gumbel(key: str, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the row's key and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text",
             worst: float = -10.0, seed: int = 7) -> DataFrame:
    """Draw the documents that follow the good texts; adds ``log_weight``.

    The sample's size is the number of documents whose log-odds of following the
    good model lie above ``worst``, a bar only plainly different texts miss; the
    Gumbel top-k then decides which ones.  Null texts and texts without a word
    are never drawn; documents tied with the last one all are.
    """
    weighed = weigh(docs.filter(F.col(text).rlike(r"[^\x20\x09-\x0D]")), weights, text)
    keyed = weighed.withColumn("gumbel_key", F.col("log_weight") + gumbel(key, seed))
    keys = materialize(keyed.select("log_weight", "gumbel_key"))
    size = keys.filter(F.col("log_weight") > worst).count()
    bar = kth_largest(keys, "gumbel_key", size) if size else None
    return keyed.filter(F.col("gumbel_key") >= F.lit(bar).cast("double")).drop("gumbel_key")
