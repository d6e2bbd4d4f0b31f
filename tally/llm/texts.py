"""Whole texts as numpy byte arrays inside Arrow tasks.

``map_texts`` runs a function over the text column of every Arrow batch and
adds its results as columns.  ``text_blocks`` cuts a batch into blocks of about
a megabyte, so that the arrays a function builds per byte stay small; only a
text longer than a block is cut itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.session import ship_library

BLOCK_BYTES = 1 << 20

# What separates words: the space and the control characters tab to return.
SPACES = " \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (row numbers, texts) blocks of at most about ``limit`` bytes.

    Null texts count as empty.  A text above ``limit`` comes as several pieces
    with the same row number, cut at every ``limit`` characters.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, n = 0, len(texts)
    while first < n:
        base = ends[first - 1] if first else 0
        last = int(np.searchsorted(ends, base + limit, side="right"))
        if last > first:
            yield np.arange(first, last), texts.slice(first, last - first)
            first = last
            continue
        whole = texts[first].as_py()
        for at in range(0, len(whole), limit):
            yield np.array([first]), pa.array([whole[at:at + limit]])
        first += 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the texts' offsets in it
    (one more than there are texts)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``text_bytes``, with one space before each text and three after it."""
    return text_bytes(pc.binary_join_element_wise(" ", texts, "   ", ""))


@lru_cache(maxsize=4)
def _powers(factor: int, n: int) -> np.ndarray:
    factors = np.full(n, factor, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in ``data`` (from ``padded_bytes``), and the
    positions where the words start and end."""
    edges = np.diff((~_IS_SPACE[data]).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    size = 1 << max(len(data) - 1, 1).bit_length()
    sums = np.cumsum((data + np.uint64(1)) * _powers(_FACTOR, size)[:len(data)])
    hashes = (sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, size)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32), starts, ends


def gram_buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of four bytes into one of ``2**bits`` buckets.

    Texts are padded with spaces, so a short text has grams too.  Returns the
    bucket per byte position and the position where each text starts; positions
    that run over a text's end hold the extra bucket ``2**bits``.
    """
    data, offsets = padded_bytes(texts)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    code = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    code *= np.uint32(2654435761)
    buckets = (code >> np.uint32(32 - bits)).astype(np.int64)
    buckets[(offsets[1:, None] - np.array([1, 2, 3])).ravel()] = 1 << bits
    return buckets, offsets[:-1]


def sum_by_text(weights: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the sum of the weights of its grams' buckets."""
    return np.add.reduceat(weights[buckets], starts, dtype=np.float64)


def count_grams(docs: DataFrame, text: str, label: str, bits: int, fold: bool = False) -> DataFrame:
    """Rows (label, bucket, n): how often each gram bucket occurs in the texts
    of each label, with A-Z folded to a-z on request.

    Every task adds up its own texts first, so the shuffle carries at most one
    row per task, label and bucket.  Rows with a null text or label don't count.
    """
    ship_library(docs.sparkSession)
    size = 1 << bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("label")
            for value in pc.unique(labels).to_pylist():
                total = totals.setdefault(value, np.zeros(size + 1, np.int64))
                own = batch.column("text").filter(pc.equal(labels, value))
                for _, block in text_blocks(own):
                    block = pc.ascii_lower(block) if fold else block
                    total += np.bincount(gram_buckets(block, bits)[0], minlength=size + 1)
        for value, total in totals.items():
            used = np.flatnonzero(total[:size])
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                names=["label", "bucket", "n"])

    rows = docs.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
    return (rows.filter("label is not null and text is not null")
            .mapInArrow(run, "label string, bucket long, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")))


def map_texts(docs: DataFrame, text: str, fields: str,
              make: Callable[[pa.Array], list]) -> DataFrame:
    """Add columns ``fields`` (a DDL string) that ``make`` returns for the texts
    of each Arrow batch.  An input column of the same name is replaced, unless
    it is the text column, which ``make`` still reads."""
    ship_library(docs.sparkSession)
    added = StructType.fromDDL(fields)
    keep = [c for c in docs.columns if c.lower() not in {f.name.lower() for f in added}]
    schema = StructType([docs.schema[c] for c in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = make(batch.column(text))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in keep] + [pa.array(x) for x in made],
                    names=keep + [f.name for f in added])

    return docs.mapInArrow(run, schema)
