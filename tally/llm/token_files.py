"""Token ids of whole documents in ORC files.

Each file holds a range of document ids in ascending order, so stripe and row
group statistics prune a read by id, and a Bloom filter on the id settles point
lookups.  ORC stores the ids with its integer run-length encoding, and readers
split a file at its stripes.

The tokenizer's byte-level BPE never merges across the boundary before a space
that a word follows, so each distinct word is encoded once and reused.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.texts import map_texts
from tally.session import materialize

END_ID = 0
STRIPE_BYTES = 64 << 20
# Words a task's worker keeps encoded, at most about: those of late and of the time before.
KEPT_WORDS = 1_000_000

# A space that a word follows.  Python's white space includes all of the
# tokenizer's, so no run of white space is ever cut.
_CUT = re.compile(r" (?=\S)")
_MARKS = ".,;:!?%*$&#|"
# A line break alone between words is a unit of its own.
_LONE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")

# Byte-level BPE writes every byte as a character: visible Latin-1 characters
# stand for themselves, the others for the code points from 256 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Store(dict):
    """Keeps what ``make`` returns for each key asked for, until ``age`` was called
    twice since the key was last new."""

    def __init__(self, make: Callable[[str], bytes | None]):
        super().__init__()
        self.make = make
        self.earlier: dict[str, bytes | None] = {}

    def __missing__(self, key: str) -> bytes | None:
        value = self[key] = self.earlier[key] if key in self.earlier else self.make(key)
        return value

    def age(self) -> None:
        self.earlier = self.copy()
        self.clear()


class WordEncoder:
    """Encodes texts like the tokenizer file at ``path``, word by word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.bpe = self.tokenizer.model.tokenize
        # Texts may spell out special tokens, which cut a text before it is parted.
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # Words after a space, and lines, letters and marks without one.
        self.words = _Store(self._encode_word)
        self.parts = _Store(lambda part: self._encode_line(part, ""))

    def _encode(self, piece: str) -> bytes:
        return array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes | None:
        """The ids of a space and ``word``.  A word that is empty or starts with
        white space continues the run before it and can't be encoded alone."""
        if not word or word[0].isspace():
            return None
        if "\n" in word:
            first, *rest = _LONE_BREAK.split(word)
            if rest:
                return self.parts["\n"].join([self.words[first]] + [self.parts[line] for line in rest])
        return self._encode_line(word, " ")

    def _encode_line(self, word: str, lead: str) -> bytes:
        """The ids of ``lead``, a space or nothing, and ``word``."""
        if not word.isalpha():
            letters = word.rstrip(_MARKS)
            if letters == word or not letters.isalpha():
                return self._encode(lead + word)
            # The tokenizer parts letters from the marks after them.
            return (self.words if lead else self.parts)[letters] + self.parts[word[len(letters):]]
        # Letters, with a space before them or not, are one unit, which the BPE
        # model takes directly.
        unit = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("i", [t.id for t in self.bpe("\u0120" + unit if lead else unit)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        if self.special.search(text):
            return self._encode(text)
        if len(self.words) + len(self.parts) > KEPT_WORDS // 2:
            self.words.age()
            self.parts.age()
        first, *rest = text.split(" ")
        ids = list(map(self.words.__getitem__, rest))
        if None in ids:
            first, *rest = _CUT.split(text)
            ids = [self._encode(" " + w) for w in rest]
        return (self._encode(first) if first else b"") + b"".join(ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids``, an array of the text's token ids with END_ID at its end.

    ``tokenizer`` is a tokenizer file that every worker can open.  A null text
    counts as empty.
    """
    def make(texts: pa.Array) -> list:
        encoder = _encoder(tokenizer)
        end = np.array([END_ID], np.int32).tobytes()
        coded = [encoder.encode(t.as_py() or "") + end for t in texts]
        offsets = np.cumsum([0] + [len(c) // 4 for c in coded])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                         pa.array(np.frombuffer(b"".join(coded), np.int32)))]

    return map_texts(docs, text, "ids array<int>", make)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write columns ``key`` and ``ids`` to ORC files below ``path``, in
    ascending key order within and across files; null keys come first."""
    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    (tokenize(ordered, tokenizer, text).select(key, "ids").write
     .option("orc.bloom.filter.columns", key).option("orc.create.index", "true")
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", kind: str = "long") -> DataFrame:
    """The written rows; filters on the key skip stripes and row groups."""
    return spark.read.schema(f"`{key}` {kind}, ids array<int>").orc(path)


def token_offsets(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows (key, start, n_tokens, ids_crc32) of token files: where each
    document's ids start in the whole sequence, how many it has, and their
    checksum as little-endian unsigned 32-bit integers.

    Files hold separate key ranges, so a running sum within each file and one
    over the files' totals give every start.  Rows that share a key count from
    the shortest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            ends = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            sums = [crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=["file", "key", "n_tokens", "ids_crc32"])

    kind = tokens.schema[key].dataType.simpleString()
    rows = materialize(tokens.select(F.col("_metadata.file_path").alias("file"), F.col(key).alias("key"), "ids")
                       .mapInArrow(run, f"file string, key {kind}, n_tokens long, ids_crc32 long"))
    before = F.sum("n_tokens").over
    files = rows.groupBy("file").agg(F.min("key").alias("first"), F.sum("n_tokens").alias("n_tokens"))
    files = files.select("file", F.coalesce(before(
        Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("file").orderBy("key", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, 0)
    return (rows.withColumn("through", before(inside)).join(files, "file")
            .select(F.col("key").alias(key), (F.col("earlier") + F.col("through") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))
