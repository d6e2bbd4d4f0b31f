"""Remove passages that occur again, found by sorting suffixes over buckets.

A string of WINDOW bytes counts as repeated where it also starts earlier: in a
document with a smaller id, or before in the same one.  Only suffixes that can
share that much with another are sorted:

1. Every string is filed under one of its own GRAM-byte parts, the one with the
   least hash.  Equal strings pick the same part, neighbouring strings mostly
   share theirs, so one text in about forty positions is kept.
2. Parts that occur once in all texts are dropped.
3. What is left is cut into pieces: the suffix from the part on, and the bytes
   before it that its strings need.  Sampled splitters range-partition the
   suffixes by their leading bytes; each bucket sorts its strings and marks all
   but the first of equal ones.
4. A part that very many texts share would fill one bucket.  Its strings are
   sorted one by one, by all their bytes and their position, so that equal ones
   may span several buckets; the first of a bucket is compared with the last of
   the buckets before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import text_bytes
from tally.session import materialize, ship_library

WINDOW = 100
GRAM = 24
# Parts that occur more often are sorted string by string.
COMMON = 10_000

# Bytes hashed at once, few enough for their arrays to stay in a core's cache.
_SLICE = 1 << 15
_INDEX = np.uint64((1 << 16) - 1)
# Bytes of text cut into pieces at once; only a longer text takes more.
_TEXT_BYTES = 1 << 22
_NO_ID = -(1 << 63)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from every position on."""
    words = data.astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] | words[size:] << np.uint64(8 * size)
    hashes = (words[:-16] * np.uint64(0x9E3779B97F4A7C15) + words[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F)
              + words[16:] * np.uint64(0x165667B19E3779F9))
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:][:n])


def filed_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings filed under the same part: where the first
    string starts, how many there are, where the part starts, and its hash."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1]), 1)
    np.add.at(edges, offsets[1:], -1)
    whole = np.cumsum(edges[:-1]) == 0
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    for at in range(0, len(data) - WINDOW + 1, _SLICE):
        hashes = _gram_hashes(data[at:at + _SLICE + WINDOW - 1])
        marked = hashes & ~_INDEX | np.arange(len(hashes), dtype=np.uint64)
        part = (_least_of(marked, WINDOW - GRAM + 1) & _INDEX).astype(np.int64)
        starts = np.flatnonzero(whole[at:at + len(part)])
        part = part[starts]
        new = np.flatnonzero(np.diff(starts, prepend=-2) + np.diff(part, prepend=-1) * _SLICE != 1)
        found.append((starts[new] + at, np.diff(new, append=len(starts)), part[new] + at, hashes[part[new]]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _small_slices(table: pa.Table) -> Iterator[pa.Table]:
    """Slices of at most _TEXT_BYTES of text, or of one row."""
    ends = np.cumsum(pc.binary_length(table["text"]).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(ends):
        end = max(np.searchsorted(ends, (ends[at - 1] if at else 0) + _TEXT_BYTES, side="right"), at + 1)
        yield table.slice(at, end - at)
        at = end


def _parts_of_texts(docs: DataFrame) -> DataFrame:
    """Rows (id, part): the hashes under which the strings of a text are filed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in _small_slices(pa.Table.from_batches([batch]))):
            data, offsets = text_bytes(texts["text"].combine_chunks())
            first, _, _, part = filed_strings(data, offsets)
            rows = np.searchsorted(offsets, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [texts["id"].combine_chunks().take(pa.array(rows)), pa.array(part.view(np.int64))], names=["id", "part"])

    return docs.select("id", "text").mapInArrow(run, "id long, part long")


def _flag(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``listed``, true for every id in ``ids`` and few others.

    The ids are hashed into a bit table of 2**17 rows of 64 bits, which is all
    that is broadcast at any size of the input."""
    spot = "pmod({0}, 131072)", "shiftleft(1L, cast(pmod(shiftright({0}, 17), 64) as int))"
    bits = ids.select(F.xxhash64("id").alias("h")).groupBy(F.expr(spot[0].format("h")).alias("spot")).agg(
        F.bit_or(F.expr(spot[1].format("h"))).alias("bits"))
    joined = docs.join(F.broadcast(bits), F.expr(spot[0].format("xxhash64(id)")) == F.col("spot"), "left")
    listed = F.expr(f"coalesce((bits & {spot[1].format('xxhash64(id)')}) <> 0, false)")
    return joined.withColumn("listed", listed).drop("spot", "bits")


def _equal_before(pieces: list[bytes], seen: dict[bytes, int]) -> np.ndarray:
    """For each piece the number under which the first equal one was ``seen``."""
    numbers = range(len(seen), len(seen) + len(pieces))
    return np.fromiter(map(seen.setdefault, pieces, numbers), np.int64, len(pieces))


def _pieces(docs: DataFrame) -> DataFrame:
    """Cut the strings of the parts listed with each text out of it.

    A row holds the suffix from the part on (``lead``), the bytes ``before`` it,
    and how many leading bytes its strings have in common (``depth``).  A piece
    that an earlier text of the same batch has is a repeat already: a negative
    depth tells the number of its strings, and ``lead`` just deals it out."""
    names = ["id", "tag", "start", "before", "lead", "depth"]

    def cut(table: pa.Table, parts: np.ndarray, common: np.ndarray, seen: dict[bytes, int]) -> Iterator[list]:
        data, offsets = text_bytes(table["text"].combine_chunks())
        first, count, at, part = filed_strings(data, offsets)
        kept = np.isin(part, parts)
        first, count, at, part = first[kept], count[kept], at[kept], part[kept]
        text, row = data.tobytes(), np.searchsorted(offsets, first, side="right") - 1
        numbers = np.arange(len(seen), len(seen) + len(first))
        known = _equal_before([text[i:j] for i, j in zip(first, first + count + WINDOW - 1)], seen) != numbers

        begins = known & ~((np.diff(first, prepend=-1) == np.roll(count, 1)) & (np.diff(row, prepend=-1) == 0)
                           & np.roll(known, 1))
        spots = np.flatnonzero(begins)
        if len(spots):
            totals = np.add.reduceat(np.where(known, count, 0), spots)
            deal = (first[spots] * 0x9E3779B1 + table["id"].to_numpy()[row[spots]]).tobytes()
            yield [row[spots], first[spots] - offsets[row[spots]], [b""] * len(spots),
                   [deal[i:i + 8] for i in range(0, len(deal), 8)], -totals]

        first, count, at, row, single = (x[~known] for x in (first, count, at, row, np.isin(part, common)))
        steps = np.where(single, count, 1)
        step = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
        row, single, first = np.repeat(row, steps), np.repeat(single, steps), np.repeat(first, steps) + step
        count, at = np.where(single, 1, np.repeat(count, steps)), np.where(single, first, np.repeat(at, steps))
        for a in range(0, len(first), 10_000):
            i, j, k = (x[a:a + 10_000] for x in (first, at, first + count + WINDOW - 1))
            yield [row[a:a + 10_000], i - offsets[row[a:a + 10_000]], [text[x:y] for x, y in zip(i, j)],
                   [text[x:y] for x, y in zip(j, k)], np.where(single[a:a + 10_000], WINDOW, GRAM)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("id", "ascending"), ("tag", "ascending")])
            same = [np.diff(table[c].to_numpy(), prepend=0) == 0 for c in ("id", "tag")]
            table = table.filter(pa.array(~(same[0] & same[1]) | (np.arange(len(same[0])) == 0)))
            parts, common = (np.unique(pc.list_flatten(batch.column(c)).to_numpy(zero_copy_only=False).view(np.uint64))
                             for c in ("parts", "common"))
            seen: dict[bytes, int] = {}
            for part in _small_slices(table):
                for row, start, before, lead, depth in cut(part, parts, common, seen):
                    taken = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].combine_chunks().take(taken), part["tag"].combine_chunks().take(taken),
                         pa.array(start), pa.array(before, pa.binary()), pa.array(lead, pa.binary()),
                         pa.array(depth.astype(np.int32))], names=names)

    return docs.mapInArrow(run, "id long, tag long, start long, before binary, lead binary, depth int")


def _mark(table: pa.Table, known: int) -> tuple[np.ndarray, ...]:
    """Runs (row, start, count) of strings in sorted pieces that equal one of an
    earlier piece; the first ``known`` rows are only compared with."""
    texts = pc.binary_join_element_wise(table["before"], table["lead"], b"").combine_chunks()
    place = np.stack([table[c].to_numpy() for c in ("id", "tag", "start")], axis=1)
    counts = pc.binary_length(texts).to_numpy() - WINDOW + 1
    equal = _equal_before(texts.to_pylist(), {})
    alone = np.flatnonzero(equal == np.arange(len(equal)))
    whole = np.flatnonzero((place != place[equal]).any(axis=1) & (np.arange(len(equal)) >= known))

    data, offsets = text_bytes(texts.take(pa.array(alone)).cast(pa.large_binary()).view(pa.large_string()))
    rows = np.repeat(np.arange(len(alone)), counts[alone])
    step = np.arange(len(rows)) - np.repeat(np.cumsum(counts[alone]) - counts[alone], counts[alone])
    strings = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[offsets[rows] + step]
    strings = np.ascontiguousarray(strings).view(f"S{WINDOW}").ravel()
    order = np.argsort(strings, kind="stable")
    strings = strings[order]
    new = np.concatenate([[True], strings[1:] != strings[:-1]])
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    rows = alone[rows]
    starts = place[rows, 2] + step
    other = (place[rows[order], :2] != place[rows[head], :2]).any(axis=1) | (starts[order] != starts[head])
    repeated = np.zeros(len(rows), bool)
    repeated[order] = other
    spots = np.flatnonzero(repeated & (rows >= known))
    new = np.flatnonzero((np.diff(spots, prepend=-2) != 1) | (np.diff(rows[spots], prepend=-1) != 0))
    return (np.concatenate([whole, rows[spots[new]]]), np.concatenate([place[whole, 2], starts[spots[new]]]),
            np.concatenate([counts[whole], np.diff(new, append=len(spots))]))


_MARKS = "id long, tag long, start long, count long, bucket int, string binary, last boolean"


def _sorted_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of one bucket, whose pieces come sorted by their leading bytes.

    Pieces with the same leading bytes are judged together.  Of single strings,
    which may go on for any number of rows, only the first is remembered.  The
    outermost single strings of the bucket are passed on with their bytes."""
    bucket, held, known, last = TaskContext.get().partitionId(), None, 0, None
    schema = pa.schema([("id", pa.int64()), ("tag", pa.int64()), ("start", pa.int64()), ("count", pa.int64()),
                        ("bucket", pa.int32()), ("string", pa.binary()), ("last", pa.bool_())])

    def settled(table: pa.Table, starts: pa.Array, counts: pa.Array) -> Iterator[pa.RecordBatch]:
        n = table.num_rows
        yield from pa.table([table["id"], table["tag"], starts, counts.cast(pa.int64()), pa.array([bucket] * n, pa.int32()),
                             pa.nulls(n, pa.binary()), pa.nulls(n, pa.bool_())], schema=schema).to_batches()

    def marks(table: pa.Table, known: int) -> Iterator[pa.RecordBatch]:
        if table.num_rows > known:
            rows, starts, counts = _mark(table, known)
            yield from settled(table.take(pa.array(rows)), pa.array(starts), pa.array(counts))

    def edge(row: dict, last: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{**row, "count": 1, "bucket": bucket, "string": row["lead"], "last": last}],
                                          schema=schema)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        passed = table.filter(pc.less(table["depth"], 0))
        if passed.num_rows:
            yield from settled(passed, passed["start"], pc.negate(passed["depth"]))
        table = table.filter(pc.greater(table["depth"], 0))
        if not table.num_rows:
            continue
        if last is None and table["depth"][0].as_py() == WINDOW:
            yield edge(table.slice(0, 1).to_pylist()[0], last=False)
        table = table if held is None else pa.concat_tables([held, table])
        last = table.slice(table.num_rows - 1).to_pylist()[0]
        leads = pc.binary_slice(table["lead"], 0, last["depth"])
        alike = pc.and_(pc.equal(leads, last["lead"][:last["depth"]]), pc.equal(table["depth"], last["depth"]))
        cut = pc.index(alike, True).as_py()
        if last["depth"] == WINDOW:
            yield from marks(table, known)
            held, known = table.slice(cut, 1), 1
        else:
            yield from marks(table.slice(0, cut), known)
            held, known = table.slice(cut), 0
    if held is not None:
        yield from marks(held, known)
        if last["depth"] == WINDOW:
            yield edge(last, last=True)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs (id, tag, start, count) of starts of repeated strings in ``docs``
    (id, tag, text)."""
    parts = _parts_of_texts(docs)
    often = parts.groupBy("part").agg(F.count("*").alias("n")).filter("n > 1")
    listed = materialize(parts.join(often, "part").groupBy("id").agg(
        F.collect_set("part").alias("parts"), F.collect_set(F.when(F.col("n") > COMMON, F.col("part"))).alias("common")))
    texts = _flag(docs, listed).filter("listed").select("id", "tag", "text").join(listed, "id")
    lead, single = F.expr("if(depth > 0, substring(lead, 1, depth), lead)"), F.col("depth") == WINDOW
    places = [F.when(single, F.col(c)) for c in ("id", "tag", "start")]
    marks = materialize(_pieces(texts).repartitionByRange(lead, *places)
                        .sortWithinPartitions(lead, "id", "tag", "start").mapInArrow(_sorted_bucket, _MARKS))
    before = marks.filter("last").select(F.col("string").alias("other"), F.col("bucket").alias("earlier"))
    crossing = marks.filter("not last").join(
        before, (F.col("string") == F.col("other")) & (F.col("earlier") < F.col("bucket")), "left_semi")
    return marks.filter("last is null").unionByName(crossing).select("id", "tag", "start", "count")


def _cut_out(docs: DataFrame) -> DataFrame:
    """``docs`` with the byte spans that their runs of strings cover, and the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
                merged: list[list[int]] = []
                for run in sorted(runs or (), key=lambda r: r["start"]):
                    end = run["start"] + run["count"] + WINDOW - 1
                    if merged and run["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([run["start"], end])
                edges = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["id", "text", "kept", "removed"])

    return docs.mapInArrow(run, "id long, text string, kept binary, removed array<struct<start: long, end: long>>")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The bytes of each text without its repeated passages.

    Returns one row (doc_id, text, kept, removed) per row of ``docs``: the text
    (empty where it was null), the bytes that are left, and the removed spans as
    byte positions.  Overlapping repeats are removed as one span.  A null id
    comes before all others.  Rows that repeat both id and text are one document
    and get the same result; rows that share only their id are ordered by a hash
    of their texts.  Texts shorter than WINDOW bytes stay as they are.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), text.alias("text"))
    docs = docs.withColumn("tag", F.xxhash64("text"))
    runs = materialize(repeated_strings(docs).groupBy("id", "tag").agg(
        F.collect_set(F.struct("start", "count")).alias("runs")))
    flagged = _flag(docs, runs)
    clean = flagged.filter("not listed").select(
        "id", "text", F.col("text").cast("binary").alias("kept"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("removed"))
    cut = _cut_out(flagged.filter("listed").select("id", "tag", "text").join(runs, ["id", "tag"], "left"))
    return clean.unionByName(cut).select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "text", "kept", "removed")
