"""Group the spelling variants of words.

Two words are near if one inserted, deleted or replaced character makes them
equal.  At least one half of a word then stands unchanged at the same end of the
other, so words are compared only where they share a half.  Blocks of such words
are indexed by an FM-index, once as they are and once reversed: the half is
matched exactly from its end, the interval of suffix ranks is extended across
the other half, and one error may be spent there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialize, ship_library

# A word is a run of these letters; A-Z counts as a-z.
LETTERS = "[a-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words that one index holds, about.
BLOCK_WORDS = 40_000
# Words searched at once.
_QUERIES = 2048


class WordIndex:
    """An FM-index of words, each between two delimiters."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(codes, return_inverse=True)
        self.size = len(text)
        self.edges = np.flatnonzero(text == 0)
        self.suffixes = self._suffix_order(text)
        # Nothing stands before the first delimiter, so its place goes to the last one's suffix.
        before = np.where(self.suffixes == 0, -1, text[self.suffixes - 1])
        self.ranks = np.sort(before * self.size + np.arange(self.size))

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Positions of all suffixes in their order, by doubling what is compared."""
        rank, step = text.astype(np.int64) + 1, 1
        while True:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            key = rank * (rank.max() + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
            if rank[order[-1]] == len(text):
                return order
            step *= 2

    def before(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Where the suffixes below ``rank`` begin once ``letter`` is put before them."""
        return np.searchsorted(self.ranks, letter * self.size + rank)

    def near(self, words: list[str], free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number of an indexed word) that differ by one
        error within the first ``free`` characters; some pairs come repeatedly."""
        found = [self._near(words[a:a + _QUERIES], free[a:a + _QUERIES], a) for a in range(0, len(words), _QUERIES)]
        return tuple(np.concatenate(column) for column in zip(*found))

    def _near(self, words: list[str], free: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), np.uint32)
        start = np.flatnonzero(codes == 0)
        text = np.searchsorted(self.letters, codes)
        # A letter that no indexed word has matches nothing.
        text[self.letters[np.minimum(text, len(self.letters) - 1)] != codes] = len(self.letters)
        letters = np.arange(1, len(self.letters))
        # Per search: word, suffix ranks from low to high, characters left, errors.
        word = np.arange(len(words))
        left = np.diff(start, append=len(text)) - 1
        low, high = np.zeros_like(word), np.full_like(word, len(self.edges))
        errors = np.zeros_like(word)
        pairs = [(np.zeros(0, np.int64),) * 2]
        while len(word):
            letter = text[start[word] + left]
            nexts = [(word, self.before(letter, low), self.before(letter, high), left - 1, errors)]
            may = np.flatnonzero((errors == 0) & (left <= free[word]))
            w, l, one = word[may], left[may], np.ones(len(may), np.int64)
            nexts.append((w, low[may], high[may], l - 1, np.where(l > 0, one, 2)))
            row, column = np.divmod(np.arange(len(may) * len(letters)), max(len(letters), 1))
            lows, highs = (self.before(letters[column], x[may][row]) for x in (low, high))
            some = lows < highs
            row, column, lows, highs = row[some], column[some], lows[some], highs[some]
            nexts.append((w[row], lows, highs, l[row], one[row]))
            other = (l[row] > 0) & (letters[column] != letter[may][row])
            nexts.append((w[row], lows, highs, l[row] - 1, np.where(other, 1, 2)))
            word, low, high, left, errors = (np.concatenate(column) for column in zip(*nexts))
            alive = (low < high) & (errors < 2)
            done = alive & (left < 0) & (errors == 1)
            pairs.append((word[done] + first, np.searchsorted(self.edges, self.suffixes[low[done]])))
            alive &= left >= 0
            word, low, high, left, errors = (x[alive] for x in (word, low, high, left, errors))
        return tuple(np.concatenate(column) for column in zip(*pairs))


def words_of(docs: DataFrame) -> DataFrame:
    """A row (doc_id, word) for every word in ``docs`` (doc_id, text), repeats
    included; null texts have none."""
    text = F.translate("text", _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Rows (word, n) of the words that are long and frequent enough to judge."""
    return (words.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= least_count))


_HALVES = """
explode(flatten(transform(array(false, true), turned -> transform(
    array_distinct(transform(sequence(0, 2), more -> (length(word) + more - if(turned, 1, 0)) div 2)),
    size -> struct(turned, int(size) as size, size = (length(word) + if(turned, 0, 1)) div 2 as own)))))"""


def _blocks(words: DataFrame) -> DataFrame:
    """Every word under each half it can share with a near word, to be indexed,
    and under its own two halves, to be searched there.

    ``block`` and ``slot`` name the index.  Halves are dealt over as many blocks
    as the number of words asks for; the words of a half that is common enough to
    fill a block by itself are dealt over several slots, and searched in each."""
    halves = words.withColumn("half", F.expr(_HALVES)).select("word", "n", "half.*")
    halves = halves.withColumn("text", F.expr("if(turned, reverse(word), word)"))
    halves = halves.withColumn("key", F.xxhash64("turned", F.expr("right(text, size)")))
    crowded = halves.groupBy("key").agg(F.count("*").alias("words")).filter(F.col("words") > BLOCK_WORDS)
    slots = crowded.select("key", F.ceil(F.col("words") / BLOCK_WORDS).cast("int").alias("slots"))
    halves = halves.join(slots, "key", "left").withColumn("slots", F.coalesce("slots", F.lit(1)))
    n_blocks = words.count() * 2 // BLOCK_WORDS + 1
    common = [F.expr(f"int(pmod(key, {n_blocks}) * 2 + int(turned))").alias("block"), "text", "word", "n",
              (F.char_length("text") - F.col("size")).alias("free")]
    indexed = halves.select(*common, F.expr("int(pmod(xxhash64(word), slots))").alias("slot"), F.lit(False).alias("asks"))
    asking = halves.filter("own").select(*common, F.explode(F.expr("sequence(0, slots - 1)")).alias("slot"),
                                         F.lit(True).alias("asks"))
    return indexed.unionByName(asking)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words from blocks whose words to index come first."""
    block, held, index = None, [], None
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                          for c in ("block", "slot", "asks")], axis=1)
        cuts = np.flatnonzero((np.diff(marks, axis=0, prepend=-1) != 0).any(axis=1))
        for a, b in zip(cuts, [*cuts[1:], len(marks)]):
            rows = batch.slice(a, b - a)
            if block != tuple(marks[a][:2]):
                block, held, index = tuple(marks[a][:2]), [], None
            if not marks[a][2]:
                held.append(rows.select(["text", "word", "n"]))
                continue
            if index is None:
                table = pa.Table.from_batches(held)
                held, (_, first) = [], np.unique(table["text"].to_numpy(), return_index=True)
                table = table.take(pa.array(first)).combine_chunks()
                index = WordIndex(table["text"].to_pylist())
            asked, found = index.near(rows.column("text").to_pylist(), rows.column("free").to_numpy())
            found = pa.array(found)
            yield from pa.table([rows.column("word").take(pa.array(asked)), table["word"].take(found),
                                 table["n"].take(found)], names=["word", "near", "near_n"]).to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, near, near_n) of all pairs of ``words`` (word, n) that differ by
    one character, in both directions."""
    ship_library(words.sparkSession)
    blocks = _blocks(words).repartition("block", "slot").sortWithinPartitions("block", "slot", "asks")
    return blocks.mapInArrow(_search, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for ``forms`` (word, form): where its forms lead to.

    Each round doubles the steps taken; a form is at least twice as frequent as
    its word, so the chains are short."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                       F.isnotnull("further").alias("moved")))
        roots = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """Find the usual form of every word in ``words`` (word, n).

    Returns (word, n, n_near, form, form_n, root).  ``form`` is the most frequent
    near word (ties: the first in code-point order) if it occurs at least twice as
    often as the word, else null; ``root`` is where following forms ends, the word
    itself if it has none.  Null and empty words are left out; of repeated words
    the largest n counts.
    """
    words = materialize(words.filter("word <> ''").groupBy("word").agg(F.max("n").alias("n")))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = materialize(words.join(best, "word", "left").withColumn("usual", F.expr("-best.n >= 2 * n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.expr("if(usual, best.near, null)").alias("form"), F.expr("if(usual, -best.n, null)").alias("form_n")))
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
