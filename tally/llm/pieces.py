"""SentencePiece encoding and decoding as a max-plus parallel scan.

A text's best segmentation is the one whose pieces have the largest score sum.
A long text is cut into chunks that different tasks work on.  The best path may
cross a cut inside a piece, so each chunk gives a transfer matrix: for every
place shortly after its start where the path may enter, and every place shortly
after its end where it may leave, the best score in between.  Multiplying such
matrices, with maximum for sum and sum for product, is associative, so groups of
neighbouring chunks are combined in parallel, and groups of groups, until one
matrix stands for the text.  On the way back each group learns where the best path
enters and leaves its members, and every chunk then traces its own part.

A piece never holds a space after another character, so words are segmented one
by one and their segmentations reused.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import map_texts
from tally.session import materialize

CHUNK_CHARS = 32_768
KEPT_WORDS = 150_000
# So many neighbouring matrices are combined into one at a time.
GROUP = 64
# How much less than the rarest piece an unknown character scores.
UNKNOWN = 10.0

_WORDS = re.compile(r" *[^ ]+| +")


class Pieces:
    """The pieces of a SentencePiece model file, and segmentation with them.

    The file's order ranks its pieces by frequency, so a piece's score is taken
    as the log-probability that Zipf's law gives its rank.  Characters without a
    piece are written as their UTF-8 bytes.
    """

    def __init__(self, path: str):
        import sentencepiece
        from tokenizers.models import Unigram
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = set(self.bytes) | {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.texts = [b"" if i in special else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        for value, i in enumerate(self.bytes):
            self.texts[i] = bytes([value])
        plain = [i for i in ids if i not in special]
        ranks = np.arange(1, len(plain) + 1)
        scores = -np.log(ranks) - np.log((1 / ranks).sum())
        self.ids = {self.texts[i].decode(): (i, s) for i, s in zip(plain, scores.tolist())}
        self.longest = max(map(len, self.ids))
        # Every beginning of a piece, so that a search stops where none goes on.
        self.steps = {p[:n]: None for p in self.ids for n in range(1, len(p))} | self.ids
        self.unknown = float(scores[-1]) - UNKNOWN
        # By id; a character without a piece counts at its first byte.
        self.scores = np.zeros(len(self.texts))
        self.scores[plain] = scores
        self.scores[[i for b, i in enumerate(self.bytes) if not 0x80 <= b < 0xC0]] = self.unknown
        self.numbers = [-1] + plain
        self.model = Unigram([("", float(scores[-1]))] + [(p, s) for p, (_, s) in self.ids.items()], 0, False)
        self.words: dict[str, bytes] = {}

    def _segment(self, word: str) -> bytes:
        """The ids of the best segmentation, as 32-bit integers."""
        ids = array("i")
        for token in self.model.tokenize(word):
            if token.id:
                ids.append(self.numbers[token.id])
            else:
                ids.extend([self.bytes[b] for b in token.value.encode()])
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        words, known = _WORDS.findall(text), self.words
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self._segment(word)
        return b"".join([known[w] for w in words])

    def score(self, text: str) -> float:
        return float(self.scores[np.frombuffer(self.encode(text), np.int32)].sum())

    def _reach(self, text: str, entries: int) -> np.ndarray:
        """Best scores of reaching each place of ``text`` from each of its first
        ``entries`` places."""
        best = np.full((len(text) + 1, entries), -np.inf)
        np.fill_diagonal(best, 0.0)
        for i in range(len(text)):
            np.maximum(best[i + 1], best[i] + self.unknown, out=best[i + 1])
            for j in range(i + 1, min(i + self.longest, len(text)) + 1):
                piece = self.steps.get(text[i:j], False)
                if piece is False:
                    break
                if piece:
                    np.maximum(best[j], best[i] + piece[1], out=best[j])
        return best

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best scores from each entry, 0 to ``longest`` - 1 characters into the
        chunk, to each exit, as many characters into ``ahead``."""
        enter, leave = range(min(self.longest, len(chunk))), range(min(self.longest, len(ahead) + 1))
        out = np.full((self.longest, self.longest), -np.inf)
        # Every path passes the start of a word, so only the outer words differ.
        cuts = [m.start() for m in _WORDS.finditer(chunk) if m.start() >= len(enter)]
        if cuts:
            middle = self.score(chunk[cuts[0]:cuts[-1]])
            heads = [self.score(chunk[i:cuts[0]]) for i in enter]
            tails = [self.score(chunk[cuts[-1]:] + ahead[:o]) for o in leave]
            out[:len(heads), :len(tails)] = np.add.outer(heads, tails) + middle
        else:
            reached = self._reach(chunk + ahead[:len(leave) - 1], len(enter))
            out[:len(enter), :len(leave)] = reached[len(chunk):].T
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement marks."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _id_lists(coded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0] + [len(c) // 4 for c in coded])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))


def combine(matrices: list[np.ndarray]) -> np.ndarray:
    """The max-plus product: best scores through all the matrices' chunks."""
    return reduce(lambda a, b: (a[:, :, None] + b).max(axis=1), matrices)


def best_crossings(matrices: list[np.ndarray], enter: int = 0, leave: int = 0) -> list[int]:
    """Where the best path from ``enter`` to ``leave`` goes from each chunk to the
    next, and ``leave`` at the end.

    The running max-plus products give the best score of reaching every
    crossing; the path is read off backwards.
    """
    reached = [matrices[0][enter]]
    for matrix in matrices[1:]:
        reached.append((reached[-1][:, None] + matrix).max(axis=0))
    crossings = [leave]
    for before, matrix in zip(reached[-2::-1], matrices[:0:-1]):
        crossings.append(int((before + matrix[:, crossings[-1]]).argmax()))
    return crossings[::-1]


def _crossings(matrices: DataFrame, size: int) -> DataFrame:
    """Rows (number, part, enter, leave) for the chunks (number, part, matrix) of
    many texts: where each text's best path enters and leaves the chunk.  No task
    holds more than GROUP matrices of a text."""
    def square(column: pd.Series) -> list[np.ndarray]:
        return [np.array(m).reshape(size, size) for m in column]

    def up(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        whole = combine(square(group.sort_values("part")["matrix"]))
        return pd.DataFrame({"number": [key[0]], "part": [key[1]], "matrix": [whole.ravel()]})

    def down(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        leave = best_crossings(square(group["matrix"]), group["enter"].iloc[0], group["leave"].iloc[0])
        return pd.DataFrame({"number": group["number"], "part": group["part"],
                             "enter": [group["enter"].iloc[0]] + leave[:-1], "leave": leave})

    above = F.floor(F.col("part") / GROUP).cast("int")
    levels, last = [matrices], matrices.agg(F.max("part")).first()[0] or 0
    while last >= GROUP:
        levels.append(levels[-1].groupBy("number", above.alias("above")).applyInPandas(
            up, "number long, part int, matrix array<double>"))
        last //= GROUP
    found = levels[-1].select("number", F.lit(0).alias("part"), F.lit(0).alias("enter"), F.lit(0).alias("leave")).distinct()
    for level in reversed(levels):
        found = (level.withColumn("above", above).join(found.withColumnRenamed("part", "above"), ["number", "above"])
                 .groupBy("number", "above").applyInPandas(down, "number long, part int, enter int, leave int"))
    return found


def encode(docs: DataFrame, model: str, text: str = "text", chunk: int = CHUNK_CHARS) -> DataFrame:
    """Add ``ids``, the piece ids of each text after one leading space.

    ``model`` is a SentencePiece file that every worker can open.  Null and empty
    texts have no ids.  An input column ``ids`` is replaced.  Texts longer than
    ``chunk`` characters are cut into chunks of that length, which is raised to
    the longest piece's where it is smaller.
    """
    longest = load_pieces(model).longest
    chunk = max(chunk, longest)
    body = F.col(text)
    long = F.coalesce(F.length(body) > chunk, F.lit(False))
    short = map_texts(docs.filter(~long), text, "ids array<int>", lambda texts: [_id_lists(
        [load_pieces(model).encode(" " + t.as_py()) if t.as_py() else b"" for t in texts])])

    # Long texts: one row per chunk, with the characters after it that a piece
    # from inside it can reach.
    kept = docs.filter(long).drop("ids")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns if c != text]).alias("row")
                       if len(kept.columns) > 1 else F.lit(None).alias("row"), body.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for number, whole in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = " " + whole.as_py()
                for part, at in enumerate(range(0, len(whole), chunk)):
                    own, ahead = whole[at:at + chunk], whole[at + chunk:at + chunk + longest - 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([part], pa.int32()), pa.array([own]), pa.array([ahead]),
                         pa.array([pieces.transfer(own, ahead).ravel()])],
                        names=["number", "part", "own", "ahead", "matrix"])

    numbered = materialize(rows.withColumn("number", F.monotonically_increasing_id()))
    chunks = materialize(numbered.select("number", "text").mapInArrow(
        cut, "number long, part int, own string, ahead string, matrix array<double>"))
    crossings = _crossings(chunks.select("number", "part", "matrix"), longest)
    path = chunks.drop("matrix").join(crossings, ["number", "part"]).select(
        "number", "part", F.expr("concat(substring(own, enter + 1), left(ahead, leave))").alias("stretch"))
    traced = map_texts(path, "stretch", "ids array<int>", lambda texts: [_id_lists(
        [load_pieces(model).encode(t.as_py()) for t in texts])])
    joined = traced.groupBy("number").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda x: x["ids"])).alias("ids"))
    whole = numbered.join(joined, "number")
    columns = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in kept.columns]
    return short.unionByName(whole.select(*columns, "ids"))


def decode(coded: DataFrame, model: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of an id column; null ids give an empty text."""
    def make(lists: pa.Array) -> list:
        pieces = load_pieces(model)
        return [[pieces.decode(i.values.to_numpy()) if i.is_valid else "" for i in lists]]

    return map_texts(coded, ids, f"{to} string", make)
