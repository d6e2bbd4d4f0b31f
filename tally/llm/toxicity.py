"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike characters (``1d10t``), by spacing letters out
(``i d i o t``) and by repeating them (``idioooot``).  Each suspicious stretch of
text is read as the noisy output of plain letters: a lattice holds, per
character, itself, the letters it may stand for or nothing, and, per separator of
spaced letters, a word's edge or nothing.  Viterbi decoding under a character
four-gram model of the corpus picks the likeliest words.  Codes and numbers that
the model finds likely enough stay as they are, and so does all other text.

The restored words are then scored.  Every word and word beginning has a weight
from how many toxic and clean labelled texts contain it, and a text's score
follows from its strongest few.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import nlargest
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import map_texts, padded_bytes, text_blocks
from tally.session import ship_library

LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Letters that a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": LETTERS,
}
# Log-probabilities of the noise: a look-alike, a dropped repeat; of a word with
# look-alikes being disguised at all; and of each digit among digits.
SWAP, DROP = log(0.5), log(0.1)
DISGUISED, DIGIT = log(0.05), log(0.1)

# The model's symbols are the letters, a word's edge and any digit.
EDGE, NUMBER, SYMBOLS = 26, 27, 28
CONTEXTS = SYMBOLS ** 3
# The likeliest paths that go on from a character; only runs of * have more.
KEPT_PATHS = 200

_WORD = r"[^\W\d_]"
_MARKS = re.escape("".join(c for c in LOOKALIKES if not c.isdigit()))
_SIGNS = _MARKS + "0-9"
# Letters with signs before, among or after them, a letter three times or more in
# a row, or four and more single characters with one separator between each.
_SUSPECT = re.compile(
    rf"(?<![^\W_])(?<![{_MARKS}])(?:{_WORD}++[{_SIGNS}]|[{_SIGNS}]++{_WORD})(?:[^\W_]|[{_MARKS}])*+"
    rf"|(?<!{_WORD}){_WORD}*?({_WORD})\1\1+{_WORD}*"
    rf"|(?<!\w)[\w@$!*|+](?:[ .\-_][\w@$!*|+]){{3,}}(?!\w)")
_SEPARATORS = " .-_"


def _symbol(char: str) -> int:
    return ord(char) - 97 if char in LETTERS else NUMBER if char in "0123456789" else EDGE


@lru_cache(maxsize=10_000)
def _stands(char: str) -> list[tuple[int, float, str]]:
    """What ``char`` may be, itself first: symbol, log-probability, plain text."""
    own, swaps = _symbol(char), LOOKALIKES.get(char, "")
    return [(own, DIGIT if own == NUMBER else 0.0, char)] + [
        (_symbol(c), float(SWAP - np.log(len(swaps))), c) for c in swaps]


class Decoder:
    """Viterbi decoding under a table of letter four-gram log-probabilities, as
    fit_letters makes it."""

    def __init__(self, chances: np.ndarray):
        self.chances = chances
        self.table = chances.ravel().tolist()
        self.decode = lru_cache(maxsize=200_000)(self._decode)

    def __reduce__(self):
        return Decoder, (self.chances,)  # tasks start with an empty cache

    def _as_written(self, noisy: str, context: int) -> float:
        """The log-probability of ``noisy`` without any disguise."""
        score = 0.0
        for char in noisy + " ":
            now = _symbol(char)
            if now != EDGE or context % SYMBOLS != EDGE:
                run = context * SYMBOLS + now
                score += self.table[run] + (DIGIT if now == NUMBER else 0.0)
                context = run % CONTEXTS
        return score

    def _decode(self, noisy: str, spaced: bool = False) -> str:
        """The likeliest plain words.  ``spaced``: every second character is a
        separator, which may part words or not."""
        # Characters up to the first choice have one path.
        start, context = 0, (EDGE * SYMBOLS + EDGE) * SYMBOLS + EDGE
        for char in "" if spaced else noisy:
            if char in LOOKALIKES or noisy.startswith(3 * char, start):
                break
            if char in LETTERS or context % SYMBOLS != EDGE:
                context = (context * SYMBOLS + _symbol(char)) % CONTEXTS
            start += 1
        written = -np.inf
        if not spaced and any(c in LOOKALIKES for c in noisy):
            written = self._as_written(noisy[start:], context) - DISGUISED
            if written >= max(noise for c in noisy[start:] for _, noise, _ in _stands(c)[1:] or [(0, DROP, "")]):
                return noisy  # no disguise is likelier than its least noise alone
        # By the last three symbols: the log-probability and the linked characters.
        paths: dict[int, tuple[float, tuple]] = {context: (0.0, ())}
        bare = noisy[::2] if spaced else noisy
        for place, char in enumerate(noisy[start:], start):
            separator = spaced and place % 2 == 1
            # Only a letter three times or more in a row may be there too often.
            at = place // 2 if spaced else place
            repeat = not separator and at > 0 and (
                bare.startswith(3 * char, at - 1) or at > 1 and bare.startswith(3 * char, at - 2))
            after: dict[int, tuple[float, tuple]] = {}
            for context, (score, word) in paths.items():
                last = context % SYMBOLS
                for symbol, noise, plain in _stands(char):
                    now, total = context, score
                    if symbol != EDGE or last != EDGE:  # edges in a row are one
                        run = context * SYMBOLS + symbol
                        now, total = run % CONTEXTS, score + noise + self.table[run]
                    if now not in after or after[now][0] < total:
                        after[now] = total, (word, plain)
                if last != EDGE and separator or last < EDGE and repeat:
                    total = score if separator else score + DROP
                    if context not in after or after[context][0] < total:
                        after[context] = total, word
            if len(after) > KEPT_PATHS:
                after = dict(nlargest(KEPT_PATHS, after.items(), key=lambda path: path[1][0]))
            paths = after
        score, word = max(((score + (0.0 if c % SYMBOLS == EDGE else self.table[c * SYMBOLS + EDGE]), word)
                           for c, (score, word) in paths.items()), key=lambda path: path[0])
        if written >= score:
            return noisy
        plain = []
        while word:
            word, char = word
            plain.append(char)
        return noisy[:start] + "".join(reversed(plain))

    def restore(self, text: str) -> str:
        """``text`` in lower case with every suspicious stretch decoded."""
        def plain(found: re.Match) -> str:
            stretch = found[0]
            if not any(c.isalpha() for c in stretch):
                return stretch
            return self.decode(stretch, len(stretch) > 6 and all(c in _SEPARATORS for c in stretch[1::2]))

        return _SUSPECT.sub(plain, text.lower())


def fit_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of the next symbol (a letter, a word's edge or a digit)
    after every three, from all texts.  Accented letters count as edges, and a run
    of edges as one."""
    ship_library(docs.sparkSession)
    place = np.full(256, EDGE)
    place[97:123] = place[65:91] = np.arange(26)
    place[48:58] = NUMBER
    size = SYMBOLS ** 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                letters = place[padded_bytes(block)[0]]
                letters = letters[np.append(True, (letters[1:] != EDGE) | (letters[:-1] != EDGE))]
                pairs = letters[:-1] * SYMBOLS + letters[1:]
                total += np.bincount(pairs[:-2] * SYMBOLS ** 2 + pairs[2:], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["run", "n"])

    counts = np.zeros(size)
    for r in docs.select(text).mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect():
        counts[r.run] = r.n
    counts = counts.reshape([SYMBOLS] * 4)
    # Rare contexts lean on the shorter one.
    chances = np.full(SYMBOLS, 1 / SYMBOLS)
    for table in (counts.sum(axis=(0, 1, 2)), counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        chances = (table + 5 * chances) / (table.sum(axis=-1, keepdims=True) + 5)
    return np.log(chances)


_SPLIT = re.compile(r"[\W\d_]+")
STARTS = (4, 5, 6)
# What a text's toxic words add, the strongest first.
SHARES = (1.0, 0.5, 0.25)


def features(word: str) -> list[str]:
    """A word, and its beginnings with a dash."""
    return [word] + [word[:n] + "-" for n in STARTS if len(word) > n]


@dataclass
class ToxicityModel:
    """``weights``: log-odds per word or word beginning; ``slope`` and ``offset``
    turn a text's evidence into log-odds of being toxic."""
    decoder: Decoder
    weights: dict[str, float]
    slope: float
    offset: float

    def evidence(self, text: str) -> float:
        """The strongest weight of each distinct word, for the strongest words."""
        get = self.weights.get
        found = [max(get(f, 0.0) for f in features(word)) for word in set(_SPLIT.split(self.decoder.restore(text)))]
        return sum(share * weight for share, weight in zip(SHARES, sorted(found, reverse=True)))


def fit_toxicity(docs: DataFrame, chances: np.ndarray, label: str = "toxic", text: str = "text",
                 min_docs: int = 3, max_terms: int = 20_000) -> ToxicityModel:
    """Learn from labelled texts (1 toxic, 0 clean; others don't count).

    Half of them give the weights, the other half the scale of the score.  Only
    terms of ``min_docs`` texts or more that speak for toxicity carry weight, at
    most ``max_terms`` of them.
    """
    decoder = Decoder(chances)
    rows = docs.filter(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(
        F.col(label).cast("int").alias("label"), F.col(text).alias("text"),
        (F.xxhash64(text) % 2 == 0).alias("first"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[int]] = {}
        for batch in batches:
            for value, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for term in {f for word in set(_SPLIT.split(decoder.restore(body))) for f in features(word)}:
                    totals.setdefault(term, [0, 0])[value] += 1
        names = list(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string())] + [pa.array([totals[t][v] for t in names], pa.int64()) for v in (0, 1)],
            names=["term", "clean", "toxic"])

    sizes = {r.label: r["count"] for r in rows.filter("first").groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    share = toxic / (clean + toxic)
    # Counts start from as many texts as it takes to doubt a single find.
    odds = F.log((F.col("toxic") + 5 * share) / (F.col("clean") + 5 * (1 - share))) - float(np.log(toxic / clean))
    counted = (rows.filter("first").select("label", "text")
               .mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .filter(F.col("clean") + F.col("toxic") >= min_docs).select("term", odds.alias("weight"))
               .filter("weight > 1").orderBy(F.desc("weight"), "term").limit(max_terms).collect())
    model = ToxicityModel(decoder, {r.term: r.weight for r in counted}, 1.0, 0.0)
    rest = score_evidence(rows.filter("not first"), model).groupBy("label", F.round("evidence", 2).alias("x")).count()
    rest = rest.collect()
    if len({r.label for r in rest}) < 2:
        return model
    x, y, n = (np.array([r[c] for r in rest], float) for c in ("x", "label", "count"))
    fit = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression on one number
        p = 1 / (1 + np.exp(-np.clip(fit[0] * x + fit[1], -30, 30)))
        slope = np.array([((p - y) * n * x).sum() + 0.01 * fit[0], ((p - y) * n).sum()])
        w = np.maximum(p * (1 - p), 1e-6) * n
        fit = fit - np.linalg.solve(np.array([[(w * x * x).sum() + 0.01, (w * x).sum()],
                                              [(w * x).sum(), w.sum() + 1e-6]]), slope)
    model.slope, model.offset = fit
    return model


def score_evidence(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    return map_texts(docs, text, "evidence double",
                     lambda texts: [np.array([model.evidence(t.as_py() or "") for t in texts], float)])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", bar: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, the probability of being toxic) and ``predicted``
    (1 from ``bar`` on).  A null text scores like an empty one."""
    def make(texts: pa.Array) -> list:
        evidence = np.array([model.evidence(t.as_py() or "") for t in texts], float)
        score = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
        return [score, (score >= bar).astype(np.int32)]

    return map_texts(docs, text, "score double, predicted int", make)
