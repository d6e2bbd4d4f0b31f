"""Log-probabilities of texts from a lattice of subword pieces.

A word can be built from the pieces of an existing vocabulary in many ways.  Its
probability is the sum over all of them, which a forward recursion in log space
finds without listing them.  The pieces' probabilities are the vocabulary's own.

Words seen in training are arcs of the lattice too: their counts, less a
discount, carry most of the probability, and what the discount frees goes to
spellings.  The probabilities of all words sum to at most one, and a text's is
the product over its words and its end.

Word counts come from all training texts.  The most frequent words, a bounded
number, are looked up inside the tasks that read the texts; Spark joins the rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.pieces import load_pieces
from tally.llm.texts import SPACES, map_texts
from tally.session import materialize, ship_library

DISCOUNT = 0.75
# Words that every task looks up by itself.
FREQUENT_WORDS = 200_000
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 1_000_000

_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SPACES, "abcdefghijklmnopqrstuvwxyz" + " " * len(SPACES))


def words_of(text: str | None) -> list[str]:
    """Words between spaces and the control characters tab to return, with A-Z
    folded to a-z."""
    return [w for w in (text or "").translate(_FOLD).split(" ") if w]


class Spelling:
    """The probability of words as sequences of pieces; ``scores`` are the
    pieces' log-probabilities, of which the last is an unknown character's."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self.scores = scores.tolist()
        self.places = {p: i for i, p in enumerate(pieces)}
        # Every beginning of a piece, so that a search stops where none goes on.
        self.steps = {p[:n]: None for p in pieces for n in range(1, len(p))} | self.places

    def score(self, word: str) -> float:
        """The natural log of the probability of ``word``, a space before it."""
        word = " " + word
        get, scores, n = self.steps.get, self.scores, len(word)
        reached, into = [0.0] * (n + 1), [[] for _ in range(n + 1)]
        for start in range(n + 1):
            ways = into[start]
            if start and not ways:
                reached[start] = reached[start - 1] + scores[-1]
            elif len(ways) == 1:
                reached[start] = ways[0]
            elif ways:
                top = max(ways)
                reached[start] = top + log(sum([exp(way - top) for way in ways]))
            for end in range(start + 1, n + 1):
                place = get(word[start:end], False)
                if place is False:
                    break
                if place is not None:
                    into[end].append(reached[start] + scores[place])
        return reached[-1]


def count_words(docs: DataFrame, text: str, training: str) -> DataFrame:
    """Rows (word, n): every distinct word and how often training texts hold it."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for body, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                words = words_of(body.as_py())
                counts.update(words if learn else dict.fromkeys(words, 0))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(text, F.coalesce(F.col(training), F.lit(False)).alias("learn"))
            .mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def score_texts(docs: DataFrame, model: str, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, training, n_tokens, n_known, train_tokens, base_score, score).

    The model learns from rows whose boolean column ``training`` is true.  Tokens
    are the words of a text and one end; known ones occur in training texts.
    ``score`` is the log10 probability of the text, ``base_score`` that of a
    unigram model with add-one smoothing.  ``model`` is a SentencePiece file that
    every worker can open.  Null texts count as empty; rows that share a key, or
    have none, are scored each by itself.
    """
    words = materialize(count_words(docs, text, training))
    ends = docs.filter(F.col(training)).count()
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    total, distinct = sums.n + ends, sums.v + (ends > 0)
    vocabulary = load_pieces(model)
    spelling = Spelling(list(vocabulary.ids), np.array([s for _, s in vocabulary.ids.values()] + [vocabulary.unknown]))

    def values(count: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = np.log10((count + 1) / (total + distinct + 1))
        freed = DISCOUNT * distinct + 1
        seen = np.log(np.maximum(count - DISCOUNT, 1e-300))
        return base, (np.logaddexp(seen, np.log(freed) + spelled) - np.log(total + 1)) / np.log(10)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.array([spelling.score(w) for w in batch.column(0).to_pylist()], float)
            base, score = values(batch.column(1).to_numpy(), spelled)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(base), pa.array(score)],
                                             names=["word", "n", "base", "score"])

    valued = materialize(words.select("word", "n").mapInArrow(make, "word string, n long, base double, score double"))
    frequent = valued.filter("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    places = {w: i for i, w in enumerate(frequent["word"])}
    base, score = frequent["base"].to_numpy(float), frequent["score"].to_numpy(float)
    end_base, end_score = (float(v[0]) for v in values(np.array([float(ends)]), np.array([vocabulary.unknown])))

    def look_up(texts: pa.Array) -> list:
        out = [[], [], [], [], []]
        for body in texts:
            words = words_of(body.as_py())
            found = [places.get(w, -1) for w in words]
            at = np.array(found, np.int64)
            at = at[at >= 0]
            row = (len(words) + 1, len(at) + (ends > 0), base[at].sum() + end_base, score[at].sum() + end_score,
                   [w for w, i in zip(words, found) if i < 0])
            for column, value in zip(out, row):
                column.append(value)
        return [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                                                     pa.list_(pa.string())))]

    rows = docs.select(F.col(key).alias("key"), F.col(training).alias("training"), F.col(text).alias("text"))
    scored = materialize(map_texts(rows, "text", "n_tokens long, n_known long, base_score double, score double, "
                                   "rare array<string>", look_up).drop("text")
                         .withColumn("row", F.monotonically_increasing_id()))
    rest = (scored.select("row", F.explode("rare").alias("word")).join(valued, "word").groupBy("row")
            .agg(F.count_if(F.col("n") > 0).alias("known"), F.sum("base").alias("base"), F.sum("score").alias("more")))
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("key").alias(key), "training", "n_tokens", plus("n_known", "known"),
        F.lit(total).cast("long").alias("train_tokens"), plus("base_score", "base"), plus("score", "more"))
