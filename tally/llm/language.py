"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit, a
log-odds weight for each hashed four-byte gram, tells the languages whose bit
is 1 from the others.  A text's language is the one whose codeword costs least
under the classifiers' outputs, each bit weighted by how well it separates the
languages; where two codewords cost nearly the same, the text is flagged
ambiguous.

The gram counts come from all labelled texts and are summed by Spark; only the
table of languages by buckets reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tally.llm.texts import count_grams, gram_buckets, map_texts, sum_by_text, text_blocks

BUCKET_BITS = 14
UNDETERMINED = "und"
# A best and a second-best codeword closer than this share of the total cost
# make a text ambiguous.
AMBIGUOUS_BELOW = 0.6


@dataclass
class LanguageCodes:
    """``codes``: a row of +1 and -1 per language; ``weights``: per bit the
    log-odds of each gram bucket; ``middle`` and ``half``: per bit the centre
    and half-width of the gap between the two groups' expected outputs."""
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    half: np.ndarray


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 bits for each of ``n`` classes.

    Up to five classes get every way to split them in two; more get seeded
    random splits, about ten per doubling of the classes.
    """
    if n <= 5:
        splits = range(1, 1 << max(n - 1, 0))
        return np.array([[1 if s >> c & 1 else -1 for s in splits] for c in range(n)]).reshape(n, len(splits))
    rng = np.random.default_rng(n)
    columns = [rng.permutation(np.arange(n) % 2) * 2 - 1 for _ in range(int(10 * np.ceil(np.log2(n))))]
    return np.array(columns).T


def fit_language_codes(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageCodes:
    """Learn the bit classifiers from all rows with a text and a language.

    Languages count alike however many texts each has.  Without any labelled
    row the model knows no language and finds every text undetermined.
    """
    counts = count_grams(docs, text, lang, BUCKET_BITS, fold=True).toPandas()
    languages = sorted(counts["label"].unique())
    seen = np.zeros((len(languages), 1 << BUCKET_BITS))
    rows = np.searchsorted(languages, counts["label"].to_numpy(str)) if len(languages) else []
    seen[rows, counts["bucket"].to_numpy(int)] = counts["n"].to_numpy(float)
    shares = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    bits = codes.shape[1]
    weights = np.zeros((bits, (1 << BUCKET_BITS) + 1))
    middle, half = np.zeros(bits), np.ones(bits)
    for b in range(bits):
        one, zero = codes[:, b] > 0, codes[:, b] < 0
        weights[b, :-1] = np.log(shares[one].mean(axis=0)) - np.log(shares[zero].mean(axis=0))
        expected = shares @ weights[b, :-1]
        low, high = expected[zero].max(), expected[one].min()
        middle[b], half[b] = (high + low) / 2, max((high - low) / 2, 1e-6)
    return LanguageCodes(languages, codes, weights, middle, half)


def _predict(model: LanguageCodes, texts: pa.Array) -> list:
    n, bits = len(texts), len(model.weights)
    outputs, grams = np.zeros((n, bits)), np.zeros(n)
    for rows, block in text_blocks(texts):
        buckets, starts = gram_buckets(pc.ascii_lower(block), BUCKET_BITS)
        for b in range(bits):
            np.add.at(outputs[:, b], rows, sum_by_text(model.weights[b], buckets, starts))
        np.add.at(grams, rows, np.diff(np.append(starts, len(buckets))) - 3)
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return [[UNDETERMINED] * n, np.zeros(n), np.ones(n, bool)]
    margins = np.clip((outputs / np.maximum(grams, 1)[:, None] - model.middle) / model.half, -3, 3)
    reliable = model.half / model.half.sum() if bits else model.half
    costs = np.stack([np.log1p(np.exp(-2 * margins * code)) @ reliable for code in model.codes], axis=1)
    # More text makes the same margin surer.
    sure = np.exp(-(costs - costs.min(axis=1, keepdims=True)) * np.sqrt(np.maximum(grams, 1))[:, None])
    share = sure / sure.sum(axis=1, keepdims=True)
    best = costs.argmin(axis=1)
    score = np.where(lettered, share[np.arange(n), best], 0.0)
    found = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
    return [found.tolist(), score, score < AMBIGUOUS_BELOW]


def identify_language(docs: DataFrame, model: LanguageCodes, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row.

    A null text, or one without any letter, is ``und`` with score 0 and counts
    as ambiguous.  Columns of these names in the input are replaced.
    """
    return map_texts(docs, text, "lang_pred string, score double, ambiguous boolean",
                     lambda texts: _predict(model, texts))
