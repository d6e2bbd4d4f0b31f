"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles.  To find all fingerprints within ``distance`` bits without comparing
every pair, the 64 bits are cut into parts and each part gets its own threshold:
if the thresholds plus one add up to ``distance`` plus one, two fingerprints that
close must agree within the threshold on some part.  Correlated bits share a
part, which leaves the parts nearly independent, and dynamic programming picks
the thresholds with the least estimated work.  Each fingerprint then probes the
part's index with every variant inside the threshold, and candidates are
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.texts import SPACES, map_texts
from tally.session import materialize

BITS = 64
SEED = 42
# Fingerprints on which bit correlations and candidate counts are estimated.
# They only steer the plan: any plan finds every pair.
PLAN_SAMPLE = 8192
# Work of one probe row (shuffled) relative to that of verifying a candidate.
PROBE_COST = 20.0

_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SPACES, "abcdefghijklmnopqrstuvwxyz" + " " * len(SPACES))


def _word_runs(text: str, size: int, keep: int) -> Iterator[list[str]]:
    """The words of ``text`` in runs of bounded length; each run starts with the
    last ``keep`` words of the one before."""
    words, tail = [], ""
    for at in range(0, len(text), size):
        piece = tail + text[at:at + size].translate(_FOLD)
        last = at + size >= len(text)
        cut = len(piece) if last else piece.rfind(" ") + 1
        tail = piece[cut:]
        words += [w for w in piece[:cut].split(" ") if w]
        if last or len(words) > keep:
            yield words
            words = words[-keep:] if keep else []


def simhash(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a null or wordless one.

    A text with fewer words than a shingle counts as one shingle.
    """
    votes, n, rest = np.zeros(BITS, np.int64), 0, []
    for rest in _word_runs(text or "", 1 << 18, shingle - 1):
        shingles = [" ".join(s) for s in zip(*(rest[i:] for i in range(shingle)))]
        if shingles:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            n += len(shingles)
    if not n and rest:
        return int(np.uint64(xxhash.xxh64_intdigest(" ".join(rest), SEED)).view(np.int64))
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


@dataclass
class Part:
    """Bits that are matched together, and how many of them may differ."""
    bits: list[int]
    threshold: int

    def variants(self) -> list[int]:
        """Signed masks that flip at most ``threshold`` of the bits."""
        flips = [sum(1 << b for b in c) for r in range(self.threshold + 1) for c in combinations(self.bits, r)]
        return [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]

    def mask(self) -> int:
        whole = sum(1 << b for b in self.bits)
        return whole - (1 << BITS) if whole >> (BITS - 1) else whole


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bit positions into equal parts, correlated bits together."""
    with np.errstate(invalid="ignore", divide="ignore"):  # a bit that never varies goes with no other
        alike = np.abs(np.nan_to_num(np.corrcoef(bits.T + 0.0))) if len(bits) > 1 else np.eye(BITS)
    left, groups = list(range(BITS)), []
    for p in range(parts, 0, -1):
        size = len(left) // p
        group = [max(left, key=lambda b: alike[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: alike[b, group].sum()))
        groups.append(sorted(group))
        left = [b for b in left if b not in group]
    return groups


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[Part]:
    """The parts and thresholds with the least estimated work for ``rows``
    distinct fingerprints, of which ``sample`` holds some.

    The work of a part is its probes plus the candidates they meet, estimated
    from the sample's pairs.  For every number of parts, dynamic programming
    deals out ``distance + 1`` units; a part with u units may differ in u - 1
    bits, one without is not searched.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    found: list[tuple[float, list[Part]]] = []
    for count in range(1, distance + 2):
        best: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for group in group_bits(bits, count):
            mask = np.uint64(sum(1 << b for b in group))
            near = np.zeros(BITS + 1)
            for at in range(0, len(sample), 256):
                apart = np.bitwise_count((sample[at:at + 256, None] ^ sample[None]) & mask)
                near += np.bincount(apart.ravel(), minlength=BITS + 1)
            near[0] -= len(sample)
            share = np.maximum(np.cumsum(near), 1) / max(len(sample), 1) ** 2
            work = [0.0] + [PROBE_COST * rows * sum(comb(len(group), r) for r in range(u)) + share[u - 1] * rows ** 2
                            for u in range(1, distance + 2)]
            best = {units: min(((best[units - u][0] + work[u], best[units - u][1] + [Part(group, u - 1)] * (u > 0))
                                for u in range(units + 1) if units - u in best), key=lambda x: x[0])
                    for units in range(distance + 2)}
        found.append(best[distance + 1])
    return min(found, key=lambda x: x[0])[1]


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct values of column ``fingerprint``
    that differ in at most ``distance`` bits."""
    rows = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).toPandas()["fingerprint"]
    parts = plan_parts(sample.to_numpy(np.int64).view(np.uint64), rows, distance)
    value = F.col("fingerprint")

    def keyed(number: int, variant: Column) -> Column:
        return F.struct(F.lit(number).alias("part"),
                        variant.bitwiseAND(F.lit(parts[number].mask())).alias("key"))

    def probed(number: int) -> Column:
        return F.transform(F.lit(parts[number].variants()), lambda flip: keyed(number, value.bitwiseXOR(flip)))

    index = F.array(*[keyed(i, value) for i in range(len(parts))])
    probes = F.concat(*[probed(i) for i in range(len(parts))])
    left = prints.select(value.alias("a"), F.inline(probes))
    right = prints.select(value.alias("b"), F.inline(index))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return left.join(right, ["part", "key"]).filter(close).select("a", "b")


def with_fingerprint(docs: DataFrame, text: str, shingle: int, name: str = "fingerprint") -> DataFrame:
    return map_texts(docs, text, f"{name} long",
                     lambda texts: [pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())])


def link_components(prints: DataFrame, distance: int) -> DataFrame:
    """Rows (fingerprint, root): each distinct fingerprint with the least one that
    links of at most ``distance`` bits lead to."""
    roots = connected_components(near_pairs(prints, distance))
    return prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """Rows (key, fingerprint, component_id), one per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the least key that links lead to, the row's own
    included.  Null and wordless texts have fingerprint 0 and link like others.
    Rows with a null key take part, but name a component only if no row of it
    has a key.
    """
    renamed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    prints = materialize(with_fingerprint(renamed, "text", shingle).select("key", "fingerprint"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    rooted = link_components(distinct.select("fingerprint"), distance).join(distinct, "fingerprint")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = materialize(rooted.join(named, "root").select("fingerprint", "component_id"))
    return prints.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` finds.

    The row with the least key stays; a row without a key only if its group has
    no other.  Of rows alike in key and fingerprint any one stays.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(key).alias("key"), F.col(text).alias("text"))
    marked = with_fingerprint(rows, "text", shingle)
    # Keys sort with nulls last.
    order = F.struct(F.col("key").isNull().alias("without"), "key", "fingerprint")
    least = materialize(with_fingerprint(rows.select("key", "text"), "text", shingle)
                        .groupBy("fingerprint").agg(F.min(order).alias("least")))
    rooted = link_components(least.select("fingerprint"), distance).join(least, "fingerprint")
    stay = rooted.groupBy("root").agg(F.min("least").alias("least")).select(
        F.col("least.key").alias("kept_key"), F.col("least.fingerprint").alias("kept_print"))
    kept = marked.join(stay, F.col("key").eqNullSafe(F.col("kept_key"))
                       & (F.col("fingerprint") == F.col("kept_print")))
    return kept.dropDuplicates(["kept_print", "kept_key"]).select("row.*")
