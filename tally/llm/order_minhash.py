"""Order MinHash fingerprints, which are sensitive to edits.

A text's k-mers (runs of words) are numbered by occurrence, so that repeats
count.  Every numbered k-mer hashes into one slot of the fingerprint; a slot
takes the few k-mers with the least hashes, puts them back in text order and
hashes them together.  Two texts agree in a slot only if they share those k-mers
in the same order, so moving or replacing passages lowers their likeness, which
plain MinHash would not notice.

Everything is a Spark SQL expression over the text's own array of words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.ordered import next_in_order
from tally.session import materialize

KMER_WORDS = 2
SLOT_BITS = 7
KMERS_PER_SLOT = 2
# Low bits that carry a k-mer's position while its hash is sorted.
PLACE_BITS = 28
HASH_BITS = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place.cast("long"))


def _place(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")


def _kmers(words: Column) -> Column:
    """Hashes of all k-mers in text order; a shorter text is one k-mer."""
    last = F.greatest(F.size(words) - KMER_WORDS, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(KMER_WORDS)]))


def _numbered(ordered: Column) -> Column:
    """Hash each k-mer of a sorted list with its occurrence number.

    Equal k-mers stand together in text order, so an occurrence's number is its
    distance from the start of its run.
    """
    kmer = lambda i: F.shiftright(F.get(ordered, i), PLACE_BITS)
    firsts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (kmer(i) != kmer(i - 1)))
    return _let(firsts, lambda firsts: F.flatten(F.transform(firsts, lambda first, run: F.transform(
        F.sequence(first, F.coalesce(F.get(firsts, run + 1), F.size(ordered)) - 1),
        lambda i: _placed(F.xxhash64(kmer(i), i - first), _place(F.get(ordered, i)))))))


def _slots(kmers: Column, numbered: Column) -> Column:
    """One code per filled slot: the slot's number and the hash of its k-mers."""
    slot = lambda value: F.shiftrightunsigned(value, 64 - SLOT_BITS)
    starts = lambda i: (i == 0) | (slot(F.get(numbered, i)) != slot(F.get(numbered, i - 1)))

    def code(i: Column) -> Column:
        own = F.filter(F.slice(numbered, i + 1, KMERS_PER_SLOT), lambda v: slot(v) == slot(F.get(numbered, i)))
        in_order = F.transform(F.array_sort(F.transform(own, _place)), lambda p: F.get(kmers, p))
        hashed = F.xxhash64(in_order).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
        return F.shiftleft(slot(F.get(numbered, i)), HASH_BITS).bitwiseOR(hashed).cast("int")

    return F.transform(F.filter(F.sequence(F.lit(0), F.size(numbered) - 1), starts), code)


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text as an array of slot codes, in slot order.

    Words are parted by spaces and the control characters tab to return.  Null,
    empty and blank texts share one fingerprint.
    """
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    in_text_order = lambda kmers: F.sort_array(F.transform(kmers, _placed))
    return _let(words, lambda words: _let(_kmers(words), lambda kmers: _let(
        in_text_order(kmers), lambda ordered: _let(
            F.sort_array(_numbered(ordered)), lambda numbered: _slots(kmers, numbered)))))


def likeness(a: Column, b: Column) -> Column:
    """The share of slots, among those filled in either fingerprint, that agree."""
    slots = lambda codes: F.transform(codes, lambda c: F.shiftright(c, HASH_BITS))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(slots(a), slots(b)))


def as_text(codes: Column) -> Column:
    """A fingerprint as a string, six hexadecimal digits per filled slot."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), 6, "0")), "")


def edit_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react when half of each text is replaced by the next one's.

    The edited text swaps the last half of a text's characters for as many first
    characters of the text with the next larger key (the least key's after the
    last).  Returns the key, n_chars, edited_sha256, both fingerprints as text,
    and the likeness of the text to its edited form and to the next text.

    Null texts count as empty.  Rows of a null key follow no other and are
    compared with an empty text; of texts that share a key, the next one is the
    one with the larger hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # The row's place in the order; equal rows share it.
    place = F.struct(F.col(key).alias("key"), F.xxhash64(body).alias("hash"))
    keyed = docs.filter(F.col(key).isNotNull())
    places = (keyed.select(place.alias("place"), F.floor(F.length(body) / 2).cast("int").alias("half")).distinct()
              .repartitionByRange("place").withColumn("block", F.spark_partition_id()))
    places = materialize(next_in_order(materialize(places), [], "place", "block", "place", "next"))
    least = places.agg(F.min("place").alias("least")).select("least.*").first()
    least = F.struct(F.lit(least.key), F.lit(least.hash or 0)).cast(places.schema["place"].dataType)
    follows = places.select(F.coalesce("next", least).alias("place"), F.col("place").alias("before"), "half")

    # Both joins read the same columns by place, so the texts are shuffled once.
    rows = keyed.select(place.alias("place"), body.alias("body"), order_minhash(body).alias("codes"))
    heads = (rows.join(follows, "place")
             .select(F.col("before").alias("place"), F.expr("left(body, half)").alias("head"),
                     F.col("codes").alias("next_codes"))
             .dropDuplicates(["place"]))
    alone = docs.filter(F.col(key).isNull()).select(
        F.col(key).alias("key"), body.alias("body"), order_minhash(body).alias("codes"), F.lit("").alias("head"),
        order_minhash(F.lit("")).alias("next_codes"))
    paired = rows.join(heads, "place").select(F.col("place.key").alias("key"), "body", "codes", "head", "next_codes")

    kept = F.expr("left(body, length(body) - cast(floor(length(body) / 2) as int))")
    edited = (paired.unionByName(alone).withColumn("edited", F.concat(kept, "head"))
              .withColumn("edited_codes", order_minhash(F.col("edited"))))
    return edited.select(
        F.col("key").alias(key), F.length("body").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("codes")).alias("fingerprint"), as_text(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"))
