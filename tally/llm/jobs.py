"""The operators applied to the ``documents`` and ``embeddings`` tables.

Each function takes (spark, base) and reads whole tables below ``base``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (language, likelihood, mixing, neighbours, order_minhash, pieces, quality, repeats, simhash,
                       spelling, token_files, toxicity, vector_codes)
from tally.session import job_dir
from tally.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, base, "documents").withColumn("held_out", _held_out(3, 1))
    model = language.fit_language_codes(docs.filter(~F.col("held_out")))
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


# Rows of ``labels`` that a model is fitted on at most.
LABELLED_ROWS = 20_000


def labelled_documents(spark: SparkSession, base: str, docs: DataFrame, condition: str) -> DataFrame:
    """Documents whose label row meets ``condition``: at most LABELLED_ROWS of
    them, picked by a hash, so the picked ids are small enough to broadcast."""
    picked = (read_table(spark, base, "labels").filter(condition)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    return docs.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents that importance resampling towards good texts keeps."""
    docs = read_table(spark, base, "documents")
    weights = quality.importance_weights(docs, labelled_documents(spark, base, docs, "quality = 1"))
    return quality.resample(docs.select("doc_id", "text"), weights).select("doc_id", "log_weight")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def tokenized_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document to ORC files and describe what the
    files hold.  The tokenizer's folder is TOKENIZER_DIR unless given."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = job_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, base, "documents"), path, tokenizer)
    return token_files.token_offsets(token_files.read_token_files(spark, path))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Order MinHash of every document, of an edited form of it, and their likeness."""
    return order_minhash.edit_likeness(read_table(spark, base, "documents"))


# The part of all tokens that each kind of text should make up.
MIX = {"good": 0.97, "low_quality": 0.02, "toxic": 0.01}


def kinds_of_text(spark: SparkSession, base: str, docs: DataFrame) -> DataFrame:
    """Labelled documents with the kind of text they are: at most LABELLED_ROWS."""
    picked = (read_table(spark, base, "labels").filter("quality is not null and toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS).dropDuplicates(["doc_id"]))
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").otherwise("good")
    return docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", kind.alias("domain"))), "doc_id")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The rate at which every document enters a corpus mixed to MIX."""
    docs = read_table(spark, base, "documents")
    return mixing.mixing_rates(docs, kinds_of_text(spark, base, docs), MIX)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", _held_out(4, 2).alias("held_out"))
    picked = (read_table(spark, base, "labels").filter(~_held_out(4, 2) & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS).dropDuplicates(["doc_id"]))
    labelled = docs.join(F.broadcast(picked.select("doc_id", "toxic")), "doc_id")
    model = toxicity.fit_toxicity(labelled, toxicity.fit_letters(docs))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def _piece_model(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the SentencePiece ids of their texts; the model's folder is
    TOKENIZER_DIR unless given."""
    return pieces.encode(docs, _piece_model(tokenizer_dir))


def encoded_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its exact text."""
    coded = piece_ids(read_table(spark, base, "documents").select("doc_id", "text"), tokenizer_dir)
    return pieces.decode(coded, _piece_model(tokenizer_dir)).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def document_likelihoods(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", (~_held_out(7, 2)).alias("training"))
    scored = likelihood.score_texts(docs, _piece_model(tokenizer_dir), "training")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, base, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return found.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_of(spark: SparkSession, base: str) -> DataFrame:
    """The code of every vector, its error, and the error of all vectors with its label."""
    codes, books = vector_codes.compress(read_table(spark, base, "embeddings"))
    digits = F.transform("entry", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0"))
    coded = codes.select("row.vec_id", "row.label", F.array_join(digits, "").alias("code"),
                         F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = coded.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """The usual form of every word of the documents."""
    words = spelling.words_of(read_table(spark, base, "documents"))
    return spelling.group_variants(spelling.vocabulary(words))
