"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
every stage's result to the shared checkpoint folder and reads it back as the
next one's input, so a lost executor never sends the work further back than the
stage it is in.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import jobs, language, mixing, quality, simhash
from tally.session import job_dir
from tally.sources.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row`` beside its doc_id and text, so that the
    columns an operator adds never meet the documents' own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages."""
    model = language.fit_language_codes(docs)
    found = language.identify_language(_whole(docs), model)
    return found.filter(~F.col("ambiguous")).select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what importance resampling towards good texts draws."""
    weights = quality.importance_weights(docs, jobs.labelled_documents(spark, sf_dir, docs, "quality = 1"))
    return quality.resample(_whole(docs), weights).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least id."""
    return simhash.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of good and other texts asks."""
    rates = mixing.mixing_rates(docs, jobs.kinds_of_text(spark, sf_dir, docs), jobs.MIX)
    taken = rates.groupBy("doc_id").agg(F.avg("rate").alias("mixing_rate"))
    whole = _whole(docs)
    joined = whole.join(taken.withColumnRenamed("doc_id", "rated_id"), F.col("doc_id").eqNullSafe(F.col("rated_id")))
    times = F.array_repeat(F.lit(0), mixing.copies(F.col("mixing_rate"), "doc_id"))
    return joined.withColumn("copy", F.explode(times)).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document that is left."""
    return jobs.piece_ids(docs.select("doc_id", "text")).select("doc_id", "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_to_targets),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
