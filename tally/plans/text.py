"""Word-count and line jobs over text files (table ``corpus_lines``: one row
per line, ``doc_name, line_no, line``) and a topic of short text messages
(table ``text_messages``: ``msg_id, publish_time, data``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.operators import text as tx
from tally.operators.quality import expect_rows
from tally.operators.ranking import top_k, top_k_per_group
from tally.sinks.text import read_window_lines, write_text, write_windowed_text
from tally.session import job_dir
from tally.sources.tables import read_table, read_text_lines, spread

LINES = "corpus_lines"
MESSAGES = "text_messages"
HOUR_MS = 3_600_000


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, LINES))


def word_count(spark: SparkSession, base_dir: str, output: str | None = None,
               input: str | list[str] | None = None) -> DataFrame:
    """Occurrences of every word over all lines; with ``output`` also
    written as ``word: count`` lines.  ``input`` names text files by path or
    glob to count instead of the table."""
    lines = read_text_lines(spark, input).withColumnRenamed("value", "line") if input else _lines(spark, base_dir)
    counts = tx.count_words(lines)
    if output:
        write_text(tx.format_counts(counts), output)
    return counts


def filtered_word_count(spark: SparkSession, base_dir: str,
                        pattern: str = tx.DEFAULT_FILTER_PATTERN,
                        expected: DataFrame | list[tuple[str, int]] | None = None,
                        observation: Observation | None = None) -> DataFrame:
    """Counts of the words that wholly match ``pattern``.

    ``observation`` receives the distinct ``matched`` and ``unmatched`` words;
    with ``expected`` (rows of word and count) the job fails unless the kept
    rows equal it exactly.
    """
    counts = tx.count_words(_lines(spark, base_dir))
    kept = tx.filter_full_match(counts, pattern, "word", observation)
    if expected is not None:
        if not isinstance(expected, DataFrame):
            expected = spark.createDataFrame(expected, "word string, count bigint")
        expect_rows(kept, expected)
    return kept


def match_counts(spark: SparkSession, base_dir: str,
                 pattern: str = tx.DEFAULT_FILTER_PATTERN) -> DataFrame:
    """Distinct words that wholly match ``pattern`` and those that do not."""
    return tx.match_counts(tx.count_words(_lines(spark, base_dir)), pattern)


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence with its file, line number and 1-based position."""
    return tx.tokenize(_lines(spark, base_dir), "line", ["doc_name", "line_no"], with_pos=True)


def line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count, blank lines and line-length figures."""
    return tx.line_stats(_lines(spark, base_dir))


def word_count_per_doc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per text file."""
    return tx.count_words(_lines(spark, base_dir), by=["doc_name"])


def distinct_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each exact line occurs, and in how many files."""
    return tx.distinct_line_counts(_lines(spark, base_dir))


def approx_distinct_words_per_doc(spark: SparkSession, base_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per file with its exact token count."""
    return tx.approx_distinct_words(_lines(spark, base_dir), "doc_name", rsd=rsd)


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words.

    Counts are exact (a partial-then-final aggregate is as cheap as a sketch
    here and has no error); the top k is taken per task and merged.
    """
    counts = tx.count_words(_lines(spark, base_dir))
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select(
        F.col("rank").cast("int"), "word", F.col("count").alias("approx_count"))


def _interval(min_time: datetime | None, max_time: datetime | None) -> tuple[int, int]:
    if min_time is None:
        now = datetime.now(timezone.utc)
        lo = int(now.timestamp() * 1000)
    else:
        lo = int(min_time.timestamp() * 1000)
    hi = lo + HOUR_MS if max_time is None else int(max_time.timestamp() * 1000)
    return lo, hi


def spread_timestamps(spark: SparkSession, base_dir: str, min_time: datetime | None = None,
                      max_time: datetime | None = None) -> DataFrame:
    """Every line with a repeatable stand-in time in ``[min_time, max_time)``;
    by default the hour from the job's start."""
    lo, hi = _interval(min_time, max_time)
    return tx.spread_timestamps(_lines(spark, base_dir), ["doc_name", "line_no"], lo, hi).select(
        "doc_name", "line_no", "line", "ts")


def windowed_word_count(spark: SparkSession, base_dir: str, min_time: datetime | None = None,
                        max_time: datetime | None = None, window: str = "10 minutes",
                        output: str | None = None, num_shards: int = 1) -> DataFrame:
    """Word counts per window of the lines' stand-in times; with ``output``
    written as one file set of ``word: count`` lines per window."""
    lo, hi = _interval(min_time, max_time)
    timed = tx.spread_timestamps(_lines(spark, base_dir), ["doc_name", "line_no"], lo, hi)
    toks = tx.tokenize(timed.withColumn("_w", F.window("ts", window)), "line", ["_w"])
    counts = (toks.groupBy("_w", "word").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "word", "count"))
    if output:
        write_windowed_text(counts.withColumn("value", F.concat_ws(": ", "word", F.col("count").cast("string"))),
                            output, num_shards)
    return counts


def _distinct_text_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    # Copies of a message are identical rows; the de-duplicating shuffle also
    # spreads the rows before tokenizing.
    return read_table(spark, base_dir, MESSAGES).select("msg_id", "publish_time", "data").distinct()


def text_window_counts(messages: DataFrame, window: str = "5 minutes") -> DataFrame:
    """``window_start, window_end, word, count`` over distinct messages,
    windowed by publish time."""
    toks = tx.tokenize(messages.withColumn("_w", F.window("publish_time", window)), "data", ["_w"])
    return (toks.groupBy("_w", "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "word", "count"))


def streaming_word_count(spark: SparkSession, base_dir: str, window: str = "5 minutes") -> DataFrame:
    """Final per-window word counts of the text topic (each message once)."""
    return text_window_counts(_distinct_text_messages(spark, base_dir), window).select(
        "window_start", "word", "count")


def top_words_per_window(spark: SparkSession, base_dir: str, k: int = 10,
                         window: str = "5 minutes") -> DataFrame:
    """The k most frequent words of each window of the text topic."""
    counts = text_window_counts(_distinct_text_messages(spark, base_dir), window)
    return top_k_per_group(counts, ["window_start"],
                           [F.col("count").desc(), F.col("word").asc()], k).select(
        "window_start", F.col("rank").cast("int"), "word", "count")


def windowed_text_files(spark: SparkSession, base_dir: str, output: str | None = None,
                        num_shards: int = 1, window: str = "5 minutes") -> DataFrame:
    """Write the topic's per-window counts as ``word: count`` files, one file
    set of ``num_shards`` files per window, and read the lines back.  Without
    ``output`` the files go to a fresh job folder below the checkpoint root."""
    output = output or job_dir(spark, "windowed_text_files")
    counts = text_window_counts(_distinct_text_messages(spark, base_dir), window)
    lines = counts.withColumn("value", F.concat_ws(": ", "word", F.col("count").cast("string")))
    write_windowed_text(lines, output, num_shards)
    return read_window_lines(spark, output).select(
        "window_start", "window_end", "shard", F.lit(num_shards).alias("num_shards"), "line")
