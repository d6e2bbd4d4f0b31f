"""Text-file sinks.

``write_text`` writes one line per row in any number of shards.
``write_windowed_text`` writes one file set per window, located by the full
window start and end (so files of different days never collide), with exactly
``num_shards`` files per window.  All file sets are written aside first, then each
takes the place of its window's earlier one as a whole, so a rerun, also with
another number of shards, never leaves lines twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import format_pair

# Folder-name form of a window bound, in UTC: no characters that need escaping.
WINDOW_DIR_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"


def labelled_line(fields: list[tuple[str, Column | str]]) -> Column:
    """``name: value, name: value`` in the declared order; nulls print as
    ``null``.  Names and values are written as they are, without escaping."""
    parts = [format_pair(F.lit(name), F.col(v) if isinstance(v, str) else v)
             for name, v in fields]
    return F.concat_ws(", ", *parts)


def write_text(df: DataFrame, path: str, value: str = "value", mode: str = "overwrite",
               num_shards: int | None = None) -> None:
    """Write column ``value`` as text lines under ``path``."""
    out = df.select(value)
    if num_shards:
        out = out.repartition(num_shards)
    out.write.mode(mode).option("lineSep", "\n").text(path)


def shard_of(value: Column, num_shards: int) -> Column:
    """A stable shard number in ``0..num_shards-1`` from a hash of the line."""
    return F.pmod(F.xxhash64(value), F.lit(num_shards)).cast("int")


def _utc_text(ts: Column) -> Column:
    wall = F.convert_timezone(F.lit(_session_zone()), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, WINDOW_DIR_FORMAT)


def window_folder(start: Column, end: Column) -> Column:
    """Folder name ``START--END`` of a window, both bounds in UTC."""
    return F.concat(_utc_text(start), F.lit("--"), _utc_text(end))


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def write_windowed_text(df: DataFrame, path: str, num_shards: int = 1,
                        value: str = "value") -> None:
    """Write one file set per window under ``path/window=START--END/shard=i``.

    ``df`` has ``window_start``, ``window_end`` and ``value``.  Each
    (window, shard) is written by one task as one file, and shards that receive
    no line get an empty file, so every window has exactly ``num_shards`` files.
    Windows of earlier runs that ``df`` doesn't hold stay.  A file set that is
    replaced moves to ``path/_replaced-RUN``, which no reader looks into.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    spark, run = df.sparkSession, uuid.uuid4().hex
    staged = f"{path}/_staged-{run}"
    rows = df.select(window_folder(F.col("window_start"), F.col("window_end")).alias("window"),
                     shard_of(F.col(value), num_shards).alias("shard"),
                     F.col(value).alias("value"))
    (rows.repartition("window", "shard").write.partitionBy("window", "shard")
     .option("lineSep", "\n").text(staged))
    _publish_windows(spark, staged, path, f"{path}/_replaced-{run}", num_shards)


def _publish_windows(spark: SparkSession, staged: str, path: str, replaced: str, num_shards: int) -> None:
    """Complete the staged file sets with empty shards, then move each to its
    place.  Only folder names, one per window, come to the driver."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path
    fs = hpath(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source, target) -> None:
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    windows = [st.getPath() for st in fs.listStatus(hpath(staged)) if st.getPath().getName().startswith("window=")]
    for window in windows:
        for shard in range(num_shards):
            folder = hpath(window, f"shard={shard}")
            if not fs.exists(folder):
                fs.create(hpath(folder, "part-empty.txt")).close()
    for window in windows:
        place = hpath(path, window.getName())
        if fs.exists(place):
            move(place, hpath(replaced, window.getName()))
        move(window, place)
    fs.delete(hpath(staged), True)


def read_windowed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``window, shard, line, file`` written by
    ``write_windowed_text``."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("window").cast("string").alias("window"),
                    F.col("shard").cast("int").alias("shard"),
                    F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("file")))


def read_window_lines(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_windowed_text``, with the window's bounds as times."""
    bounds = F.split(F.col("window"), "--")
    # Folder bounds are UTC wall-clock times; the appended zone makes the
    # parse independent of the session time zone.
    start, end = (F.to_timestamp(F.concat(bounds[i], F.lit("Z")), WINDOW_DIR_FORMAT + "X") for i in (0, 1))
    return read_windowed_text(spark, path).select(
        start.alias("window_start"), end.alias("window_end"), "shard", "line", "file")
