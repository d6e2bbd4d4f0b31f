"""Text files in and out: globs, line ends, and windowed file sets that replace each other."""

import glob
import os
import tempfile

from pyspark.sql import Observation

from tally.plans import archive, text
from tally.sinks.text import read_window_lines, write_windowed_text

HOUR_MS = 3_600_000
# 2025-11-02 08:00 UTC: the clocks in Los Angeles go back an hour later.
START = 1_762_070_400_000


def _folder(files):
    base = tempfile.mkdtemp(prefix="tally-files-")
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with open(f"{base}/{name}", "wb") as f:
            f.write(data.encode())
    return base


def _shards(path):
    return {os.path.basename(w): [os.path.basename(s) for s in sorted(glob.glob(f"{w}/*"))]
            for w in glob.glob(f"{path}/window=*")}


def test_hourly_files_from_a_glob(spark):
    first = START + 5
    files = {"a/one.log": f"zoe,reds, 3,{first}\rzoe,reds,4,{first}\r\nnot an event\n\nbo,blues,1,{first + HOUR_MS}",
             "b/two.log": f"﻿zoe,reds,10,{first}\n", "b/other.txt": f"zoe,reds,900,{first}\n"}
    base, out = _folder(files), tempfile.mkdtemp(prefix="tally-out-")
    seen = Observation("lines")
    for shards in (3, 3, 1):
        lines = archive.hourly_score_files(spark, f"{base}/*/*.log", out, num_shards=shards,
                                           observation=seen if shards == 1 else None).collect()
        # Both hours have the same local label, but files of their own.
        assert sorted((r.window_start.hour, r.line) for r in lines) == [
            (8, "team: reds, total_score: 17, window_start: 2025-11-02 01:00:00.000"),
            (9, "team: blues, total_score: 1, window_start: 2025-11-02 01:00:00.000")]
        assert _shards(out) == {f"window=2025-11-02T0{h}-00-00--2025-11-02T{h + 1:02}-00-00":
                                [f"shard={i}" for i in range(shards)] for h in (8, 9)}
    assert seen.get == {"rows": 6, "rejected": 2}


def test_a_rerun_replaces_whole_windows(spark):
    out = tempfile.mkdtemp(prefix="tally-out-")

    def write(rows, shards):
        df = spark.createDataFrame(rows, "hour int, value string").selectExpr(
            "timestamp_seconds(hour * 3600) window_start", "timestamp_seconds(hour * 3600 + 3600) window_end", "value")
        write_windowed_text(df, out, shards)
        return sorted((int(r.window_start.timestamp()) // 3600, r.line) for r in read_window_lines(spark, out).collect())

    many = [(1, f"line {i}") for i in range(50)]
    assert write(many + [(2, "x"), (2, "x")], 3) == sorted(many + [(2, "x"), (2, "x")])
    assert write(many[:9], 1) == sorted(many[:9] + [(2, "x"), (2, "x")])
    assert write([], 2) == sorted(many[:9] + [(2, "x"), (2, "x")])
    assert [len(s) for _, s in sorted(_shards(out).items())] == [1, 3]


def test_words_of_a_glob(spark):
    base = _folder({"x/a.txt": "one two\ntwo", "x/b.txt": "Two\r\none", "y.txt": "one"})
    counts = text.word_count(spark, base, input=f"{base}/x/*.txt")
    assert {(r.word, r["count"]) for r in counts.collect()} == {("one", 2), ("two", 2), ("Two", 1)}
