"""Streams over a table that is a folder of files named ``TABLE.parquet``."""

import datetime

import pytest

from tally.operators.quality import multiset_difference
from tally.plans import records
from tally.streaming import jobs
from tests.test_streaming import SCRIPT, add_batches


def _record(topic, offset, key, value):
    at = datetime.datetime(2025, 10, 31, 12, offset)
    return topic, 0, offset, at, 0, key.encode(), value.encode(), []


# Made up for the test: plays and status changes of two players.
RECORDS = [
    [_record("score-events", 1, "navy", "navy,blue,3,1761912060000,x"), _record("player-status", 1, "navy", '{"status": "on", "at": 1}')],
    [_record("score-events", 2, "sky", "sky,blue,4,1761912120000,x"), _record("player-status", 2, "navy", '{"status": "off", "at": 2}')],
]
RECORD_SCHEMA = ("topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary, "
                 "headers array<struct<key: string, value: binary>>")


def _write_tables(spark, base, ending):
    folder = base / f"score_messages{ending}"
    folder.mkdir(parents=True)
    add_batches(str(folder), SCRIPT, 0)
    for rows in RECORDS:
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(base / f"kafka_records{ending}"))


@pytest.mark.parametrize("job", [
    jobs.run_dedupe_messages,
    records.kafka_ingest_stream,
    records.kafka_passthrough_stream,
    jobs.run_user_totals,
    jobs.run_parse_messages,
    jobs.run_player_status,
    lambda *a: jobs.run_team_milestones(*a, threshold=5),
    jobs.run_team_pane_history,
    jobs.run_team_panes,
    lambda *a: jobs.run_team_milestones(*a, threshold=5, windowed=True),
])
def test_every_file_of_the_folder_is_read(spark, tmp_path, job):
    _write_tables(spark, tmp_path / "plain", "")
    _write_tables(spark, tmp_path / "named", ".parquet")
    want, got = job(spark, str(tmp_path / "plain")), job(spark, str(tmp_path / "named"))
    assert want.count() > 0
    assert multiset_difference(got, want).count() == 0
