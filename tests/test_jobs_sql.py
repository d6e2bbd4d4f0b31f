"""Each job against the DuckDB statement that states its result, on the
smallest scale and on the table copy with nulls, repeated rows and keys."""

import os

import pytest

from tally.plans import (archive, archive_sql, live, live_sql, records, records_sql, reviews,
                         reviews_sql, text, text_sql)

from tests.conftest import assert_same_rows

CASES = [
    (archive.parse_score_lines, archive_sql.PARSE_SCORE_LINES_SQL),
    (archive.parse_errors, archive_sql.PARSE_ERRORS_SQL),
    (archive.user_score, archive_sql.USER_TOTALS_SQL),
    (archive.team_score, archive_sql.TEAM_TOTALS_SQL),
    (archive.filter_time_range, archive_sql.EVENTS_IN_TIME_RANGE_SQL),
    (archive.hourly_team_score, archive_sql.HOURLY_TEAM_TOTALS_SQL),
    (archive.hourly_user_totals, archive_sql.HOURLY_USER_TOTALS_SQL),
    (archive.hourly_mean_user_total, archive_sql.HOURLY_MEAN_USER_TOTAL_SQL),
    (archive.hourly_outlier_users, archive_sql.HOURLY_OUTLIERS_SQL),
    (archive.outlier_counts, archive_sql.OUTLIER_COUNTS_SQL),
    (archive.clean_hourly_team_score, archive_sql.CLEAN_HOURLY_TEAM_TOTALS_SQL),
    (archive.user_sessions, archive_sql.USER_SESSIONS_SQL),
    (archive.user_session_summary, archive_sql.USER_SESSION_SUMMARY_SQL),
    (archive.session_gap_sensitivity, archive_sql.SESSION_GAP_SENSITIVITY_SQL),
    (archive.team_score_local_day, archive_sql.TEAM_TOTALS_BY_LOCAL_DAY_SQL),
    (live.parse_score_messages, live_sql.PARSE_SCORE_MESSAGES_SQL),
    (live.dedupe_score_messages, live_sql.DISTINCT_MESSAGES_SQL),
    (live.message_rejects, live_sql.MESSAGE_REJECTS_SQL),
    (live.message_quality_metrics, live_sql.MESSAGE_QUALITY_SQL),
    (live.arrival_delay_profile, live_sql.ARRIVAL_DELAY_SQL),
    (live.hourly_active_users, live_sql.HOURLY_ACTIVE_USERS_SQL),
    (live.daily_new_users, live_sql.DAILY_NEW_USERS_SQL),
    (live.team_changes, live_sql.TEAM_CHANGES_SQL),
    (live.leaderboard_team_scores, live_sql.LEADERBOARD_TEAM_TOTALS_SQL),
    (live.leaderboard_user_scores, live_sql.LEADERBOARD_USER_TOTALS_SQL),
    (live.leaderboard_corrections, live_sql.LEADERBOARD_CORRECTIONS_SQL),
    (live.dropped_late_messages, live_sql.DROPPED_LATE_MESSAGES_SQL),
    (live.late_message_replay, live_sql.LATE_MESSAGE_REPLAY_SQL),
    (live.top_teams_per_hour, live_sql.TOP_TEAMS_PER_HOUR_SQL),
    (live.top_users_overall, live_sql.TOP_USERS_OVERALL_SQL),
    (live.clean_team_score, live_sql.CLEAN_TEAM_TOTALS_SQL),
    (live.live_outlier_alerts, live_sql.LIVE_OUTLIER_ALERTS_SQL),
    (live.mean_session_length, live_sql.MEAN_SESSION_LENGTH_SQL),
    (text.word_count, text_sql.WORD_COUNTS_SQL),
    (text.filtered_word_count, text_sql.FILTERED_WORD_COUNTS_SQL),
    (text.match_counts, text_sql.MATCH_COUNTS_SQL),
    (text.tokenize_lines, text_sql.LINE_WORDS_SQL),
    (text.line_stats, text_sql.LINE_STATS_SQL),
    (text.word_count_per_doc, text_sql.WORD_COUNTS_PER_DOC_SQL),
    (text.distinct_line_counts, text_sql.DISTINCT_LINE_COUNTS_SQL),
    (text.approx_top_words, text_sql.TOP_WORDS_SQL),
    (text.streaming_word_count, text_sql.TOPIC_WINDOW_WORD_COUNTS_SQL),
    (text.top_words_per_window, text_sql.TOPIC_TOP_WORDS_SQL),
    (records.source_rows_read, records_sql.RECORDS_READ_SQL),
    (records.kafka_score_events, records_sql.SCORE_RECORD_EVENTS_SQL),
    (records.kafka_score_rejects, records_sql.SCORE_RECORD_REJECTS_SQL),
    (records.kafka_hourly_team_score, records_sql.SCORE_RECORD_HOURLY_TEAM_TOTALS_SQL),
    (records.player_status_latest, records_sql.PLAYER_STATUS_LATEST_SQL),
    (records.player_status_durations, records_sql.PLAYER_STATUS_DURATIONS_SQL),
    (reviews.latest_review_verdicts, reviews_sql.LATEST_VERDICTS_SQL),
    (reviews.unreviewed_outliers, reviews_sql.UNREVIEWED_OUTLIERS_SQL),
]
TABLES = ["score_log", "score_messages", "corpus_lines", "text_messages", "kafka_records",
          "account_reviews"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_statement(spark, scale, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), sql, base, TABLES)
