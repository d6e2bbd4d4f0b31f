"""DuckDB statements stating what the live-topic jobs return, used to test
them.  ``MESSAGE_EVENTS`` keeps one row per message id, validates the payload
like an archived line and takes event time from the ``ts_attr`` attribute."""

MESSAGE_EVENTS = r"""
msgs AS (SELECT DISTINCT msg_id, timezone('UTC', publish_time) AS publish_time, ts_attr, payload
         FROM score_messages),
parsed AS (
  SELECT msg_id, publish_time, ts_attr, payload, len(parts) AS nf,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM (SELECT *, string_split(payload, ',') AS parts FROM msgs)
),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS pay_ms,
         CASE WHEN regexp_full_match(ts_attr, '[+-]?[0-9]+') THEN TRY_CAST(ts_attr AS BIGINT) END AS ts_ms
  FROM parsed
),
events AS (
  SELECT msg_id, publish_time, user_name, team, score, ts_ms, make_timestamp(ts_ms * 1000) AS ts,
         make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) * 1000) AS window_start,
         make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) + 3600000) * 1000) AS window_end
  FROM checked WHERE nf >= 4 AND score IS NOT NULL AND pay_ms IS NOT NULL AND ts_ms IS NOT NULL
)
"""

PARSE_SCORE_MESSAGES_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT msg_id, publish_time, user_name, team, score, ts FROM events
"""

DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT msg_id, timezone('UTC', publish_time) AS publish_time, ts_attr, payload
FROM score_messages
"""

MESSAGE_QUALITY_SQL = "WITH " + MESSAGE_EVENTS + """,
flags AS (
  SELECT ts_ms IS NULL AS missing,
         NOT (nf >= 4 AND score IS NOT NULL AND pay_ms IS NOT NULL) AS bad,
         epoch_us(publish_time) - ts_ms * 1000 AS delay_us
  FROM checked
)
SELECT (SELECT count(*) FROM score_messages) AS rows,
       count(*) AS distinct_messages,
       (SELECT count(*) FROM score_messages) - count(*) AS redeliveries,
       count(*) FILTER (WHERE missing) AS missing_time,
       count(*) FILTER (WHERE bad) AS bad_payload,
       count(*) FILTER (WHERE NOT missing AND NOT bad) AS valid,
       count(*) FILTER (WHERE NOT missing AND NOT bad AND delay_us > 600000000) AS late_10m,
       count(*) FILTER (WHERE NOT missing AND NOT bad AND delay_us > 7200000000) AS late_2h,
       count(*) FILTER (WHERE NOT missing AND NOT bad AND delay_us < 0) AS early
FROM flags
"""

ARRIVAL_DELAY_SQL = "WITH " + MESSAGE_EVENTS + """,
d AS (SELECT window_start, epoch_us(publish_time) - ts_ms * 1000 AS us FROM events)
SELECT window_start, count(*) AS messages,
       count(*) FILTER (WHERE us < 0) AS early,
       count(*) FILTER (WHERE us >= 0 AND us < 60000000) AS under_1m,
       count(*) FILTER (WHERE us >= 60000000 AND us < 600000000) AS under_10m,
       count(*) FILTER (WHERE us >= 600000000 AND us < 7200000000) AS under_2h,
       count(*) FILTER (WHERE us >= 7200000000) AS over_2h,
       CAST(floor(max(us) / 1000) AS BIGINT) AS max_delay_ms
FROM d GROUP BY window_start
"""

HOURLY_ACTIVE_USERS_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT window_start, count(DISTINCT user_name) AS users, count(DISTINCT team) AS teams,
       count(*) AS events
FROM events GROUP BY window_start
"""

DAILY_NEW_USERS_SQL = "WITH " + MESSAGE_EVENTS + """,
ud AS (SELECT user_name, CAST(ts AS DATE) AS day FROM events),
f AS (SELECT user_name, min(day) AS day FROM ud GROUP BY user_name)
SELECT a.day, coalesce(n.new_users, 0) AS new_users, a.active_users
FROM (SELECT day, count(DISTINCT user_name) AS active_users FROM ud GROUP BY day) a
LEFT JOIN (SELECT day, count(*) AS new_users FROM f GROUP BY day) n USING (day)
"""

TEAM_CHANGES_SQL = "WITH " + MESSAGE_EVENTS + """,
ut AS (SELECT user_name, team, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
              CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY user_name, team)
SELECT * FROM ut WHERE user_name IN (SELECT user_name FROM ut GROUP BY user_name HAVING count(*) >= 2)
"""

LEADERBOARD_TEAM_TOTALS_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT team, window_start, CAST(sum(score) AS BIGINT) AS total_score,
       CASE WHEN bool_or(publish_time >= window_end) THEN 'LATE' ELSE 'ON_TIME' END AS timing
FROM events WHERE publish_time < window_end + INTERVAL 120 MINUTE
GROUP BY team, window_start
"""

LEADERBOARD_USER_TOTALS_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT user_name, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY user_name
"""

LEADERBOARD_CORRECTIONS_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT team, window_start,
       CAST(coalesce(sum(score) FILTER (WHERE publish_time < window_end + INTERVAL 120 MINUTE), 0) AS BIGINT) AS live_total,
       CAST(sum(score) AS BIGINT) AS complete_total,
       count(*) FILTER (WHERE publish_time >= window_end + INTERVAL 120 MINUTE) AS dropped_messages
FROM events GROUP BY team, window_start
HAVING live_total <> complete_total
"""

DROPPED_LATE_MESSAGES_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT msg_id, user_name, team, score, ts, publish_time, window_start FROM events
WHERE publish_time >= window_end + INTERVAL 120 MINUTE
"""

TOP_TEAMS_PER_HOUR_SQL = "WITH " + MESSAGE_EVENTS + """,
t AS (SELECT team, window_start, CAST(sum(score) AS BIGINT) AS total_score FROM events
      WHERE publish_time < window_end + INTERVAL 120 MINUTE GROUP BY team, window_start),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
             ORDER BY total_score DESC, team COLLATE "binary" ASC) AS INTEGER) AS rank, team, total_score FROM t)
SELECT * FROM r WHERE rank <= 10
"""

TOP_USERS_OVERALL_SQL = "WITH " + MESSAGE_EVENTS + """,
t AS (SELECT user_name, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY user_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_score DESC, user_name ASC) AS INTEGER) AS rank,
             user_name, total_score FROM t)
SELECT * FROM r WHERE rank <= 100
"""

_CLOSED_WINDOW_USER_TEAM = "WITH " + MESSAGE_EVENTS + """,
c AS (SELECT * FROM events WHERE publish_time < window_end),
wut AS (SELECT window_start, user_name, team, sum(score) AS s FROM c GROUP BY ALL),
ut AS (SELECT window_start, user_name, sum(s) AS total_score, count(*) AS teams FROM wut GROUP BY ALL),
m AS (SELECT window_start, avg(total_score::DOUBLE) AS mean_total FROM ut GROUP BY ALL),
flagged AS (SELECT ut.*, mean_total FROM ut JOIN m USING (window_start)
            WHERE total_score > mean_total * 2.5)
"""

CLEAN_TEAM_TOTALS_SQL = _CLOSED_WINDOW_USER_TEAM + """
SELECT team, window_start, CAST(sum(s) AS BIGINT) AS total_score FROM wut
WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.window_start = wut.window_start
                  AND f.user_name = wut.user_name)
GROUP BY team, window_start
"""

LIVE_OUTLIER_ALERTS_SQL = _CLOSED_WINDOW_USER_TEAM + """
SELECT window_start, user_name, CAST(total_score AS BIGINT) AS total_score, mean_total, teams
FROM flagged
"""

_LIVE_SESSIONS = "WITH " + MESSAGE_EVENTS + """,
c AS (SELECT * FROM events
      WHERE epoch_us(publish_time) < ((ts_ms + 299999) - (((ts_ms + 299999) % 1800000) + 1800000) % 1800000 + 1800000) * 1000),
marked AS (SELECT user_name, ts_ms, msg_id,
                  CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, msg_id) < 300000
                       THEN 0 ELSE 1 END AS starts FROM c),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY ts_ms, msg_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked),
sess AS (SELECT user_name, min(ts_ms) AS s, max(ts_ms) + 300000 AS e FROM numbered GROUP BY user_name, sid),
bw AS (SELECT (e - s) // 60000 AS minutes,
              make_timestamp(((e - 1) - ((((e - 1) % 1800000) + 1800000) % 1800000)) * 1000) AS window_start
       FROM sess)
"""

MEAN_SESSION_LENGTH_SQL = _LIVE_SESSIONS + """
SELECT window_start, count(*) AS sessions, avg(minutes::DOUBLE) AS mean_duration FROM bw GROUP BY window_start
"""

MESSAGE_REJECTS_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT msg_id, publish_time, ts_attr, payload,
       CASE WHEN ts_ms IS NULL THEN 'bad_timestamp_attribute'
            WHEN nf < 4 THEN 'too_few_fields'
            WHEN score IS NULL THEN 'bad_score'
            ELSE 'bad_time' END AS reason
FROM checked
WHERE NOT (nf >= 4 AND score IS NOT NULL AND pay_ms IS NOT NULL AND ts_ms IS NOT NULL)
"""

LATE_MESSAGE_REPLAY_SQL = "WITH " + MESSAGE_EVENTS + """
SELECT team, window_start,
       CAST(coalesce(sum(score) FILTER (WHERE publish_time < window_end + INTERVAL 120 MINUTE), 0) AS BIGINT) AS live_total,
       CAST(coalesce(sum(score) FILTER (WHERE publish_time >= window_end + INTERVAL 120 MINUTE), 0) AS BIGINT) AS late_total,
       CAST(sum(score) AS BIGINT) AS complete_total,
       count(*) FILTER (WHERE publish_time >= window_end + INTERVAL 120 MINUTE) AS late_messages
FROM events GROUP BY team, window_start
"""
