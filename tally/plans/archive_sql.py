"""DuckDB statements stating what the archive jobs return, used to test them.

Each statement reads the tables as views under their own names.  ``EVENTS``
is the shared parse: split on every comma, trim U+0000 to U+0020 from each
field, require four fields, a decimal 32-bit score and a decimal 64-bit time.
"""

PARSED_LOG_LINES = r"""
parsed AS (
  SELECT log_file, line_no, line, len(parts) AS nf,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM (SELECT *, string_split(line, ',') AS parts FROM score_log)
),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts_ms
  FROM parsed
),
events AS (
  SELECT log_file, line_no, user_name, team, score, ts_ms,
         make_timestamp(ts_ms * 1000) AS ts,
         make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) * 1000) AS window_start
  FROM checked WHERE nf >= 4 AND score IS NOT NULL AND ts_ms IS NOT NULL
)
"""

PARSE_SCORE_LINES_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT log_file, line_no, user_name, team, score, ts_ms, ts FROM events
"""

PARSE_ERRORS_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT log_file, line_no, line,
       CASE WHEN nf < 4 THEN 'too_few_fields' WHEN score IS NULL THEN 'bad_score'
            ELSE 'bad_time' END AS reason
FROM checked WHERE NOT (nf >= 4 AND score IS NOT NULL AND ts_ms IS NOT NULL)
"""

USER_TOTALS_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT user_name, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY user_name
"""

TEAM_TOTALS_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM events GROUP BY team
"""

# Default bounds 1970-01-01-00-00 and 2100-01-01-00-00 in Los Angeles time.
EVENTS_IN_TIME_RANGE_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT log_file, line_no, user_name, team, score, ts_ms FROM events
WHERE ts_ms > 28800000 AND ts_ms < 4102473600000
"""

HOURLY_TEAM_TOTALS_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT window_start, team, CAST(sum(score) AS BIGINT) AS total_score FROM events
WHERE ts_ms > 28800000 AND ts_ms < 4102473600000
GROUP BY window_start, team
"""

HOURLY_USER_TOTALS_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT window_start, user_name, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM events GROUP BY window_start, user_name
"""

_USER_TOTALS_WITH_MEANS = "WITH " + PARSED_LOG_LINES + """,
ut AS (SELECT window_start, user_name, sum(score) AS total_score FROM events
       GROUP BY window_start, user_name),
m AS (SELECT window_start, count(*) AS users, avg(total_score::DOUBLE) AS mean_total
      FROM ut GROUP BY window_start)
"""

HOURLY_MEAN_USER_TOTAL_SQL = _USER_TOTALS_WITH_MEANS + """
SELECT window_start, users, mean_total FROM m
"""

HOURLY_OUTLIERS_SQL = _USER_TOTALS_WITH_MEANS + """
SELECT ut.window_start, user_name, CAST(total_score AS BIGINT) AS total_score, mean_total
FROM ut JOIN m USING (window_start) WHERE total_score > mean_total * 2.5
"""

OUTLIER_COUNTS_SQL = _USER_TOTALS_WITH_MEANS + """
SELECT ut.window_start, any_value(users) AS users,
       count(*) FILTER (WHERE total_score > mean_total * 2.5) AS flagged
FROM ut JOIN m USING (window_start) GROUP BY ut.window_start
"""

CLEAN_HOURLY_TEAM_TOTALS_SQL = _USER_TOTALS_WITH_MEANS + """,
flagged AS (SELECT ut.window_start, user_name FROM ut JOIN m USING (window_start)
            WHERE total_score > mean_total * 2.5)
SELECT window_start, team, CAST(sum(score) AS BIGINT) AS total_score
FROM events e WHERE NOT EXISTS (
  SELECT 1 FROM flagged f WHERE f.window_start = e.window_start AND f.user_name = e.user_name)
GROUP BY window_start, team
"""

_SESSIONS = "WITH " + PARSED_LOG_LINES + """,
marked AS (
  SELECT user_name, ts_ms, score, log_file, line_no,
         CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, log_file, line_no)
                   < 300000
              THEN 0 ELSE 1 END AS starts
  FROM events
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY ts_ms, log_file, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
),
sess AS (
  SELECT user_name, min(ts_ms) AS s, max(ts_ms) + 300000 AS e, count(*) AS events,
         CAST(sum(score) AS BIGINT) AS total_score
  FROM numbered GROUP BY user_name, sid
)
"""

USER_SESSIONS_SQL = _SESSIONS + """
SELECT user_name, make_timestamp(s * 1000) AS session_start, make_timestamp(e * 1000) AS session_end,
       events, CAST((e - s) // 60000 AS INTEGER) AS minutes, total_score
FROM sess
"""

USER_SESSION_SUMMARY_SQL = _SESSIONS + """
SELECT user_name, count(*) AS sessions, CAST(sum((e - s) // 60000) AS BIGINT) AS total_minutes,
       CAST(max((e - s) // 60000) AS INTEGER) AS longest,
       sum((e - s) // 60000) / count(*) AS mean_minutes, CAST(sum(events) AS BIGINT) AS events
FROM sess GROUP BY user_name
"""

TEAM_TOTALS_BY_LOCAL_DAY_SQL = "WITH " + PARSED_LOG_LINES + """
SELECT team, CAST(timezone('America/Los_Angeles', make_timestamptz(ts_ms * 1000)) AS DATE) AS local_date,
       CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM events GROUP BY ALL
"""

SESSION_GAP_SENSITIVITY_SQL = "WITH " + PARSED_LOG_LINES + """,
gaps AS (SELECT CAST(unnest([1, 2, 5, 10, 15, 30]) AS DOUBLE) AS gap_minutes),
marked AS (
  SELECT g.gap_minutes, user_name, ts_ms, log_file, line_no,
         CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY g.gap_minutes, user_name
                                            ORDER BY ts_ms, log_file, line_no)
                   < g.gap_minutes * 60000
              THEN 0 ELSE 1 END AS starts
  FROM events CROSS JOIN gaps g
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY gap_minutes, user_name ORDER BY ts_ms, log_file, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
),
sess AS (
  SELECT gap_minutes, user_name, count(*) AS n,
         (max(ts_ms) + CAST(gap_minutes * 60000 AS BIGINT) - min(ts_ms)) // 60000 AS minutes
  FROM numbered GROUP BY gap_minutes, user_name, sid
)
SELECT gap_minutes, count(DISTINCT user_name) AS users, count(*) AS sessions,
       avg(minutes::DOUBLE) AS mean_minutes, avg(n::DOUBLE) AS mean_events
FROM sess GROUP BY gap_minutes
"""
