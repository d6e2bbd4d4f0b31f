"""DuckDB statements stating what the record-topic jobs return, used to test
them.  Values that are not valid UTF-8 are rejected with ``try(decode(...))``."""

RECORDS_READ_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS reads FROM kafka_records GROUP BY ALL)
SELECT topic, "partition", CAST(sum(reads) AS BIGINT) AS records, count(*) AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       CAST(sum(reads) AS BIGINT) - count(*) AS reread
FROM o GROUP BY topic, "partition"
"""

_SCORE_RECORD_EVENTS = r"""
r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kafka_records WHERE topic = 'score-events'),
d AS (SELECT "partition", "offset", try(decode(value)) AS line,
             try(decode(list_filter(headers, lambda h: h.key = 'timestamp_ms')[1].value)) AS hdr
      FROM r),
parsed AS (
  SELECT "partition", "offset", hdr, len(parts) AS nf,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM (SELECT *, string_split(line, ',') AS parts FROM d WHERE line IS NOT NULL)
),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS pay_ms,
         CASE WHEN regexp_full_match(hdr, '[+-]?[0-9]+') THEN TRY_CAST(hdr AS BIGINT) END AS hdr_ms
  FROM parsed
),
events AS (
  SELECT "partition", "offset", user_name, team, score, coalesce(hdr_ms, pay_ms) AS ts_ms,
         make_timestamp(coalesce(hdr_ms, pay_ms) * 1000) AS ts
  FROM checked WHERE nf >= 4 AND score IS NOT NULL AND pay_ms IS NOT NULL
)
"""

SCORE_RECORD_EVENTS_SQL = "WITH " + _SCORE_RECORD_EVENTS + """
SELECT "partition", "offset", user_name, team, score, ts FROM events
"""

SCORE_RECORD_HOURLY_TEAM_TOTALS_SQL = "WITH " + _SCORE_RECORD_EVENTS + """
SELECT make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) * 1000) AS window_start,
       team, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM events GROUP BY ALL
"""

_STATUS_CHANGES = """
r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kafka_records
      WHERE topic = 'player-status' AND key IS NOT NULL),
t AS (SELECT decode(key) AS player, value, try(decode(value)) AS txt,
             timezone('UTC', "timestamp") AS record_time, "partition", "offset" FROM r),
c AS (SELECT *,
        CASE WHEN value IS NULL THEN 'delete'
             WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                  AND json_type(txt, '$.status') = 'VARCHAR'
                  AND (json_type(txt, '$.at') = 'BIGINT'
                       OR (json_type(txt, '$.at') = 'UBIGINT'
                           AND TRY_CAST(json_extract_string(txt, '$.at') AS BIGINT) IS NOT NULL))
             THEN 'set' ELSE 'skip' END AS kind
      FROM t)
"""

PLAYER_STATUS_LATEST_SQL = "WITH " + _STATUS_CHANGES + """,
l AS (SELECT player, arg_max(struct_pack(kind := kind, txt := txt, record_time := record_time),
                            struct_pack(a := record_time, b := "partition", c := "offset")) AS l
      FROM c WHERE kind <> 'skip' GROUP BY player)
SELECT player, json_extract_string(l.txt, '$.status') AS status,
       make_timestamp(CAST(json_extract_string(l.txt, '$.at') AS BIGINT) * 1000) AS status_at,
       l.record_time AS updated_at
FROM l WHERE l.kind = 'set'
"""

PLAYER_STATUS_DURATIONS_SQL = "WITH " + _STATUS_CHANGES + """,
s AS (SELECT player, json_extract_string(txt, '$.status') AS status, record_time,
             lead(record_time) OVER (PARTITION BY player ORDER BY record_time, "partition", "offset") AS nxt
      FROM c WHERE kind = 'set')
SELECT player, status, count(*) AS spells,
       CAST(sum((epoch_us(nxt) - epoch_us(record_time)) // 1000) AS BIGINT) AS total_ms
FROM s WHERE nxt IS NOT NULL GROUP BY player, status
"""

SCORE_RECORD_REJECTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kafka_records
           WHERE topic = 'score-events'),
d AS (SELECT topic, "partition", "offset", value, try(decode(value)) AS line FROM r),
p AS (SELECT *, string_split(line, ',') AS parts FROM d),
c AS (SELECT topic, "partition", "offset", value, line, len(parts) AS nf,
             regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
             regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
      FROM p),
k AS (SELECT *,
             CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
             CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS pay_ms
      FROM c)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN line IS NULL THEN 'invalid_utf8'
            WHEN nf < 4 THEN 'too_few_fields'
            WHEN score IS NULL THEN 'bad_score'
            ELSE 'bad_time' END AS reason
FROM k
WHERE value IS NULL OR line IS NULL OR nf < 4 OR score IS NULL OR pay_ms IS NULL
"""
