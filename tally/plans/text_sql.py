"""DuckDB statements stating what the text jobs return, used to test them.
A word is a maximal run of Unicode letters."""

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines)
GROUP BY word
"""

FILTERED_WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines)
WHERE regexp_full_match(word, 'Flourish|stomach')
GROUP BY word
"""

MATCH_COUNTS_SQL = r"""
SELECT count(*) FILTER (WHERE regexp_full_match(word, 'Flourish|stomach')) AS matched,
       count(*) FILTER (WHERE NOT regexp_full_match(word, 'Flourish|stomach')) AS unmatched
FROM (SELECT DISTINCT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines)
"""

LINE_WORDS_SQL = r"""
SELECT doc_name, line_no, CAST(unnest(generate_series(1, len(w))) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT doc_name, line_no, regexp_extract_all(line, '\p{L}+') AS w FROM corpus_lines)
"""

LINE_STATS_SQL = r"""
WITH l AS (
  SELECT length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS n,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AS blank
  FROM corpus_lines
)
SELECT count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
       CAST(sum(n) AS BIGINT) AS total_length, CAST(min(n) AS BIGINT) AS min_length,
       CAST(max(n) AS BIGINT) AS max_length, sum(n) / count(*) AS mean_length
FROM l
"""

WORD_COUNTS_PER_DOC_SQL = r"""
SELECT doc_name, word, count(*) AS count
FROM (SELECT doc_name, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines)
GROUP BY doc_name, word
"""

DISTINCT_LINE_COUNTS_SQL = """
SELECT line, count(*) AS count, count(DISTINCT doc_name) AS files FROM corpus_lines GROUP BY line
"""

TOP_WORDS_SQL = r"""
WITH c AS (SELECT word, count(*) AS approx_count
           FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines)
           GROUP BY word),
r AS (SELECT CAST(row_number() OVER (ORDER BY approx_count DESC, word ASC) AS INTEGER) AS rank,
             word, approx_count FROM c)
SELECT * FROM r WHERE rank <= 100
"""

_TOPIC_WINDOW_COUNTS = r"""
m AS (SELECT DISTINCT msg_id, timezone('UTC', publish_time) AS publish_time, data FROM text_messages),
w AS (SELECT make_timestamp((e - (((e % 300000000) + 300000000) % 300000000))) AS window_start,
             unnest(regexp_extract_all(data, '\p{L}+')) AS word
      FROM (SELECT epoch_us(publish_time) AS e, data FROM m)),
c AS (SELECT window_start, word, count(*) AS count FROM w GROUP BY window_start, word)
"""

TOPIC_WINDOW_WORD_COUNTS_SQL = "WITH " + _TOPIC_WINDOW_COUNTS + """
SELECT window_start, word, count FROM c
"""

TOPIC_TOP_WORDS_SQL = "WITH " + _TOPIC_WINDOW_COUNTS + """,
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
             ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""
