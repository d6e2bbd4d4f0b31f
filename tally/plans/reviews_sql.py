"""DuckDB statements stating what the review jobs return, used to test them."""

from tally.plans.archive_sql import PARSED_LOG_LINES

LATEST_VERDICTS_SQL = """
SELECT user_name, arg_max({"v": verdict}, (reviewed_at, review_id)).v AS verdict,
       timezone('UTC', max(reviewed_at)) AS reviewed_at,
       arg_max(review_id, (reviewed_at, review_id)) AS review_id,
       count(DISTINCT review_id) AS reviews
FROM account_reviews GROUP BY user_name
"""

UNREVIEWED_OUTLIERS_SQL = "WITH " + PARSED_LOG_LINES + """,
ut AS (SELECT window_start, user_name, sum(score) AS total_score FROM events GROUP BY ALL),
m AS (SELECT window_start, avg(total_score::DOUBLE) AS mean_total FROM ut GROUP BY ALL),
f AS (SELECT ut.* FROM ut JOIN m USING (window_start) WHERE total_score > mean_total * 2.5),
v AS (SELECT user_name, arg_max({"v": verdict}, (reviewed_at, review_id)).v AS verdict
      FROM account_reviews GROUP BY user_name)
SELECT user_name, count(*) AS flagged_windows, min(window_start) AS first_flagged,
       CAST(max(total_score) AS BIGINT) AS max_total
FROM f WHERE user_name NOT IN (SELECT user_name FROM v WHERE verdict IS NOT NULL)
GROUP BY user_name
"""
