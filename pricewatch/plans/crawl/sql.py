"""DuckDB reference queries for the crawl jobs that need no parsing. Tests compare job output against these."""

_PAGE_KEY = "kind, city_code, category_code"

RETRY_QUEUE_SQL = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, {_PAGE_KEY} ORDER BY fetched_at DESC, payload_id DESC) AS age
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM price_pages)
)
SELECT run_id, {_PAGE_KEY}, first(url ORDER BY age) AS url, first(status ORDER BY age) AS last_status,
    max(fetched_at) AS last_fetched_at, count(*) AS n_attempts,
    coalesce(min(age) FILTER (status = 200) - 1, count(*)) AS failures_in_a_row
FROM attempts
GROUP BY run_id, {_PAGE_KEY}
HAVING failures_in_a_row > 0
"""

PAGE_CHANGES_SQL = f"""
WITH kept AS (
    SELECT * FROM price_pages
    WHERE kind IN ('tree', 'prices') AND status = 200 AND body IS NOT NULL AND city_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, {_PAGE_KEY} ORDER BY fetched_at DESC, payload_id DESC) = 1
),
compared AS (
    SELECT run_id, {_PAGE_KEY}, lag(run_id) OVER by_run AS previous_run_id,
        CASE body = lag(body) OVER by_run WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'new' END AS change
    FROM kept
    WINDOW by_run AS (PARTITION BY {_PAGE_KEY} ORDER BY run_id)
)
SELECT *, max(run_id) FILTER (change <> 'same') OVER (PARTITION BY {_PAGE_KEY} ORDER BY run_id) AS same_since
FROM compared
"""
