"""DuckDB SQL for the expected streaming results once all input is processed. Tests compare the jobs against these."""

from pricewatch.plans.prices.sql import CLEAN_PRICES_SQL
from pricewatch.plans.rates.sql import VALID_OBSERVATIONS_SQL

LATEST_PRICES_SQL = f"""
SELECT country, city_code, category_code, name, run_date, price, lag(run_date) OVER timeline AS previous_run_date,
    lag(price) OVER timeline AS previous_price, min(run_date) OVER timeline AS first_seen
FROM ({CLEAN_PRICES_SQL})
WINDOW timeline AS (PARTITION BY country, city_code, category_code, name ORDER BY run_date)
QUALIFY lead(run_date) OVER timeline IS NULL
"""

RATE_JUMPS_SQL = f"""
SELECT obs_id, country, unit, reference_currency, source, staged_at, value,
    lag(value) OVER arrival AS previous_value, value / lag(value) OVER arrival AS ratio
FROM ({VALID_OBSERVATIONS_SQL}) WHERE value > 0
WINDOW arrival AS (PARTITION BY country, unit, reference_currency, source ORDER BY staged_at, obs_id)
QUALIFY value > 1.03 * previous_value OR value < 0.97 * previous_value
"""

FETCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, kind, count(*) AS n_fetches,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed, count(*) FILTER (status = 429) AS n_throttled,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM price_pages) GROUP BY ALL
"""
