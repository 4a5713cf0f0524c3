"""Reference DuckDB queries over the input tables, used by tests to verify the results of the price jobs."""

from pricewatch.plans.rates.sql import OFFICIAL_DOLLAR_VERSIONS_SQL

_ITEM_KEY = "country, city_code, category_code, name"
_ITEM_KEY_NOT_NULL = (
    "city_code IS NOT NULL AND category_code IS NOT NULL AND name IS NOT NULL"
)
_VALID_PRICE = "isfinite(price) AND price > 0"
_EXCEEDS_COLUMN_WIDTH = (
    "strlen(country) > 10 OR strlen(city_code) > 15 OR strlen(category_code) > 15 "
    "OR strlen(city) > 50 OR strlen(category) > 100 OR strlen(name) > 500"
)
_NOW = "TIMESTAMP '2024-04-08'"
_TIMELINE_WINDOW = f"WINDOW timeline AS (PARTITION BY {_ITEM_KEY} ORDER BY run_date)"

CLEAN_PRICES_SQL = f"""
SELECT run_date, {_ITEM_KEY}, price, row_id FROM price_staging WHERE {_VALID_PRICE} AND {_ITEM_KEY_NOT_NULL}
QUALIFY row_id = max(row_id) OVER (PARTITION BY run_date, {_ITEM_KEY})
"""
_CLEAN_CTE = f"clean AS ({CLEAN_PRICES_SQL})"

_CITY_RUNS_CTE = """
city_runs AS (
    SELECT *, row_number() OVER by_run AS run_no, lag(run_date) OVER by_run AS previous_run,
        lead(run_date) OVER by_run AS next_run
    FROM (SELECT DISTINCT country, city_code, run_date FROM clean)
    WINDOW by_run AS (PARTITION BY country, city_code ORDER BY run_date)
)
"""

SNAPSHOT_VOLUMES_SQL = f"""
WITH sizes AS (
    SELECT country, city_code, run_date, count(DISTINCT (category_code, name)) FILTER ({_ITEM_KEY_NOT_NULL}) AS n
    FROM price_staging WHERE city_code IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT country, city_code, run_date
    FROM (SELECT country, city_code, min(run_date) AS first_run FROM sizes GROUP BY ALL)
    JOIN (SELECT DISTINCT run_date FROM price_staging) ON run_date >= first_run
),
volumes AS (
    SELECT country, city_code, run_date, coalesce(n, 0) AS n_items,
        max(coalesce(n, 0)) OVER (
            PARTITION BY country, city_code ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM grid LEFT JOIN sizes USING (country, city_code, run_date)
)
SELECT *, CASE WHEN n_items = 0 THEN 'missing' WHEN 2 * n_items < baseline THEN 'short' ELSE 'ok' END AS verdict
FROM volumes
"""

_SCOPED_SYNC_TEMPLATE = f"""
WITH last_runs AS (
    FROM price_staging WHERE {_ITEM_KEY_NOT_NULL} QUALIFY run_date = max(run_date) OVER (PARTITION BY country, city_code)
),
newest AS (
    SELECT country, city_code, city, category_code, category, name, price
    FROM last_runs QUALIFY row_id = max(row_id) OVER (PARTITION BY {_ITEM_KEY})
),
stale AS (
    SELECT country, city_code, city, category_code, category, name, price
    FROM price_table {{scope}} WHERE deleted_at IS NULL AND country = 'MEX'
    EXCEPT FROM newest
),
doomed AS (
    SELECT price_id, {_NOW} AS stamp FROM price_table SEMI JOIN stale USING ({_ITEM_KEY}) WHERE deleted_at IS NULL
),
pruned AS (
    SELECT * EXCLUDE (price_id, stamp)
        REPLACE (coalesce(stamp, updated_at) AS updated_at, coalesce(stamp, deleted_at) AS deleted_at)
    FROM price_table LEFT JOIN doomed USING (price_id)
)
SELECT * FROM pruned
UNION ALL
SELECT *, {_NOW}, {_NOW}, NULL FROM newest ANTI JOIN (FROM pruned WHERE deleted_at IS NULL) live USING ({_ITEM_KEY})
"""
SYNCED_PRICES_SQL = _SCOPED_SYNC_TEMPLATE.format(scope="")

_PASSING_CITIES = f"""
FROM ({SNAPSHOT_VOLUMES_SQL}) volumes SEMI JOIN last_runs USING (country, city_code, run_date) WHERE verdict = 'ok'
"""
GUARDED_PRICES_SQL = _SCOPED_SYNC_TEMPLATE.format(
    scope=f"SEMI JOIN ({_PASSING_CITIES}) passing USING (country, city_code)"
)

WAREHOUSE_COUNTS_SQL = f"""
WITH checked AS (
    SELECT run_date, country, city_code,
        CASE WHEN {_EXCEEDS_COLUMN_WIDTH} THEN 'wide' WHEN NOT isfinite(price) THEN 'bad' ELSE 'loaded' END AS fate
    FROM price_staging
)
SELECT run_date, country, count(*) FILTER (fate = 'loaded') AS n_loaded,
    count(DISTINCT city_code) FILTER (fate = 'loaded') AS n_cities,
    count(*) FILTER (fate = 'wide') AS n_too_wide, count(*) FILTER (fate = 'bad') AS n_bad_price
FROM checked GROUP BY ALL
"""

DEDUPLICATED_PRICES_SQL = f"""
SELECT run_date, country, city_code, last(city ORDER BY row_id) AS city, category_code,
    last(category ORDER BY row_id) AS category, name, last(price ORDER BY row_id) AS price,
    (row_number() OVER (PARTITION BY run_date, country, city_code, category_code ORDER BY min(row_id)) - 1)::INT
        AS pos,
    count(*) AS n_copies
FROM price_staging GROUP BY run_date, {_ITEM_KEY}
"""

PRICE_VERSIONS_SQL = f"""
WITH {_CLEAN_CTE}, {_CITY_RUNS_CTE},
stretches AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY {_ITEM_KEY}, price ORDER BY run_no) AS stretch
    FROM clean JOIN city_runs USING (country, city_code, run_date)
)
SELECT {_ITEM_KEY}, price, min(run_date) AS created_on, last(next_run ORDER BY run_no) AS deleted_on, count(*) AS n_runs
FROM stretches GROUP BY {_ITEM_KEY}, price, stretch
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH {_CLEAN_CTE}, {_CITY_RUNS_CTE},
placed AS (FROM clean JOIN city_runs USING (country, city_code, run_date)),
later AS (SELECT run_date, {_ITEM_KEY}, previous_run, price AS new_price FROM placed WHERE previous_run IS NOT NULL),
earlier AS (
    SELECT next_run AS run_date, {_ITEM_KEY}, placed.run_date AS previous_run, price AS old_price
    FROM placed WHERE next_run IS NOT NULL
)
SELECT run_date, {_ITEM_KEY}, previous_run,
    CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_price, new_price
FROM later FULL JOIN earlier USING (run_date, {_ITEM_KEY}, previous_run)
WHERE old_price IS DISTINCT FROM new_price
"""

PRICES_AS_OF_SQL = f"""
SELECT as_of, {_ITEM_KEY}, price_id, price, count(*) OVER (PARTITION BY as_of, {_ITEM_KEY}) AS n_live,
    deleted_at IS NULL AS still_live
FROM price_table
JOIN (SELECT unnest(['2023-12-15', '2023-12-25', '2024-01-05'])::TIMESTAMP AS as_of)
    ON created_at <= as_of AND as_of < coalesce(deleted_at, 'infinity')
WHERE {_ITEM_KEY_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY as_of, {_ITEM_KEY} ORDER BY created_at DESC, price_id DESC) = 1
"""

LABEL_VERSIONS_SQL = """
WITH labels AS (
    SELECT 'city' AS kind, country, city_code AS code, run_date, city AS label FROM price_staging
    UNION ALL SELECT 'category', country, category_code, run_date, category FROM price_staging
),
counted AS (SELECT *, count(*) AS n FROM labels WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY ALL),
daily AS (SELECT kind, country, code, run_date, first(label ORDER BY n DESC, label) AS label FROM counted GROUP BY ALL),
opening AS (
    FROM daily QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY kind, country, code ORDER BY run_date)
)
SELECT kind, country, code, run_date AS since,
    lead(run_date) OVER (PARTITION BY kind, country, code ORDER BY run_date) AS until, label
FROM opening
"""

DOLLAR_PRICES_SQL = f"""
WITH {_CLEAN_CTE}, official AS ({OFFICIAL_DOLLAR_VERSIONS_SQL})
SELECT run_date, clean.{_ITEM_KEY}, price, rate, price / rate AS price_usd
FROM clean LEFT JOIN official ON official.country = clean.country AND since <= run_date AND run_date < until
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY since DESC, version_id DESC) = 1
"""

DOLLAR_PRICE_VERSIONS_SQL = f"""
WITH official AS ({OFFICIAL_DOLLAR_VERSIONS_SQL}),
versions AS (
    SELECT price_id, country, price, created_at::DATE AS first_day,
        coalesce(deleted_at::DATE - 1, (SELECT max(since) FROM fx_history)) AS last_day
    FROM price_table WHERE {_VALID_PRICE}
),
days AS (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM versions),
valued AS (
    SELECT price_id, price / rate AS usd
    FROM days JOIN official ON official.country = days.country AND since <= day AND day < until
    QUALIFY row_number() OVER (PARTITION BY price_id, day ORDER BY since DESC, version_id DESC) = 1
)
SELECT price_id, count(usd)::INT AS n_days, avg(usd) AS mean_usd, min(usd) AS min_usd, max(usd) AS max_usd
FROM versions LEFT JOIN valued USING (price_id) GROUP BY price_id
"""

PRICE_ROLLUP_SQL = f"""
WITH {_CLEAN_CTE}
SELECT run_date, country,
    ['city_category', 'city', 'category', 'country'][grouping(city_code, category_code) + 1] AS level,
    city_code, category_code, count(*) AS n_prices, count(DISTINCT (category_code, name)) AS n_products,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM clean GROUP BY run_date, country, CUBE (city_code, category_code)
"""

PRICE_DISPERSION_SQL = f"""
WITH {_CLEAN_CTE}
SELECT run_date, country, category_code, name, count(*) AS n_cities, min(price) AS min_price,
    quantile_cont(price, 0.25) AS p25, median(price) AS median_price, quantile_cont(price, 0.75) AS p75,
    max(price) AS max_price, max(price) / min(price) AS max_to_min
FROM clean GROUP BY ALL HAVING count(*) > 1
"""

CHEAPEST_CITIES_SQL = f"""
WITH offers AS (
    FROM price_table WHERE deleted_at IS NULL AND {_VALID_PRICE} AND {_ITEM_KEY_NOT_NULL}
    QUALIFY price_id = max(price_id) OVER (PARTITION BY {_ITEM_KEY})
)
SELECT country, category_code, name, (row_number() OVER (product ORDER BY price, city_code))::INT AS place,
    city_code, price, count(*) OVER product AS n_cities, avg(price) OVER product AS mean_price
FROM offers
WINDOW product AS (PARTITION BY country, category_code, name)
QUALIFY place <= 3
"""

BASKET_COSTS_SQL = f"""
WITH {_CLEAN_CTE},
basket AS (
    SELECT country, category_code, name FROM clean GROUP BY country, category_code, name
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category_code, name) <= 20
),
medians AS (SELECT run_date, country, category_code, name, median(price) AS usual FROM clean GROUP BY ALL)
SELECT run_date, country, city_code, count(price)::INT AS n_local, (count(usual) - count(price))::INT AS n_filled,
    sum(coalesce(price, usual)) AS basket_cost
FROM (SELECT DISTINCT run_date, country, city_code FROM clean)
JOIN basket USING (country)
LEFT JOIN clean USING (run_date, {_ITEM_KEY})
LEFT JOIN medians USING (run_date, country, category_code, name)
GROUP BY ALL
"""

CHAINED_INDEX_SQL = f"""
WITH {_CLEAN_CTE},
runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY country, category_code ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT country, category_code, run_date FROM clean)
),
links AS (
    SELECT country, category_code, run_date, count(old_price) AS n_matched,
        coalesce(exp(avg(ln(price / old_price))), 1) AS link
    FROM runs JOIN clean USING (country, category_code, run_date)
    LEFT JOIN (SELECT {_ITEM_KEY}, run_date AS previous_run, price AS old_price FROM clean) USING ({_ITEM_KEY}, previous_run)
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY country, category_code ORDER BY run_date) AS price_index FROM links
"""

CHANGE_FREQUENCY_SQL = f"""
WITH {_CLEAN_CTE}
SELECT country, category_code, count(DISTINCT (city_code, name)) AS n_items, count(*) AS n_steps,
    count(*) FILTER (price > old_price) AS n_rises, count(*) FILTER (price < old_price) AS n_cuts,
    avg((price <> old_price)::INT) AS change_share,
    median(price / old_price) FILTER (price > old_price) AS median_rise,
    median(price / old_price) FILTER (price < old_price) AS median_cut
FROM clean JOIN (SELECT {_ITEM_KEY}, run_date + 1 AS run_date, price AS old_price FROM clean) USING ({_ITEM_KEY}, run_date)
GROUP BY ALL
"""

TEMPORARY_OFFERS_SQL = f"""
WITH {_CLEAN_CTE},
spells AS (FROM clean {_TIMELINE_WINDOW} QUALIFY price IS DISTINCT FROM lag(price) OVER timeline)
SELECT {_ITEM_KEY}, run_date AS started_on, lead(run_date) OVER timeline AS ended_on,
    lag(price) OVER timeline AS regular_price, price AS offer_price
FROM spells {_TIMELINE_WINDOW}
QUALIFY regular_price > price AND regular_price = lead(price) OVER timeline AND ended_on - run_date <= 14
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_CLEAN_CTE}, items AS (SELECT {_ITEM_KEY}, median(price) AS usual_price, count(*) AS n_prices FROM clean GROUP BY ALL)
SELECT row_id, price, usual_price, n_prices, if(price > usual_price, 'high', 'low') AS direction
FROM clean JOIN items USING ({_ITEM_KEY})
WHERE n_prices >= 5 AND (price > 4 * usual_price OR price < usual_price / 4)
"""

DAILY_PANEL_SQL = f"""
WITH {_CLEAN_CTE}, carried AS (SELECT *, unnest([0, 1, 2, 3]) AS age_days FROM clean)
SELECT {_ITEM_KEY}, run_date + age_days AS day, price, age_days
FROM carried
WHERE run_date + age_days <= (SELECT max(run_date) FROM price_staging)
QUALIFY age_days = min(age_days) OVER (PARTITION BY {_ITEM_KEY}, run_date + age_days)
"""

UNIT_PRICES_SQL = rf"""
WITH sizes AS (
    SELECT price_id, price,
        regexp_extract(lower(name), ' (?:(\d+) x )?(\d+(?:\.\d+)?) ?(g|kg|ml|l|pzas)$', ['n', 'amount', 'unit']) AS size
    FROM price_table WHERE deleted_at IS NULL AND {_VALID_PRICE}
),
measured AS (
    SELECT *, nullif(coalesce(try_cast(size.n AS DOUBLE), 1) * try_cast(size.amount AS DOUBLE), 0)
        / if(size.unit IN ('g', 'ml'), 1000, 1) AS quantity
    FROM sizes
)
SELECT price_id,
    CASE WHEN quantity IS NULL THEN NULL WHEN size.unit LIKE '%g' THEN 'kg' WHEN size.unit LIKE '%l' THEN 'l'
        ELSE 'piece' END AS base_unit,
    quantity, price / quantity AS unit_price
FROM measured
"""

NAME_VARIANTS_SQL = r"""
WITH names AS (
    SELECT category_code, name, count(*) AS n_rows,
        trim(regexp_replace(lower(strip_accents(name)), '[\s\pZ\x0b\x85]+', ' ', 'g')) AS folded
    FROM price_staging WHERE category_code IS NOT NULL AND name IS NOT NULL GROUP BY category_code, name
)
SELECT *, count(*) OVER variants AS n_variants, first(name) OVER (variants ORDER BY n_rows DESC, name) AS preferred_name
FROM names
WINDOW variants AS (PARTITION BY category_code, folded)
"""

PRICE_POINTS_SQL = """
SELECT country, price, count(*) AS n_estimate, (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS n_total
FROM price_staging WHERE isfinite(price) GROUP BY country, price
QUALIFY 200 * n_estimate >= n_total
"""

SIMILAR_ASSORTMENTS_SQL = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY country, city_code) AS size
    FROM (SELECT DISTINCT {_ITEM_KEY} FROM price_table WHERE deleted_at IS NULL AND {_ITEM_KEY_NOT_NULL})
    QUALIFY size >= 10
)
SELECT country, a.city_code AS city_a, b.city_code AS city_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed a JOIN listed b USING (country, category_code, name)
WHERE a.city_code < b.city_code
GROUP BY country, a.city_code, b.city_code, a.size, b.size
HAVING similarity >= 0.5
"""

PRICE_PROBLEMS_SQL = f"""
WITH live AS (FROM price_table WHERE deleted_at IS NULL)
SELECT price_id, 'incomplete' AS problem FROM live WHERE NOT ({_ITEM_KEY_NOT_NULL})
UNION ALL SELECT price_id, 'bad_price' FROM live WHERE ({_VALID_PRICE}) IS NOT true
UNION ALL SELECT price_id, 'too_wide' FROM live WHERE {_EXCEEDS_COLUMN_WIDTH}
UNION ALL SELECT price_id, 'superseded' FROM live WHERE {_ITEM_KEY_NOT_NULL}
    QUALIFY price_id < max(price_id) OVER (PARTITION BY {_ITEM_KEY})
"""

SYNC_PREVIEW_SQL = f"""
SELECT country, city_code,
    count(*) FILTER (created_at <> {_NOW}) AS n_live,
    count(*) FILTER (deleted_at = {_NOW}) AS n_deleted,
    count(*) FILTER (created_at = {_NOW}) AS n_inserted
FROM ({SYNCED_PRICES_SQL}) WHERE coalesce(deleted_at, {_NOW}) = {_NOW} GROUP BY ALL
"""

PARITIES_SQL = f"""
WITH national AS (
    SELECT run_date, country, category_code, name, median(price) AS price, max(rate) AS rate
    FROM ({DOLLAR_PRICES_SQL}) GROUP BY ALL
)
SELECT run_date, own.country, count(*) AS n_products, geomean(own.price / home.price) AS parity,
    max(own.rate / home.rate) AS market_rate, parity / market_rate AS price_level
FROM national own JOIN national home USING (run_date, category_code, name)
WHERE own.country != 'MEX' AND home.country = 'MEX'
GROUP BY run_date, own.country
"""
