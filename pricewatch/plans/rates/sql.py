"""Reference DuckDB SQL queries over the input tables, used by tests to verify the exchange rate jobs."""

_PAIR_KEY = "country, unit, reference_currency"
_SERIES_KEY = f"{_PAIR_KEY}, source"
_SERIES_KEY_NOT_NULL = "country IS NOT NULL AND unit IS NOT NULL AND reference_currency IS NOT NULL AND source IS NOT NULL"
_ORDER_BY_LATEST_ARRIVAL = "ORDER BY staged_at DESC, obs_id DESC"

VALID_OBSERVATIONS_SQL = f"""
SELECT DISTINCT * FROM fx_observations WHERE isfinite(value) AND source_date IS NOT NULL AND {_SERIES_KEY_NOT_NULL}
"""

_CLEAN_QUOTES = f"""
SELECT {_SERIES_KEY}, source_date, value FROM ({VALID_OBSERVATIONS_SQL}) WHERE value > 0
QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, source_date {_ORDER_BY_LATEST_ARRIVAL}) = 1
"""

_MERGE_INPUT_CTES = f"""
batch AS (
    SELECT * FROM fx_observations WHERE source_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY} {_ORDER_BY_LATEST_ARRIVAL}) = 1
),
in_force AS (SELECT * FROM fx_history WHERE until IS NULL AND deleted_at IS NULL),
changes AS (SELECT DISTINCT b.* FROM batch b JOIN in_force c USING ({_SERIES_KEY}) WHERE b.value <> c.value),
closing AS (
    SELECT version_id, min(source_date) AS new_until, count(*) AS n_changes,
        bool_or(changes.source = in_force.source) AS own_change
    FROM in_force JOIN changes USING ({_PAIR_KEY})
    WHERE in_force.source <> 'in-house'
    GROUP BY version_id
)
"""

_DAILY_RATE_CTES = f"""
usable AS (
    SELECT * FROM fx_history
    WHERE deleted_at IS NULL AND isfinite(value) AND value > 0 AND since IS NOT NULL AND {_SERIES_KEY_NOT_NULL}
),
calendar AS (SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS day FROM usable),
rates AS (
    SELECT {_SERIES_KEY}, day, value FROM usable JOIN calendar ON since <= day AND day < coalesce(until, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, day ORDER BY since DESC, version_id DESC) = 1
)
"""

OFFICIAL_DOLLAR_VERSIONS_SQL = """
SELECT version_id, country, unit, value AS rate, since, coalesce(until, 'infinity') AS until
FROM fx_history
WHERE source = 'official' AND reference_currency = 'USD' AND deleted_at IS NULL AND isfinite(value) AND value > 0
"""

STAGED_RATES_SQL = """
SELECT DISTINCT obs_id, source_date, value, unit, reference_currency, source, country
FROM fx_observations
WHERE strlen(country) <= 5 AND coalesce(strlen(unit), 0) <= 5 AND coalesce(strlen(reference_currency), 0) <= 5
QUALIFY run_date = max(run_date) OVER (PARTITION BY country)
"""

MERGED_HISTORY_SQL = f"""
WITH {_MERGE_INPUT_CTES}
SELECT value, unit, reference_currency, country, since, coalesce(new_until, until) AS until, source,
    if(new_until IS NULL, updated_at, TIMESTAMP '2024-04-08') AS updated_at, deleted_at
FROM fx_history LEFT JOIN closing USING (version_id)
UNION ALL
SELECT value, unit, reference_currency, country, source_date, NULL, source, NULL, NULL
FROM batch ANTI JOIN (SELECT * FROM in_force ANTI JOIN closing USING (version_id)) kept USING ({_SERIES_KEY})
"""

MERGE_PREVIEW_SQL = f"""
WITH {_MERGE_INPUT_CTES}
SELECT obs_id, {_SERIES_KEY}, b.value, first(c.value ORDER BY version_id DESC) AS old_value,
    count(version_id) AS n_current,
    CASE WHEN count(version_id) = 0 THEN 'new' WHEN bool_or(b.value <> c.value) THEN 'changed' ELSE 'unchanged' END
        AS verdict
FROM batch b LEFT JOIN in_force c USING ({_SERIES_KEY})
GROUP BY obs_id, {_SERIES_KEY}, b.value
"""

VERSIONS_TO_CLOSE_SQL = f"""
WITH {_MERGE_INPUT_CTES}
SELECT closing.*, obs_id IS NOT NULL AS reopens
FROM closing JOIN in_force USING (version_id) LEFT JOIN batch USING ({_SERIES_KEY})
"""

CURRENT_RATES_SQL = f"""
SELECT {_SERIES_KEY}, version_id, value, since, count(*) OVER (PARTITION BY {_SERIES_KEY}) AS n_current,
    coalesce(source = 'in-house', true) AS protected
FROM fx_history
WHERE until IS NULL AND deleted_at IS NULL
QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY since DESC NULLS LAST, version_id DESC) = 1
"""

BACKFILLED_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY staged_at, obs_id) AS opens
    FROM ({VALID_OBSERVATIONS_SQL})
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY {_SERIES_KEY} ORDER BY staged_at, obs_id))::INT AS version_no
    FROM marked
),
versions AS (
    SELECT {_SERIES_KEY}, version_no, min(value) AS value, min(source_date) FILTER (opens) AS since,
        count(*) AS n_observations
    FROM numbered GROUP BY ALL
)
SELECT {_SERIES_KEY}, version_no, value, since,
    lead(since) OVER (PARTITION BY {_SERIES_KEY} ORDER BY version_no) AS until, n_observations
FROM versions
"""

RESTATED_HISTORY_SQL = f"""
WITH corrected AS (
    SELECT * FROM ({VALID_OBSERVATIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, source_date {_ORDER_BY_LATEST_ARRIVAL}) = 1
),
opening AS (
    SELECT * FROM corrected
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY source_date)
)
SELECT {_SERIES_KEY}, source_date AS since,
    lead(source_date) OVER (PARTITION BY {_SERIES_KEY} ORDER BY source_date) AS until, value
FROM opening
"""

LATE_OBSERVATIONS_SQL = f"""
WITH seen AS (
    SELECT obs_id, source_date, value <> lag(value) OVER arrival AS changes_value,
        max(source_date) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM ({VALID_OBSERVATIONS_SQL})
    WINDOW arrival AS (PARTITION BY {_SERIES_KEY} ORDER BY staged_at, obs_id)
)
SELECT obs_id, if(source_date < newest_before, 'late', 'correction') AS kind, source_date, newest_before,
    (newest_before - source_date)::INT AS days_behind, changes_value
FROM seen
WHERE source_date < newest_before OR (source_date = newest_before AND changes_value)
"""

HISTORY_PROBLEMS_SQL = f"""
WITH live AS (
    SELECT *, value IS NOT NULL AND since IS NOT NULL AND {_SERIES_KEY_NOT_NULL} AS is_whole
    FROM fx_history WHERE deleted_at IS NULL
),
sound AS (
    SELECT *, lead(version_id) OVER by_start IS NULL AS is_last,
        max(coalesce(until, 'infinity')) OVER (by_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached,
        count(*) FILTER (until IS NULL) OVER (PARTITION BY {_SERIES_KEY}) AS n_open
    FROM live WHERE is_whole AND (until IS NULL OR until > since)
    WINDOW by_start AS (PARTITION BY {_SERIES_KEY} ORDER BY since, version_id)
)
SELECT version_id, 'incomplete' AS problem FROM live WHERE NOT is_whole
UNION ALL SELECT version_id, 'inverted' FROM live WHERE is_whole AND until < since
UNION ALL SELECT version_id, 'empty' FROM live WHERE is_whole AND until = since
UNION ALL SELECT version_id, 'overlap' FROM sound WHERE since < reached
UNION ALL SELECT version_id, 'gap' FROM sound WHERE since > reached
UNION ALL SELECT version_id, 'many_current' FROM sound WHERE until IS NULL AND n_open > 1
UNION ALL SELECT version_id, 'no_current' FROM sound WHERE is_last AND n_open = 0
"""

COMPACTED_HISTORY_SQL = f"""
WITH usable AS (
    SELECT {_SERIES_KEY}, value, version_id, since, coalesce(until, 'infinity') AS ends
    FROM fx_history WHERE deleted_at IS NULL AND isfinite(value) AND {_SERIES_KEY_NOT_NULL} AND ends > since
),
marked AS (
    SELECT *, since > max(ends) OVER (
        PARTITION BY {_SERIES_KEY}, value ORDER BY since, version_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM usable
),
islands AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY {_SERIES_KEY}, value ORDER BY since, version_id) AS island
    FROM marked
)
SELECT {_SERIES_KEY}, value, min(since) AS since, nullif(max(ends), 'infinity') AS until, count(*) AS n_versions
FROM islands GROUP BY {_SERIES_KEY}, value, island
"""

RATE_CALENDAR_SQL = f"""
WITH {_DAILY_RATE_CTES},
first_days AS (SELECT {_SERIES_KEY}, min(day) AS first_day FROM rates GROUP BY ALL),
grid AS (SELECT {_SERIES_KEY}, day FROM first_days JOIN calendar ON day >= first_day)
SELECT grid.*, value, (grid.day - rates.day)::INT AS days_carried FROM grid ASOF JOIN rates USING ({_SERIES_KEY}, day)
"""

MONTHLY_RATES_SQL = f"""
WITH {_DAILY_RATE_CTES}
SELECT {_SERIES_KEY}, date_trunc('month', day)::DATE AS month, count(*)::INT AS n_days, avg(value) AS mean_rate,
    arg_min(value, day) AS open_rate, arg_max(value, day) AS close_rate,
    min(value) AS low_rate, max(value) AS high_rate
FROM rates GROUP BY ALL
"""

CROSS_RATES_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS day FROM fx_history
),
rates AS (
    SELECT day, unit, rate FROM ({OFFICIAL_DOLLAR_VERSIONS_SQL}) JOIN calendar ON since <= day AND day < until
    QUALIFY row_number() OVER (PARTITION BY unit, day ORDER BY since DESC, version_id DESC) = 1
)
SELECT day, quoted.unit, home.unit AS home_unit, quoted.rate / home.rate AS rate
FROM rates quoted JOIN rates home USING (day)
WHERE home.unit IN ('COP', 'BRL', 'PEN', 'MXN') AND quoted.unit <> home.unit
"""

SOURCE_CONSENSUS_SQL = f"""
SELECT {_PAIR_KEY}, source_date, count(*) AS n_sources, consensus, min(value) AS low, max(value) AS high,
    count(*) FILTER (value > 1.05 * consensus OR value < 0.95 * consensus) AS n_far,
    max(value) FILTER (source = 'official') AS official
FROM (SELECT *, median(value) OVER (PARTITION BY {_PAIR_KEY}, source_date) AS consensus FROM ({_CLEAN_QUOTES}))
GROUP BY {_PAIR_KEY}, source_date, consensus
"""

ROLLING_VOLATILITY_SQL = f"""
WITH returned AS (
    SELECT *, ln(value / lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY source_date)) AS log_return
    FROM ({_CLEAN_QUOTES})
)
SELECT *, if(count(log_return) OVER recent = 20, sqrt(avg(log_return * log_return) OVER recent), NULL) AS volatility
FROM returned
WINDOW recent AS (PARTITION BY {_SERIES_KEY} ORDER BY source_date ROWS 19 PRECEDING)
"""

REPAIRED_HISTORY_SQL = f"""
WITH opening AS (
    FROM ({RATE_CALENDAR_SQL}) QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY day)
)
SELECT {_SERIES_KEY}, day AS since, lead(day) OVER (PARTITION BY {_SERIES_KEY} ORDER BY day) AS until, value FROM opening
"""

SUSPECT_QUOTES_SQL = f"""
WITH suspects AS (
    SELECT *, quantile_disc(value, 0.5) OVER around AS usual_value
    FROM ({_CLEAN_QUOTES})
    WINDOW around AS (PARTITION BY {_SERIES_KEY} ORDER BY source_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER around > 2 AND value / usual_value NOT BETWEEN 0.8 AND 1.25
),
attempts AS (
    SELECT *, unnest(['inverted', 'hundredfold', 'hundredth']) AS tried,
        unnest([1 / value, value / 100, value * 100]) AS fixed
    FROM suspects
)
SELECT * EXCLUDE (tried, fixed), if(fixed / usual_value BETWEEN 0.8 AND 1.25, tried, 'unexplained') AS slip,
    if(slip = 'unexplained', NULL, fixed) AS repaired_value
FROM attempts
QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, source_date ORDER BY abs(ln(fixed / usual_value)), tried) = 1
"""

_NORMALIZED_SERIES_KEY = rf"[lower(regexp_replace(key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) FOR key IN [{_SERIES_KEY}]]"
REPAIRED_KEYS_SQL = f"""
WITH configured AS (
    SELECT {_NORMALIZED_SERIES_KEY} AS folded, list(DISTINCT [{_SERIES_KEY}]) AS candidates FROM fx_feeds GROUP BY folded
),
judged AS (
    SELECT *,
        CASE WHEN NOT ({_SERIES_KEY_NOT_NULL}) THEN 'incomplete' WHEN list_contains(candidates, [{_SERIES_KEY}]) THEN 'exact'
            WHEN len(candidates) = 1 THEN 'repaired' WHEN len(candidates) > 1 THEN 'ambiguous' ELSE 'unknown'
        END AS state,
        if(state = 'repaired', candidates[1], [{_SERIES_KEY}]) AS series
    FROM (SELECT DISTINCT *, {_NORMALIZED_SERIES_KEY} AS folded FROM fx_observations) LEFT JOIN configured USING (folded)
)
SELECT obs_id, run_date, staged_at, source_date, value, series[2] AS unit, series[3] AS reference_currency,
    series[4] AS source, series[1] AS country, state
FROM judged
"""
