"""Reference DuckDB SQL queries over the input tables, used by tests to verify the transfer jobs."""

_NOW = "TIMESTAMP '2024-04-08'"
_AUDIT_TIMESTAMPS = (
    f"{_NOW} AS created_at, {_NOW} AS updated_at, NULL::TIMESTAMP AS deleted_at"
)

_STALE_ROW_CTES = """
in_scope AS (SELECT * FROM transfer_table WHERE deleted_at IS NULL AND country = 'MEX'),
contents AS (
    SELECT transfer_id, "no", country,
        [coalesce(text, '') FOR text IN
            [transfer_from_code, transfer_to_code, shortcut_dimension, status, shipping_advice]] AS texts,
        [coalesce(day, DATE '2000-01-01') FOR day IN [receipt_date, shipment_date]] AS days,
        completely_received IS NOT false AS received
    FROM (FROM in_scope UNION ALL BY NAME FROM transfer_staging)
),
stale AS (
    SELECT transfer_id, "no"
    FROM (FROM contents WHERE transfer_id IS NOT NULL) stored
    ANTI JOIN (FROM contents WHERE transfer_id IS NULL) staged USING ("no", country, texts, days, received)
)
"""

SYNCED_TRANSFERS_SQL = f"""
WITH {_STALE_ROW_CTES},
doomed AS (SELECT transfer_id, {_NOW} AS stamp FROM in_scope SEMI JOIN stale USING ("no")),
pruned AS (
    SELECT * EXCLUDE (transfer_id, stamp)
        REPLACE (coalesce(stamp, updated_at) AS updated_at, coalesce(stamp, deleted_at) AS deleted_at)
    FROM transfer_table LEFT JOIN doomed USING (transfer_id)
)
SELECT * FROM pruned
UNION ALL
SELECT *, {_AUDIT_TIMESTAMPS}
FROM transfer_staging ANTI JOIN (FROM pruned WHERE deleted_at IS NULL) live USING ("no", country, shipment_date)
"""

STALE_TRANSFERS_SQL = f"""
WITH {_STALE_ROW_CTES}
SELECT transfer_id, "no",
    CASE
        WHEN "no" IS NULL THEN 'no_key'
        WHEN NOT EXISTS (FROM transfer_staging s WHERE s."no" = t."no" AND s.country = t.country) THEN 'missing'
        WHEN transfer_id IN (SELECT transfer_id FROM stale) THEN 'changed'
        ELSE 'same_order'
    END AS reason
FROM in_scope t
WHERE "no" IS NULL OR "no" IN (SELECT "no" FROM stale)
"""

NEW_TRANSFERS_SQL = f"""
SELECT *, {_AUDIT_TIMESTAMPS}
FROM transfer_staging
ANTI JOIN (FROM transfer_table WHERE deleted_at IS NULL) live USING ("no", country, shipment_date)
"""

DUPLICATE_TRANSFERS_SQL = """
SELECT transfer_id, "no", country, min(transfer_id) OVER copies AS original_id, count(*) OVER copies AS n_copies
FROM transfer_table WHERE deleted_at IS NULL
WINDOW copies AS (
    PARTITION BY "no", country, shipment_date, receipt_date, completely_received,
        transfer_from_code, transfer_to_code, shortcut_dimension, status, shipping_advice
)
QUALIFY transfer_id > original_id
"""
