"""Compare each batch job that can be expressed in SQL with its reference query."""

import pytest

from pricewatch.cli import find_jobs
from pricewatch.operators.sequences import ROWS_PER_SLICE_SETTING
from pricewatch.plans.crawl import sql as crawl_sql
from pricewatch.plans.prices import sql as prices_sql
from pricewatch.plans.rates import sql as rates_sql
from pricewatch.plans.transfers import sql as transfers_sql
from pricewatch.sources.workspace import settings
from tests.support import assert_rows_equal, get_executed_plan

JOBS = find_jobs()
SQL_BY_JOB = {
    "fx_stage_by_country": rates_sql.STAGED_RATES_SQL,
    "fx_history_merge": rates_sql.MERGED_HISTORY_SQL,
    "fx_merge_preview": rates_sql.MERGE_PREVIEW_SQL,
    "fx_versions_to_close": rates_sql.VERSIONS_TO_CLOSE_SQL,
    "fx_current_rates": rates_sql.CURRENT_RATES_SQL,
    "fx_history_backfill": rates_sql.BACKFILLED_HISTORY_SQL,
    "fx_history_restate": rates_sql.RESTATED_HISTORY_SQL,
    "fx_late_observations": rates_sql.LATE_OBSERVATIONS_SQL,
    "fx_history_audit": rates_sql.HISTORY_PROBLEMS_SQL,
    "fx_history_compact": rates_sql.COMPACTED_HISTORY_SQL,
    "fx_daily_calendar": rates_sql.RATE_CALENDAR_SQL,
    "fx_monthly_rates": rates_sql.MONTHLY_RATES_SQL,
    "fx_cross_rates": rates_sql.CROSS_RATES_SQL,
    "fx_source_consensus": rates_sql.SOURCE_CONSENSUS_SQL,
    "fx_rolling_volatility": rates_sql.ROLLING_VOLATILITY_SQL,
    "fetch_retry_queue": crawl_sql.RETRY_QUEUE_SQL,
    "page_change_detection": crawl_sql.PAGE_CHANGES_SQL,
    "transfer_snapshot_sync": transfers_sql.SYNCED_TRANSFERS_SQL,
    "transfer_stale_rows": transfers_sql.STALE_TRANSFERS_SQL,
    "transfer_insert_new": transfers_sql.NEW_TRANSFERS_SQL,
    "price_snapshot_sync": prices_sql.SYNCED_PRICES_SQL,
    "price_warehouse_load": prices_sql.WAREHOUSE_COUNTS_SQL,
    "price_dedup_last_wins": prices_sql.DEDUPLICATED_PRICES_SQL,
    "price_history_backfill": prices_sql.PRICE_VERSIONS_SQL,
    "price_snapshot_diff": prices_sql.SNAPSHOT_CHANGES_SQL,
    "snapshot_volume_guard": prices_sql.SNAPSHOT_VOLUMES_SQL,
    "price_table_as_of": prices_sql.PRICES_AS_OF_SQL,
    "label_history": prices_sql.LABEL_VERSIONS_SQL,
    "prices_in_usd": prices_sql.DOLLAR_PRICES_SQL,
    "price_versions_in_usd": prices_sql.DOLLAR_PRICE_VERSIONS_SQL,
    "category_price_rollup": prices_sql.PRICE_ROLLUP_SQL,
    "product_price_dispersion": prices_sql.PRICE_DISPERSION_SQL,
    "cheapest_cities": prices_sql.CHEAPEST_CITIES_SQL,
    "city_basket_cost": prices_sql.BASKET_COSTS_SQL,
    "chained_price_index": prices_sql.CHAINED_INDEX_SQL,
    "price_change_frequency": prices_sql.CHANGE_FREQUENCY_SQL,
    "price_promotions": prices_sql.TEMPORARY_OFFERS_SQL,
    "price_outliers": prices_sql.PRICE_OUTLIERS_SQL,
    "price_gap_fill": prices_sql.DAILY_PANEL_SQL,
    "unit_prices": prices_sql.UNIT_PRICES_SQL,
    "product_name_variants": prices_sql.NAME_VARIANTS_SQL,
    "frequent_price_points": prices_sql.PRICE_POINTS_SQL,
    "similar_city_assortments": prices_sql.SIMILAR_ASSORTMENTS_SQL,
    "daily_clean_prices": prices_sql.CLEAN_PRICES_SQL,
    "fx_suspect_quotes": rates_sql.SUSPECT_QUOTES_SQL,
    "price_guarded_sync": prices_sql.GUARDED_PRICES_SQL,
    "fx_series_key_repair": rates_sql.REPAIRED_KEYS_SQL,
    "purchasing_power_parity": prices_sql.PARITIES_SQL,
    "price_table_audit": prices_sql.PRICE_PROBLEMS_SQL,
    "price_sync_preview": prices_sql.SYNC_PREVIEW_SQL,
    "transfer_repeated_rows": transfers_sql.DUPLICATE_TRANSFERS_SQL,
}
JOBS_THAT_SLICE_GROUPS = [
    "fx_history_backfill",
    "fx_late_observations",
    "fx_history_audit",
    "page_change_detection",
    "price_dedup_last_wins",
    "price_change_frequency",
    "similar_city_assortments",
]


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tables, name):
    result_df = JOBS[name](spark, tables.path)
    expected = tables.sql(SQL_BY_JOB[name])
    assert expected and result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", JOBS_THAT_SLICE_GROUPS)
def test_job_matches_reference_sql_when_groups_are_sliced(spark, tables, name):
    with settings(spark, {ROWS_PER_SLICE_SETTING: "2"}):
        assert_rows_equal(JOBS[name](spark, tables.path), tables.sql(SQL_BY_JOB[name]))
