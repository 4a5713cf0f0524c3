"""The columns that jobs promise, for the streams and for the jobs that have no hand-worked example."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewatch.schemas import column_types

RESULT_COLUMNS = {
    "approx_distinct_products": "country string, grain string, period_start date, n_products bigint, n_items bigint",
    "approx_price_quantiles": (
        "country string, category_code string, n_prices bigint, p10 double, p50 double, p90 double, p99 double"
    ),
    "build_requests": (
        "run_id string, city_code string, step int, category_code string, method string, url string, field string, "
        "field_value string"
    ),
    "category_from_name": "name string, label string, predicted string",
    "city_discovery": (
        "run_id string, city_code string, city string, pos int, viewstate string, viewstate_generator string, "
        "event_validation string, error string"
    ),
    "city_price_levels": "country string, city_code string, n_items bigint, price_level double",
    "city_price_segments": "country string, city_code string, n_items bigint, segment int",
    "city_price_snapshot": (
        "run_id string, city_code string, city string, name string, price double, category_code string, "
        "category string"
    ),
    "crawl_completeness": (
        "run_id string, city_code string, tree_state string, n_listed bigint, n_missing bigint, n_failed bigint, "
        "n_empty bigint, n_good bigint, n_unlisted bigint"
    ),
    "crawl_run_outcomes": (
        "run_id string, home_error string, n_cities bigint, n_skipped bigint, n_complete bigint, n_failed bigint, "
        "outcome string"
    ),
    "extract_categories": "payload_id bigint, category_code string, category string, pos int, error string",
    "extract_form_fields": (
        "payload_id bigint, viewstate string, viewstate_generator string, event_validation string, error string"
    ),
    "extract_prices": "payload_id bigint, name string, price double, pos int, error string",
    "fx_daily_refresh": (
        "value double, unit string, reference_currency string, country string, since date, until date, source string, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "fx_extract_added_layout": (
        "payload_id bigint, run_date date, fetched_at timestamp_ntz, source_date date, value double, unit string, "
        "reference_currency string, country string, source string, error string"
    ),
    "fx_extract_all": (
        "payload_id bigint, run_date date, fetched_at timestamp_ntz, source_date date, value double, unit string, "
        "reference_currency string, country string, source string, error string"
    ),
    "fx_feed_health": (
        "feed_id bigint, n_payloads bigint, n_status_errors bigint, n_content_errors bigint, good_runs bigint, "
        "last_good_run date, newest_source_date date, runs_since_good bigint"
    ),
    "fx_history_extend": (
        "value double, unit string, reference_currency string, country string, since date, until date, source string, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "fx_history_replay": (
        "value double, unit string, reference_currency string, country string, since date, until date, source string, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "fx_history_stream": (
        "value double, unit string, reference_currency string, country string, since date, until date, source string, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "fx_html_quote": "payload_id bigint, source_date date, value double, error string",
    "fx_html_table": "payload_id bigint, source_date date, value double, error string",
    "fx_json_array": "payload_id bigint, source_date date, value double, error string",
    "fx_json_envelope": "payload_id bigint, source_date date, value double, error string",
    "fx_jump_alert_stream": (
        "obs_id bigint, country string, unit string, reference_currency string, source string, "
        "staged_at timestamp_ntz, value double, previous_value double, ratio double"
    ),
    "fx_next_rate_forecast": (
        "country string, unit string, reference_currency string, source string, source_date date, actual double, "
        "previous double, predicted double, low double, high double"
    ),
    "fx_usd_chains": "unit string, hops int, via string, per_usd double",
    "html_select": "payload_id bigint, selector string, pos int, text string, href string, value string",
    "overdue_pages_stream": (
        "payload_id bigint, category_code string, run_id string, city_code string, deadline timestamp_ntz"
    ),
    "positional_link_picks": (
        "page_id bigint, n_links int, n_after_first int, first_href string, fifth_href string, "
        "second_last_href string, last_href string"
    ),
    "price_audit_sample": (
        "country string, city_code string, draw_no int, price_id bigint, n_population bigint, weight double"
    ),
    "price_change_propensity": (
        "country string, city_code string, category_code string, name string, changed boolean, probability double"
    ),
    "price_files_sync_stream": (
        "country string, city_code string, city string, category_code string, category string, name string, "
        "price double"
    ),
    "price_guarded_sync": (
        "country string, city_code string, city string, category_code string, category string, name string, "
        "price double, created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "price_imputation": (
        "country string, city_code string, category_code string, name string, actual double, baseline double, "
        "predicted double"
    ),
    "price_pages_to_table": (
        "country string, city_code string, city string, category_code string, category string, name string, "
        "price double, created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "price_snapshot_resume": (
        "run_id string, city_code string, city string, state string, n_rows bigint, path string, name_shared boolean"
    ),
    "price_snapshot_stream": "run_id string, city_code string, state string, n_rows bigint, price_sum double",
    "product_name_clusters": "category_code string, name string, cluster_name string, cluster_size bigint",
    "similar_city_assortments": "country string, city_a string, city_b string, n_shared bigint, similarity double",
    "snapshot_csv_load": (
        "path string, record_no bigint, country string, city_code string, city string, category_code string, "
        "category string, name string, price double, error string"
    ),
    "fetch_health_stream": (
        "window_start timestamp_ntz, kind string, n_fetches bigint, n_failed bigint, n_throttled bigint, "
        "body_bytes bigint"
    ),
    "latest_price_stream": (
        "country string, city_code string, category_code string, name string, run_date date, price double, "
        "previous_run_date date, previous_price double, first_seen date"
    ),
}


def with_schema_check(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The job, with a check of the names, types and order of its result's columns."""

    def run(*arguments, **options) -> DataFrame:
        result = job(*arguments, **options)
        assert result.dtypes == list(
            column_types(RESULT_COLUMNS[job.__name__]).items()
        ), result.dtypes
        return result

    return run
