"""Streaming jobs that update price tables as snapshots and staged rows arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, lit

from pricewatch.defaults import AUDIT_TIME, HOME_COUNTRY
from pricewatch.operators.conform import filter_valid_rows, all_not_null, rejected
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.joins import semi_join, semi_join_with_pushdown
from pricewatch.operators.sync import compute_sync_changes
from pricewatch.plans.prices.cleaning import build_price_timelines, item_timeline_window
from pricewatch.plans.prices.load import PRICE_COLUMNS, parse_snapshot_files
from pricewatch.plans.prices.sync import PRICE_RULES, price_table
from pricewatch.schemas import CITY_KEY, ITEM_KEY
from pricewatch.sources.tables import read_table, stream_table
from pricewatch.sources.versioned import KeyedTable, AppendOnlyTable
from pricewatch.sources.workspace import materialize, generate_folder_path
from pricewatch.streaming.runner import process_arrivals

CITY_FILE_SCHEMA = "country string, city_code string, run_id string, path string"
LATEST_PRICE_SCHEMA = (
    "country string, city_code string, category_code string, name string, run_date date, price double, "
    "row_id bigint, previous_run_date date, previous_price double, previous_row_id bigint, first_seen date"
)


def check_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Validate each file and return its city and ``error``, which is null for valid files.

    The error is a record-level error, ``'empty'``, or ``'city'`` if the records do not all belong to one city.
    """
    file_stats_df = records_df.groupBy("path").agg(
        F.min("country").alias("country"),
        F.min("city_code").alias("city_code"),
        F.min("error").alias("record_error"),
        expr(
            "count(city_code) = count(*) AND min(city_code) = max(city_code) AS has_one_city"
        ),
    )
    error_expr = "coalesce(record_error, CASE WHEN has_one_city IS NULL THEN 'empty' WHEN NOT has_one_city THEN 'city' END)"
    return files_df.join(file_stats_df, "path", "left").selectExpr(
        *CITY_KEY, "run_id", "path", f"{error_expr} AS error"
    )


def price_files_sync_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    country: str = HOME_COUNTRY,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Sync the price table with CSV snapshots as they arrive, and return its distinct active prices.

    A file with any error is quarantined in full, and a file older than its city's latest file is ignored. Each
    batch compares only the cities it contains and writes only deleted or inserted prices.
    """
    output_dir = output_dir or generate_folder_path(spark, "price-file-stream")
    table = price_table(spark, output_dir)
    table.seed(read_table(spark, data_dir, "price_table"))
    quarantine_table = AppendOnlyTable(
        spark, f"{output_dir}/quarantine", "run_id string, path string, error string"
    )
    latest_files_table = KeyedTable(
        spark, f"{output_dir}/newest_files", CITY_KEY, CITY_FILE_SCHEMA
    )

    def apply_batch(files_df: DataFrame, tag: str) -> None:
        records_df = materialize(
            parse_snapshot_files(files_df.select("path", "content"), country), spark
        )
        checked_df = materialize(check_files(files_df, records_df), spark)
        quarantine_table.append(rejected(checked_df), tag)
        candidates_df = semi_join(
            latest_files_table.read(), checked_df, CITY_KEY
        ).unionByName(filter_valid_rows(checked_df))
        latest_files_df = materialize(
            get_latest_by_key(candidates_df, CITY_KEY, ["run_id", "path"]).join(
                checked_df, "path", "left_semi"
            )
        )
        if latest_files_df.isEmpty():
            return
        latest_files_table.upsert(latest_files_df, tag)

        valid_df = semi_join(records_df, latest_files_df, ["path"]).filter(
            all_not_null(ITEM_KEY)
        )
        snapshot_df = materialize(
            get_latest_by_key(
                valid_df.select("record_no", *PRICE_COLUMNS), ITEM_KEY, ["record_no"]
            )
        )
        existing_df = semi_join_with_pushdown(
            table.open_rows(), latest_files_df, ["city_code", "country"]
        )
        table.apply(
            compute_sync_changes(
                existing_df, snapshot_df, PRICE_RULES, lit(True), now, allow_empty=True
            ),
            tag,
        )

    process_arrivals(
        stream_table(spark, data_dir, "price_files", files_per_batch),
        output_dir,
        apply_batch,
    )
    return (
        table.open_rows()
        .filter(all_not_null(ITEM_KEY))
        .select(*PRICE_COLUMNS)
        .distinct()
    )


def latest_prices(staged_df: DataFrame) -> DataFrame:
    """Return one row per item with its cleaned prices for the two latest run dates and the date it was first seen."""
    window = item_timeline_window()
    lag_cols = {
        f"previous_{column}": lag(column).over(window)
        for column in ("run_date", "price", "row_id")
    }
    date_cols = {
        "first_seen": F.min("run_date").over(window),
        "next_date": lead("run_date").over(window),
    }
    return (
        build_price_timelines(staged_df)
        .withColumns({**lag_cols, **date_cols})
        .filter("next_date IS NULL")
        .drop("next_date")
    )


def combine_latest_prices(latest_df: DataFrame) -> DataFrame:
    """Merge partial ``latest_prices`` results into the result for the union of their inputs.

    Each row is unpivoted into its two prices and a placeholder for its first-seen date, since no other input row
    can affect the result. The placeholder has the lowest row ID, so any real row for that date takes precedence.
    """
    unpivot_expr = (
        "stack(3, run_date, price, row_id, previous_run_date, previous_price, previous_row_id, "
        f"first_seen, price, {-(2**63) + 1}) AS (run_date, price, row_id)"
    )
    return latest_prices(latest_df.selectExpr(*ITEM_KEY, unpivot_expr))


def latest_price_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each item's latest and previous price from staged rows that may arrive late or be reloaded."""
    output_dir = output_dir or generate_folder_path(spark, "latest-prices")
    table = KeyedTable(
        spark, f"{output_dir}/latest_prices", ITEM_KEY, LATEST_PRICE_SCHEMA
    )

    def apply_batch(staged_df: DataFrame, tag: str) -> None:
        latest_df = materialize(latest_prices(staged_df), spark)
        # Skip the merge for the first batch: it contains the whole backlog and there is no existing state.
        if table.commits():
            latest_df = combine_latest_prices(
                semi_join(table.read(), latest_df, ITEM_KEY).unionByName(latest_df)
            )
        table.upsert(latest_df, tag)

    process_arrivals(
        stream_table(spark, data_dir, "price_staging", files_per_batch),
        output_dir,
        apply_batch,
    )
    return table.read().drop("row_id", "previous_row_id")
