"""Sync the soft-delete price table with the latest snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricewatch.defaults import AUDIT_TIME, HOME_COUNTRY
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.joins import semi_join, salted_lookup
from pricewatch.operators.sync import SyncRules, is_live, compute_sync_changes
from pricewatch.plans.prices.history import check_snapshot_volumes
from pricewatch.schemas import CITY_KEY, ITEM_KEY, PRODUCT_KEY, STORED_PRICE_SCHEMA
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import LedgerTable, publish_snapshot
from pricewatch.sources.workspace import (
    materialize,
    generate_folder_path,
    temporary_folder,
)

PRICE_RULES = SyncRules(
    key=ITEM_KEY, compared=("city", "category", "price"), insert_key=ITEM_KEY
)


def price_table(spark: SparkSession, output_dir: str) -> LedgerTable:
    """Return the soft-delete price table stored under ``output_dir``."""
    return LedgerTable(
        spark, f"{output_dir}/prices", STORED_PRICE_SCHEMA, ITEM_KEY, is_live()
    )


def sync_prices(
    snapshot: DataFrame,
    table: LedgerTable,
    scope: Column | DataFrame,
    now: datetime,
    allow_empty: bool = False,
) -> None:
    """Commit the soft deletes and inserts that sync the table with a snapshot of one row per item."""
    table.apply(
        compute_sync_changes(
            table.open_rows(), snapshot, PRICE_RULES, scope, now, allow_empty
        )
    )


def get_latest_snapshot(staging: DataFrame) -> DataFrame:
    """Return the last loaded row per item from each city's latest run, even if its price is invalid."""
    complete_rows = staging.filter(all_not_null(ITEM_KEY))
    latest_runs = materialize(
        complete_rows.groupBy(*CITY_KEY).agg(F.max("run_date").alias("run_date"))
    )
    return get_latest_by_key(
        salted_lookup(
            complete_rows,
            latest_runs,
            [*CITY_KEY, "run_date"],
            PRODUCT_KEY,
            "left_semi",
        ),
        ITEM_KEY,
        ["row_id"],
    )


def evaluate_volume_guard(
    staging: DataFrame, snapshot: DataFrame, live_prices: DataFrame
) -> DataFrame:
    """Return the volume guard result per city with a snapshot or live rows; ``'missing'`` if it has no snapshot."""
    volume_checks = semi_join(
        check_snapshot_volumes(staging), snapshot, [*CITY_KEY, "run_date"]
    )
    stored_cities = (
        live_prices.filter(all_not_null(CITY_KEY)).select(*CITY_KEY).distinct()
    )
    return volume_checks.join(stored_cities, list(CITY_KEY), "full").fillna(
        {"verdict": "missing"}
    )


def price_snapshot_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = HOME_COUNTRY,
    now: datetime = AUDIT_TIME,
    allow_empty: bool = False,
) -> DataFrame:
    """Soft-delete the country's changed and missing prices, then insert new prices for all countries."""
    staging = read_table(spark, data_dir, "price_staging")
    table = prepare_sync(
        staging,
        read_table(spark, data_dir, "price_table"),
        output_dir or generate_folder_path(spark, "sync"),
    )
    with temporary_folder(spark):
        sync_prices(
            materialize(get_latest_snapshot(staging)),
            table,
            col("country") == country,
            now,
            allow_empty,
        )
    return table.read()


def price_guarded_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = HOME_COUNTRY,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Sync the price table, soft-deleting only in cities whose latest snapshot passes the volume guard.

    The country's failing cities are written to the ``held_back`` table with the guard's verdict and metrics.
    """
    output_dir = output_dir or generate_folder_path(spark, "guarded-sync")
    staging = read_table(spark, data_dir, "price_staging")
    table = prepare_sync(
        staging, read_table(spark, data_dir, "price_table"), output_dir
    )
    with temporary_folder(spark):
        snapshot = materialize(get_latest_snapshot(staging))
        volume_checks = materialize(
            evaluate_volume_guard(staging, snapshot, table.open_rows()).filter(
                col("country") == country
            )
        )
        publish_snapshot(
            volume_checks.filter("verdict != 'ok'"), f"{output_dir}/held_back"
        )
        sync_prices(
            snapshot,
            table,
            volume_checks.filter("verdict = 'ok'").select(*CITY_KEY),
            now,
            allow_empty=True,
        )
    return table.read()


def prepare_sync(
    staging: DataFrame, initial_prices: DataFrame, output_dir: str
) -> LedgerTable:
    """Quarantine staged rows with an incomplete item key and return the price table, seeding it on the first call."""
    publish_snapshot(
        staging.filter(~all_not_null(ITEM_KEY)).withColumn("error", lit("item")),
        f"{output_dir}/quarantine",
    )
    table = price_table(staging.sparkSession, output_dir)
    table.seed(initial_prices)
    return table
