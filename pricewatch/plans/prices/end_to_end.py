"""End-to-end price pipeline: fetched pages to CSV snapshots, to staging, to the soft-delete table.

Each stage reads only completed upstream output that it has not yet processed, so the job can be restarted at any
point. A daily run reads the bodies of new fetches only; historical scans are limited to keys and live prices.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from pricewatch.defaults import AUDIT_TIME, HOME_COUNTRY
from pricewatch.operators.conform import filter_valid_rows, all_not_null, rejected
from pricewatch.operators.joins import semi_join, lacking_key
from pricewatch.plans.crawl.snapshot import ingest_new_home_pages, write_snapshots
from pricewatch.plans.prices.load import parse_snapshot_files
from pricewatch.plans.prices.sync import price_table, sync_prices
from pricewatch.schemas import CITY_RUN_KEY, ITEM_KEY, PRICE_ROW_SCHEMA
from pricewatch.sources.snapshot_store import SnapshotStore
from pricewatch.sources.tables import read_documents, read_table
from pricewatch.sources.versioned import (
    AppendOnlyTable,
    SnapshotTable,
    publish_snapshot,
)
from pricewatch.sources.workspace import (
    materialize,
    generate_folder_path,
    temporary_folder,
)


def load_snapshots(
    store: SnapshotStore, entries: DataFrame, country: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the snapshot files for the given manifest entries.

    Return the records and one status row per entry, with ``error`` set if any of its records was rejected.
    """
    # Rejected records have no city code, so keep the file's city code in a separate column.
    files = store.read_files(entries).withColumnRenamed("city_code", "file_city")
    records = materialize(parse_snapshot_files(files.drop("path"), country))
    load_errors = (
        rejected(records)
        .groupBy("run_id", col("file_city").alias("city_code"))
        .agg(format_string("staging: %s", F.min("error")).alias("error"))
    )
    return records, materialize(
        entries.select(*CITY_RUN_KEY).join(load_errors, list(CITY_RUN_KEY), "left")
    )


def select_runs_to_sync(new_runs: DataFrame, loaded_runs: DataFrame) -> DataFrame:
    """Return the new runs that are their city's latest valid run, so late-arriving runs never overwrite newer data."""
    latest_runs = (
        filter_valid_rows(new_runs.unionByName(loaded_runs))
        .groupBy("city_code")
        .agg(F.max("run_id").alias("run_id"))
    )
    return latest_runs.join(new_runs, list(CITY_RUN_KEY), "left_semi")


def price_pages_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = HOME_COUNTRY,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Run the price pipeline end to end: fetched pages to CSV snapshots, to staging, to the soft-delete table.

    Only cities with a complete run that passes staging validation are synced, so a failed city keeps its prices.
    The ``left_out`` table lists the cities and entire runs that failed, with their errors.
    """
    output_dir = output_dir or generate_folder_path(spark, "price-chain")
    store = SnapshotStore(spark, f"{output_dir}/snapshots")
    table = price_table(spark, output_dir)
    staging = SnapshotTable(spark, f"{output_dir}/staging", PRICE_ROW_SCHEMA)
    load_log = AppendOnlyTable(
        spark, f"{output_dir}/loaded", "run_id string, city_code string, error string"
    )
    table.seed(read_table(spark, data_dir, "price_table"))
    with temporary_folder(spark):
        pages = read_documents(spark, data_dir, "price_pages")
        ingest_new_home_pages(pages, store)
        write_snapshots(pages, store.cities(), store)

        pending_entries = materialize(
            lacking_key(store.manifest(), load_log.read(), CITY_RUN_KEY)
        )
        if not pending_entries.isEmpty():
            records, runs = load_snapshots(store, pending_entries, country)
            runs_to_sync = materialize(select_runs_to_sync(runs, load_log.read()))
            snapshot = staging.replace(
                semi_join(records, runs_to_sync, CITY_RUN_KEY).filter(
                    all_not_null(ITEM_KEY)
                )
            )
            cities = runs_to_sync.select(lit(country).alias("country"), "city_code")
            # Unlike an empty load, a complete crawl that found no prices is a valid result.
            sync_prices(snapshot, table, cities, now, allow_empty=True)
            load_log.append(runs)
    publish_snapshot(
        store.failures().unionByName(rejected(load_log.read())),
        f"{output_dir}/left_out",
    )
    return table.read()
