"""Incremental sync of the price table, with a change log for each run.

The changes for all pending runs are computed in one plan from each item's timeline, then committed one run at a time.
A backfill therefore reads the staging table and the live prices once rather than once per run.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    to_date,
    when,
)

from pricewatch.operators.conform import all_not_null
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.joins import semi_join, lacking_key, lookup, salted_lookup
from pricewatch.operators.sequences import split_skewed_groups
from pricewatch.operators.sync import mark_created, mark_deleted, find_stale_rows
from pricewatch.plans.prices.load import PRICE_COLUMNS
from pricewatch.plans.prices.sync import PRICE_RULES, prepare_sync
from pricewatch.schemas import CITY_KEY, ITEM_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import (
    materialize,
    materialize_partitioned,
    generate_folder_path,
    temporary_folder,
)

_PARTITION_COLUMNS = ["city_code", "country", "share"]


def compute_changes_by_run(staged: DataFrame, live: DataFrame) -> dict[date, DataFrame]:
    """Return the deletes and inserts from syncing each run's cities, oldest run first.

    ``updated_at`` is the start of the run. ``staged`` must have non-null item keys; a run's snapshot is its row
    with the highest ``row_id`` for each item.
    """
    snapshots, city_runs = _build_run_snapshots(staged)
    # Safe to collect: there is at most one run per calendar day.
    run_dates = sorted(
        run_date
        for (run_date,) in city_runs.select(explode("runs")).distinct().collect()
    )
    versions = materialize(_versions(snapshots))
    first_runs = materialize(
        city_runs.select(*CITY_KEY, get("runs", 0).alias("run_date"))
    )
    stored = materialize(
        salted_lookup(
            live.filter(all_not_null(ITEM_KEY)),
            first_runs,
            CITY_KEY,
            PRODUCT_KEY,
            "inner",
        )
    )
    # If all of an item's stored rows match its city's first snapshot, they are kept until that version ends.
    initial_versions = versions.filter("is_first")
    unchanged = lacking_key(
        semi_join(initial_versions, stored, ITEM_KEY),
        find_stale_rows(stored, initial_versions, PRICE_RULES),
        ITEM_KEY,
    )
    unchanged = materialize(unchanged.select(*ITEM_KEY, "since", "until"))
    existing_rows = lookup(stored, unchanged, ITEM_KEY).withColumn(
        "until", expr("nvl2(since, until, run_date)")
    )
    new_versions = lookup(
        initial_versions, unchanged.select(*ITEM_KEY), ITEM_KEY, "left_anti"
    ).union(versions.filter("NOT is_first"))
    new_rows = mark_created(new_versions, col("since").cast("timestamp_ntz"))

    # Each new row emits an insert (null `until`) and, if it has an end date, also a delete.
    new_row_events = new_rows.withColumn(
        "until", explode(array_distinct(array(lit(None), "until")))
    )
    expired_rows = existing_rows.select(*live.columns, "until").filter(
        "until IS NOT NULL"
    )
    changes = mark_deleted(
        expired_rows.union(new_row_events.select(expired_rows.columns)),
        col("until").cast("timestamp_ntz"),
    )
    changes = changes.withColumn(
        "updated_at", coalesce("deleted_at", "created_at")
    ).drop("until")
    changes = materialize_partitioned(
        changes.withColumn("run_date", to_date("updated_at")), "run_date"
    )
    return {
        run_date: changes.filter(col("run_date") == run_date) for run_date in run_dates
    }


def _build_run_snapshots(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated snapshots and each city's ``runs``.

    The snapshots hold the latest row per run and item with its city's ``runs``, partitioned by ``_PARTITION_COLUMNS``.
    Rows are shuffled once, by city, which compresses best. Only skewed cities are salted into several ``share`` buckets.
    """
    key = [*_PARTITION_COLUMNS, *PRODUCT_KEY, "run_date"]
    unskewed, skewed, num_partitions = split_skewed_groups(
        staged.select("run_date", "row_id", *PRICE_COLUMNS), CITY_KEY
    )
    all_rows = rows = unskewed.withColumn("share", lit(0))
    if skewed is not None:
        skewed = skewed.withColumn(
            "share", pmod(F.hash(*PRODUCT_KEY), lit(num_partitions))
        )
        all_rows = rows.unionByName(skewed)
        rows = rows.unionByName(get_latest_by_key(skewed, key, ["row_id"]))
    # The collected sets are bounded: at most one run per calendar day and one bucket per partition.
    by_city = (
        all_rows.select(*_PARTITION_COLUMNS, "run_date").distinct().groupBy(*CITY_KEY)
    )
    city_runs = by_city.agg(
        sort_array(collect_set("run_date")).alias("runs"),
        collect_set("share").alias("share"),
    )
    city_runs = materialize(city_runs)
    salted_runs = city_runs.withColumn("share", explode("share")).repartition(
        num_partitions, *_PARTITION_COLUMNS
    )
    return (
        get_latest_by_key(
            rows.repartition(num_partitions, *_PARTITION_COLUMNS), key, ["row_id"]
        ).join(salted_runs.hint("merge"), _PARTITION_COLUMNS),
        city_runs,
    )


def _versions(snapshots: DataFrame) -> DataFrame:
    """Collapse a city's consecutive runs in which an item is unchanged into one version row."""
    window = Window.partitionBy(*_PARTITION_COLUMNS, *PRODUCT_KEY).orderBy("run_date")
    content = col("content")
    listings = snapshots.withColumn(
        "run", array_position("runs", col("run_date")).cast("int")
    )
    listings = listings.withColumns(
        {"content": struct(*PRICE_RULES.compared), "next_run": get("runs", "run")}
    )

    def is_boundary(offset: int) -> Column:
        adjacent_run, adjacent_content = (
            lead(column, offset).over(window) for column in ("run", "content")
        )
        return ~(
            (adjacent_run == col("run") + offset) & (adjacent_content == content)
        ).eqNullSafe(True)

    boundaries = listings.withColumns(
        {"starts": is_boundary(-1), "ends": is_boundary(1)}
    ).filter("starts OR ends")
    until = when(col("ends"), col("next_run")).otherwise(lead("next_run").over(window))
    versions = boundaries.withColumn("until", until).filter("starts")
    return versions.selectExpr(
        *ITEM_KEY, "content.*", "run_date AS since", "until", "run = 1 AS is_first"
    )


def price_sync_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each pending staged run to the price table and return the deletes and inserts of all applied runs.

    Each run is one commit containing only its changes, so the commits serve as the change log for downstream replicas.
    """
    output_dir = output_dir or generate_folder_path(spark, "price-change-log")
    staging = read_table(spark, data_dir, "price_staging")
    table = prepare_sync(
        staging, read_table(spark, data_dir, "price_table"), output_dir
    )
    applied_dates = [date.fromisoformat(tag) for tag in table.tags()]
    with temporary_folder(spark):
        pending = staging.filter(
            all_not_null(ITEM_KEY) & ~col("run_date").isin(applied_dates)
        ).drop("loaded_at")
        for run_date, changes in compute_changes_by_run(
            pending, table.open_rows()
        ).items():
            table.apply(changes, run_date.isoformat())
    action = "if(deleted_at IS NULL, 'insert', 'delete') AS action"
    return table.changes().selectExpr(
        "date(updated_at) AS run_date", action, *PRICE_COLUMNS, "created_at"
    )
