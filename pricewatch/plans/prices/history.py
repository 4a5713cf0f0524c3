"""Listing history: price versions, change feeds, snapshot volume checks and label versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    when,
)

from pricewatch.functions.dates import utc_time
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.dedup import get_latest_by_key, get_mode_by_key
from pricewatch.operators.history import collapse_daily_to_versions
from pricewatch.operators.joins import salted_lookup
from pricewatch.operators.sequences import split_skewed_groups
from pricewatch.plans.prices.cleaning import (
    has_valid_price,
    item_timeline_window,
    pack_weekly_prices,
    explode_weekly_prices,
    week_of_run,
)
from pricewatch.schemas import CITY_KEY, ITEM_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path

AUDIT_TIMESTAMPS = (
    datetime(2023, 12, 15),
    datetime(2023, 12, 25),
    datetime(2024, 1, 5),
)
LOOKBACK_RUNS = 7


def _with_adjacent_runs(staging: DataFrame) -> DataFrame:
    """Return clean prices with their city's ``previous_run`` and ``next_run``, and the item's price in each.

    A day with no valid prices for a city does not count as one of its runs, so it closes no price versions.
    """
    city_window = Window.partitionBy(*CITY_KEY).orderBy("run_date")
    previous_run = lag("run_date").over(city_window)
    next_run = lead("run_date").over(city_window)
    city_weeks = (
        staging.filter(has_valid_price())
        .select(*CITY_KEY, "run_date")
        .distinct()
        .withColumn(
            "around",
            struct(previous_run.alias("previous_run"), next_run.alias("next_run")),
        )
        .groupBy(*CITY_KEY, week_of_run())
        .agg(expr("map_from_entries(collect_list(struct(run_date, around))) AS runs"))
    )
    weekly_prices = salted_lookup(
        pack_weekly_prices(staging),
        materialize(city_weeks),
        [*CITY_KEY, "week"],
        PRODUCT_KEY,
    ).repartition(*ITEM_KEY)
    daily_prices = explode_weekly_prices(weekly_prices).withColumn(
        "around", expr("runs[run_date]")
    )

    item_window = item_timeline_window()
    in_previous_run = lag("run_date").over(item_window) == col("previous_run")
    in_next_run = lead("run_date").over(item_window) == col("next_run")
    return daily_prices.select("run_date", *ITEM_KEY, "price", "around.*").withColumns(
        {
            "previous_price": when(in_previous_run, lag("price").over(item_window)),
            "next_price": when(in_next_run, lead("price").over(item_window)),
        }
    )


def price_versions(staging: DataFrame) -> DataFrame:
    """Collapse a city's consecutive runs in which an item has the same price into one version row."""
    version = count_if(expr("NOT price <=> previous_price")).over(
        item_timeline_window()
    )
    by_version = (
        _with_adjacent_runs(staging)
        .withColumn("version", version)
        .groupBy(*ITEM_KEY, "price", "version")
    )
    return by_version.agg(
        F.min("run_date").alias("created_on"),
        max_by("next_run", "run_date").alias("deleted_on"),
        count("*").alias("n_runs"),
    ).drop("version")


def price_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill price versions in one batch, equivalent to syncing every daily city snapshot in order."""
    output_dir = output_dir or generate_folder_path(spark, "price-backfill")
    return publish_snapshot(
        price_versions(read_table(spark, data_dir, "price_staging")),
        f"{output_dir}/price_versions",
    )


def detect_snapshot_changes(staging: DataFrame) -> DataFrame:
    """Return the items ``'added'``, ``'removed'`` or ``'changed'`` between each city's consecutive runs."""
    upsert_event = (
        "struct(run_date, previous_run, nvl2(previous_price, 'changed', 'added') AS change, "
        "previous_price AS old_price, price AS new_price)"
    )
    delete_event = (
        "struct(next_run AS run_date, run_date AS previous_run, 'removed' AS change, "
        "price AS old_price, double(NULL) AS new_price)"
    )
    events = array(
        when(
            expr("previous_run IS NOT NULL AND NOT price <=> previous_price"),
            expr(upsert_event),
        ),
        when(expr("next_run IS NOT NULL AND next_price IS NULL"), expr(delete_event)),
    )
    changes = (
        _with_adjacent_runs(staging)
        .select(*ITEM_KEY, explode(events).alias("event"))
        .filter("event IS NOT NULL")
    )
    return changes.select("*", "event.*").select(
        "run_date", *ITEM_KEY, "previous_run", "change", "old_price", "new_price"
    )


def price_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between each city's consecutive snapshots."""
    return detect_snapshot_changes(read_table(spark, data_dir, "price_staging"))


def _count_snapshot_items(staging: DataFrame) -> DataFrame:
    """Count distinct non-null product keys as ``n_items`` for each staged city and run. Null grouping keys are kept.

    Rows are repartitioned before aggregation, and a task holds each wide item key once per week rather than once per day.
    """
    listings, skewed, num_partitions = split_skewed_groups(
        staging.select(*ITEM_KEY, "run_date"), ITEM_KEY
    )
    if skewed is not None:
        listings = listings.unionByName(skewed.distinct())
    # Rows with a null run date are assigned to the first day of a null week.
    listings = listings.repartition(num_partitions, *ITEM_KEY).withColumn(
        "weekday", coalesce(F.weekday("run_date"), lit(0))
    )
    item_weeks = listings.groupBy(*ITEM_KEY, week_of_run()).agg(
        *(
            bool_or(col("weekday") == weekday).alias(f"on_{weekday}")
            for weekday in range(7)
        )
    )
    count_exprs = [
        F.sum(when(col(f"on_{weekday}"), all_not_null(PRODUCT_KEY).cast("int")))
        for weekday in range(7)
    ]
    weekly_counts = item_weeks.groupBy(*CITY_KEY, "week").agg(
        array(*count_exprs).alias("counts")
    )
    daily_counts = weekly_counts.select(
        "*", posexplode("counts").alias("weekday", "n_items")
    ).filter("n_items IS NOT NULL")
    return daily_counts.selectExpr(
        *CITY_KEY, "date_add(week, weekday) AS run_date", "n_items"
    )


def check_snapshot_volumes(
    staging: DataFrame, lookback_runs: int = LOOKBACK_RUNS
) -> DataFrame:
    """Classify each run since a city's first as ``'missing'``, ``'short'`` (under half its recent peak) or ``'ok'``."""
    item_counts = materialize(_count_snapshot_items(staging))
    # Each city's map and the set of runs are bounded: at most one entry per calendar day.
    cities = (
        item_counts.filter("city_code IS NOT NULL")
        .groupBy(*CITY_KEY)
        .agg(
            F.min("run_date").alias("first_run"),
            map_from_entries(collect_list(struct("run_date", "n_items"))).alias(
                "sizes"
            ),
        )
    )
    expected_runs = cities.withColumn(
        "runs", item_counts.agg(collect_set("run_date")).scalar()
    )
    expected_runs = expected_runs.withColumn("run_date", explode("runs")).filter(
        "run_date >= first_run"
    )
    volumes = expected_runs.selectExpr(
        *CITY_KEY, "run_date", "coalesce(sizes[run_date], 0) AS n_items"
    )

    lookback_window = (
        Window.partitionBy(*CITY_KEY)
        .orderBy("run_date")
        .rowsBetween(-lookback_runs, -1)
    )
    verdict = expr(
        "CASE WHEN n_items = 0 THEN 'missing' WHEN 2 * n_items < baseline THEN 'short' ELSE 'ok' END"
    )
    return volumes.withColumn(
        "baseline", F.max("n_items").over(lookback_window)
    ).withColumn("verdict", verdict)


def snapshot_volume_guard(
    spark: SparkSession, data_dir: str, lookback_runs: int = LOOKBACK_RUNS
) -> DataFrame:
    """Flag missing and truncated city snapshots that would cause a sync to delete prices incorrectly."""
    return check_snapshot_volumes(
        read_table(spark, data_dir, "price_staging"), lookback_runs
    )


def get_prices_as_of(table: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each item's latest live row as of each timestamp; ``n_live`` counts its live rows at that time."""
    as_of_timestamps = array_distinct(array(*map(utc_time, timestamps)))
    live_rows = (
        table.filter(all_not_null(ITEM_KEY))
        .withColumn("as_of", explode(as_of_timestamps))
        .filter("created_at <= as_of AND (deleted_at IS NULL OR deleted_at > as_of)")
        .selectExpr(
            "as_of",
            *ITEM_KEY,
            "created_at",
            "price_id",
            "price",
            "deleted_at IS NULL AS still_live",
        )
    )
    latest_rows = get_latest_by_key(
        live_rows, ["as_of", *ITEM_KEY], ["created_at", "price_id"], n_live=count("*")
    )
    return latest_rows.select(
        "as_of", *ITEM_KEY, "price_id", "price", "n_live", "still_live"
    )


def price_table_as_of(
    spark: SparkSession, data_dir: str, instants: Sequence[datetime] = AUDIT_TIMESTAMPS
) -> DataFrame:
    """Reconstruct point-in-time prices from the soft-delete table."""
    return get_prices_as_of(read_table(spark, data_dir, "price_table"), instants)


def build_label_versions(staging: DataFrame) -> DataFrame:
    """Build the version history of each city and category label, using the most frequent label per day."""
    unpivot_expr = "stack(2, 'city', city_code, city, 'category', category_code, category) AS (kind, code, label)"
    labels = staging.selectExpr("country", "run_date", unpivot_expr)
    key = ["kind", "country", "code"]
    daily_labels = get_mode_by_key(
        labels.filter(all_not_null(["code", "label"])), [*key, "run_date"], "label"
    )
    return collapse_daily_to_versions(daily_labels, key, "run_date", "label")


def label_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a versioned history of city and category names, so that renames can be tracked by code."""
    output_dir = output_dir or generate_folder_path(spark, "label-history")
    return publish_snapshot(
        build_label_versions(read_table(spark, data_dir, "price_staging")),
        f"{output_dir}/labels",
    )
