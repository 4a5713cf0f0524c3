"""Validation and deduplication of staged prices.

Clean prices have one row per item and day. A window partitioned by item is therefore bounded by the number
of calendar days, regardless of skew in the staging table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    expr,
    flatten,
    posexplode,
    sort_array,
    trunc,
)

from pricewatch.functions.numeric import is_finite_positive
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.sequences import GroupOrder, count_before, split_skewed_groups
from pricewatch.schemas import CITY_KEY, ITEM_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize


def has_valid_price() -> Column:
    """Return a predicate for rows with a non-null item key and a finite, positive price."""
    return all_not_null(ITEM_KEY) & is_finite_positive(col("price"))


def week_of_run() -> Column:
    return trunc("run_date", "week").alias("week")


def pack_weekly_prices(staging: DataFrame) -> DataFrame:
    """Pack clean prices into one row per item and ``week``, with seven-element ``prices`` and ``row_ids`` arrays.

    An item's key is much wider than its price, so this layout is several times cheaper to group and shuffle.
    The result is partitioned by item. Skewed items are deduplicated to one row per day before repartitioning.
    """
    row_id_exprs = [f"if(weekday = {weekday}, row_id, NULL)" for weekday in range(7)]
    valid_rows = staging.filter(has_valid_price()).select(
        *ITEM_KEY, "run_date", "price", "row_id"
    )
    valid_rows, skewed, num_partitions = split_skewed_groups(valid_rows, ITEM_KEY)
    if skewed is not None:
        valid_rows = valid_rows.unionByName(
            get_latest_by_key(skewed, [*ITEM_KEY, "run_date"], ["row_id"])
        )
    valid_rows = valid_rows.repartition(num_partitions, *ITEM_KEY).withColumn(
        "weekday", F.weekday("run_date")
    )
    return valid_rows.groupBy(*ITEM_KEY, week_of_run()).agg(
        array(*(expr(f"max_by(price, {row_id})") for row_id in row_id_exprs)).alias(
            "prices"
        ),
        array(*(expr(f"max({row_id})") for row_id in row_id_exprs)).alias("row_ids"),
    )


def explode_weekly_prices(weekly_prices: DataFrame) -> DataFrame:
    """Explode the output of ``pack_weekly_prices`` into one row per day with a price, preserving any added columns."""
    passthrough_columns = [
        column
        for column in weekly_prices.columns
        if column not in ("week", "prices", "row_ids")
    ]
    daily_prices = weekly_prices.select(
        "*", posexplode("prices").alias("weekday", "price")
    ).filter("price IS NOT NULL")
    return daily_prices.selectExpr(
        "date_add(week, weekday) AS run_date",
        *passthrough_columns,
        "price",
        "row_ids[weekday] AS row_id",
    )


def clean_prices(staging: DataFrame) -> DataFrame:
    """Return the most recently loaded valid ``price`` and its ``row_id`` per ``run_date`` and item."""
    return explode_weekly_prices(pack_weekly_prices(staging))


def build_price_timelines(staging: DataFrame) -> DataFrame:
    """Return ``clean_prices`` partitioned by item, so that ``item_timeline_window`` needs no shuffle."""
    return explode_weekly_prices(pack_weekly_prices(staging))


def item_window() -> WindowSpec:
    """Return a window over all of an item's clean prices. Spark sorts fastest with a high-cardinality column first."""
    return Window.partitionBy("city_code", *PRODUCT_KEY, "country")


def item_timeline_window() -> WindowSpec:
    return item_window().orderBy("run_date")


def daily_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per item and day, the base dataset for all price reports and models."""
    return clean_prices(read_table(spark, data_dir, "price_staging"))


def compute_median_prices(staging: DataFrame) -> DataFrame:
    """Compute each item's median clean ``price``, which is robust to short promotions and mis-scaled prices."""
    sorted_prices = sort_array(flatten(collect_list(array_compact("prices")))).alias(
        "ranked"
    )
    median = (
        "ranked[(size(ranked) - 1) div 2] / 2 + ranked[size(ranked) div 2] / 2 AS price"
    )
    return (
        pack_weekly_prices(staging)
        .groupBy(*ITEM_KEY)
        .agg(sorted_prices)
        .selectExpr(*ITEM_KEY, median)
    )


def deduplicate_staged_prices(staging: DataFrame) -> DataFrame:
    """Keep the latest row per run and item; ``pos`` orders a category's items by first appearance."""
    listing_key = ["city_code", "category_code", "run_date", "country"]

    def deduplicate(df: DataFrame) -> DataFrame:
        aggregations = {"first_row": F.min("row_id"), "n_copies": count("*")}
        return get_latest_by_key(
            df, [*listing_key, "name"], ["row_id"], **aggregations
        ).drop("row_id")

    # For listings that fit in one task, deduplication and row numbering share a single shuffle.
    unskewed, skewed, num_partitions = split_skewed_groups(
        staging.drop("loaded_at"), listing_key
    )
    row_number = F.row_number().over(
        Window.partitionBy(*listing_key).orderBy("first_row")
    )
    ranked = deduplicate(unskewed.repartition(num_partitions, *listing_key)).withColumn(
        "pos", row_number - 1
    )
    if skewed is not None:
        skewed_items = materialize(deduplicate(skewed))
        ranked = ranked.unionByName(
            GroupOrder(skewed_items, listing_key, ["first_row"]).scan(
                skewed_items, pos=count_before()
            )
        )
    return ranked.selectExpr(
        "run_date",
        *CITY_KEY,
        "city",
        "category_code",
        "category",
        "name",
        "price",
        "int(pos) AS pos",
        "n_copies",
    )


def price_dedup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each loaded snapshot, keeping each item's latest values and the position of its first occurrence."""
    return deduplicate_staged_prices(read_table(spark, data_dir, "price_staging"))
