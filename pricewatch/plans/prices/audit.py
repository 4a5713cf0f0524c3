"""Data quality checks on the stored price table, and a dry run of the next sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from pricewatch.defaults import AUDIT_TIME, HOME_COUNTRY
from pricewatch.functions.numeric import is_finite_positive
from pricewatch.operators.conform import all_not_null, too_wide
from pricewatch.operators.joins import lookup
from pricewatch.operators.sync import is_live, compute_sync_changes
from pricewatch.plans.prices.sync import PRICE_RULES, get_latest_snapshot
from pricewatch.schemas import CITY_KEY, ITEM_KEY, PRICE_WIDTHS
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize


def audit_live_prices(table: DataFrame) -> DataFrame:
    """Return one row per live price and failed check.

    A row is ``'incomplete'`` if its item key contains a null, so no sync will ever delete it, and ``'superseded'``
    if its item has a newer live row. It may also have a ``'bad_price'`` or be ``'too_wide'`` for the warehouse.
    """
    live_prices = table.filter(is_live())
    by_item = live_prices.filter(all_not_null(ITEM_KEY)).groupBy(*ITEM_KEY)
    duplicates = by_item.agg(
        F.max("price_id").alias("newest_id"), count("*").alias("n_live")
    ).filter("n_live > 1")
    violations = array(
        when(~all_not_null(ITEM_KEY), "incomplete"),
        when(col("price_id") < col("newest_id"), "superseded"),
        when(~is_finite_positive(col("price")).eqNullSafe(True), "bad_price"),
        when(too_wide(PRICE_WIDTHS), "too_wide"),
    )
    return (
        lookup(live_prices, duplicates, ITEM_KEY)
        .select("price_id", explode(violations).alias("problem"))
        .dropna()
    )


def price_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check live prices for null keys, duplicates, invalid prices and text that exceeds its column width."""
    return audit_live_prices(read_table(spark, data_dir, "price_table"))


def preview_sync_counts(
    table: DataFrame, snapshot: DataFrame, country: str
) -> DataFrame:
    """Count each city's live rows and the rows that a sync with the snapshot would delete and insert."""
    changes = compute_sync_changes(
        table,
        snapshot,
        PRICE_RULES,
        col("country") == country,
        AUDIT_TIME,
        allow_empty=True,
    )
    change_types = changes.select(
        *CITY_KEY, when(is_live(), "inserted").otherwise("deleted").alias("fate")
    )
    by_city = change_types.union(
        table.filter(is_live()).select(*CITY_KEY, lit("live"))
    ).groupBy(*CITY_KEY)
    return by_city.agg(
        expr("count_if(fate = 'live') AS n_live"),
        expr("count_if(fate = 'deleted') AS n_deleted"),
        expr("count_if(fate = 'inserted') AS n_inserted"),
    )


def price_sync_preview(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Dry-run the price sync and count deletes and inserts per city, to catch mass deletions in advance."""
    snapshot = materialize(
        get_latest_snapshot(read_table(spark, data_dir, "price_staging"))
    )
    return preview_sync_counts(
        read_table(spark, data_dir, "price_table"), snapshot, country
    )
