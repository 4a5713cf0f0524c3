"""Price summaries: sketches, frequent price points and an audit sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from pricewatch.functions.numeric import is_finite
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.dedup import get_top_n_by_key
from pricewatch.operators.joins import lookup
from pricewatch.operators.sync import is_live
from pricewatch.plans.prices.cleaning import daily_clean_prices
from pricewatch.schemas import CITY_KEY, ITEM_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import KeyedTable
from pricewatch.sources.workspace import generate_folder_path

# 2**14 registers give a standard error of 0.8 %.
_SKETCH_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def build_daily_sketches(staging: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct ``products`` and ``items`` per country and day."""
    by_country_day = staging.filter(all_not_null(ITEM_KEY)).groupBy(
        "country", "run_date"
    )
    return by_country_day.agg(
        hll_sketch_agg(xxhash64(*PRODUCT_KEY), _SKETCH_PRECISION).alias("products"),
        hll_sketch_agg(xxhash64(*ITEM_KEY), _SKETCH_PRECISION).alias("items"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct counts per day, per week (starting Monday) and overall."""
    periods = "stack(3, 'day', run_date, 'week', trunc(run_date, 'week'), 'all', NULL) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods)
        .groupBy("country", "grain", "period_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("products")).alias("n_products"),
            hll_sketch_estimate(hll_union_agg("items")).alias("n_items"),
        )
    )


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sketches per country and day, then estimate distinct products and items from all stored sketches."""
    output_dir = output_dir or generate_folder_path(spark, "product-sketches")
    sketches = KeyedTable(spark, f"{output_dir}/sketches", ["country", "run_date"])
    sketches.upsert(build_daily_sketches(read_table(spark, data_dir, "price_staging")))
    return estimate_distinct_counts(sketches.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per country and category across all cities and days."""
    estimates = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_category = daily_clean_prices(spark, data_dir).groupBy(
        "country", "category_code"
    )
    return by_category.agg(
        count("*").alias("n_prices"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_price_points(staging: DataFrame, min_share: float) -> DataFrame:
    """Return the prices that account for at least ``min_share`` of their country's finite prices.

    Counts are partially aggregated before the shuffle and prices repeat often, so exact counts cost no more than a sketch.
    """
    finite_prices = staging.filter(is_finite(col("price")))
    counts = finite_prices.groupBy("country", "price").agg(
        count("*").alias("n_estimate")
    )
    totals = counts.groupBy("country").agg(F.sum("n_estimate").alias("n_total"))
    return lookup(counts, totals, ["country"], "inner").filter(
        expr("n_estimate / n_total") >= min_share
    )


def frequent_price_points(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find each country's most frequent price points, which reveal pricing patterns and placeholder prices."""
    return find_price_points(read_table(spark, data_dir, "price_staging"), min_share)


def sample_for_audit(prices: DataFrame, per_city: int, seed: int) -> DataFrame:
    """Sample each city's live rows uniformly; ``weight`` is the number of rows each sampled row represents.

    Rows are ranked by a seeded hash of their id, so the sample is independent of input order and partitioning.
    """
    population = prices.filter(is_live() & all_not_null(CITY_KEY)).select(
        *CITY_KEY, "price_id"
    )
    city_counts = population.groupBy(*CITY_KEY).agg(count("*").alias("n_population"))
    sample = get_top_n_by_key(
        population,
        CITY_KEY,
        [xxhash64(lit(seed), "price_id"), "price_id"],
        per_city,
        "draw_no",
    )
    weight = col("n_population") / least("n_population", lit(per_city))
    return sample.join(city_counts, list(CITY_KEY)).select(
        *CITY_KEY, "draw_no", "price_id", "n_population", weight.alias("weight")
    )


def price_audit_sample(
    spark: SparkSession, data_dir: str, per_city: int = 5, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of live prices, stratified by city, for manual review."""
    return sample_for_audit(read_table(spark, data_dir, "price_table"), per_city, seed)
