"""Price comparisons across cities and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    grouping,
    lit,
    max_by,
    when,
)

from pricewatch.operators.dedup import get_top_n_by_key
from pricewatch.operators.joins import lookup
from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.operators.sequences import scaled_shuffle_partitions
from pricewatch.operators.sync import is_live
from pricewatch.plans.prices.cleaning import (
    daily_clean_prices,
    has_valid_price,
    pack_weekly_prices,
    explode_weekly_prices,
)
from pricewatch.schemas import ITEM_KEY, COUNTRY_PRODUCT_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize

COUNTRY_DAY_KEY = ("run_date", "country")


def compute_price_rollup(daily_prices: DataFrame) -> DataFrame:
    """Compute daily price statistics at the city-category, city, category and country levels.

    Within a city each price belongs to a distinct product, and across cities prices are pre-aggregated by product.
    No level therefore needs a distinct count, and only the aggregates are expanded into grouping sets.
    """

    def summarize(*columns: str) -> DataFrame:
        return daily_prices.groupBy(*COUNTRY_DAY_KEY, *columns).agg(
            count("*").alias("n"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("price").alias("total"),
        )

    def roll_up(summaries: DataFrame, level: str, subtotal_level: str) -> DataFrame:
        subtotal_key = [*COUNTRY_DAY_KEY, "city_code"]
        detail_key = [*COUNTRY_DAY_KEY, "city_code", "category_code"]
        return summaries.groupingSets([detail_key, subtotal_key], *detail_key).agg(
            when(grouping("category_code") == 0, level)
            .otherwise(subtotal_level)
            .alias("level"),
            F.sum("n").alias("n_prices"),
            F.sum("products").alias("n_products"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            expr("sum(total) / sum(n) AS mean_price"),
        )

    city_category_stats = summarize("city_code", "category_code").withColumn(
        "products", col("n")
    )
    product_stats = summarize(*PRODUCT_KEY).withColumns(
        {"products": lit(1), "city_code": lit(None).cast("string")}
    )
    rollup = roll_up(city_category_stats, "city_category", "city").union(
        roll_up(product_stats, "category", "country")
    )
    measures = ["n_prices", "n_products", "min_price", "max_price", "mean_price"]
    return rollup.select(
        *COUNTRY_DAY_KEY, "level", "city_code", "category_code", *measures
    )


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's prices by city and category, with subtotals.

    Each group holds only a few prices, so the number of shuffle partitions must scale with the staging table.
    """
    with scaled_shuffle_partitions(read_table(spark, data_dir, "price_staging")):
        return materialize(compute_price_rollup(daily_clean_prices(spark, data_dir)))


def compute_price_dispersion(daily_prices: DataFrame) -> DataFrame:
    """Compute exact price quartiles and range per product and day, for products listed in at least two cities."""
    key = [*COUNTRY_DAY_KEY, *PRODUCT_KEY]
    quartiles = {
        "min_price": 0,
        "p25": 0.25,
        "median_price": 0.5,
        "p75": 0.75,
        "max_price": 1,
    }
    dispersion = exact_quantiles(daily_prices, key, "price", quartiles).filter(
        "n_values > 1"
    )
    return dispersion.selectExpr(
        *key, "n_values AS n_cities", *quartiles, "max_price / min_price AS max_to_min"
    )


def product_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's daily price dispersion across cities."""
    return compute_price_dispersion(daily_clean_prices(spark, data_dir))


def find_cheapest_offers(table: DataFrame, top_n: int) -> DataFrame:
    """Return each product's ``top_n`` cheapest cities by live price, with the count and mean over all its cities."""
    live_prices = table.filter(is_live() & has_valid_price())
    offers = live_prices.groupBy(*ITEM_KEY).agg(
        max_by("price", "price_id").alias("price")
    )
    product_stats = offers.groupBy(*COUNTRY_PRODUCT_KEY).agg(
        count("*").alias("n_cities"), avg("price").alias("mean_price")
    )
    cheapest = get_top_n_by_key(
        offers, COUNTRY_PRODUCT_KEY, ["price", "city_code"], top_n, "place"
    )
    return cheapest.select(*COUNTRY_PRODUCT_KEY, "place", "city_code", "price").join(
        product_stats, list(COUNTRY_PRODUCT_KEY)
    )


def cheapest_cities(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Find the cities with the lowest live prices for each product."""
    return find_cheapest_offers(read_table(spark, data_dir, "price_table"), places)


def compute_basket_costs(daily_prices: DataFrame, basket_size: int) -> DataFrame:
    """Compute the cost per city and day of a basket of the country's most frequently priced products.

    Missing prices are imputed with that day's national median. A product with no price in any city that day is excluded.
    """
    product_counts = daily_prices.groupBy(*COUNTRY_PRODUCT_KEY).count()
    basket = get_top_n_by_key(
        product_counts, ["country"], [desc("count"), *PRODUCT_KEY], basket_size, "slot"
    ).drop("count")
    basket_prices = lookup(
        daily_prices, materialize(basket), COUNTRY_PRODUCT_KEY, "inner"
    )
    # Both maps are bounded by the basket size. The collect_list aggregation sorts its input, so pass it only basket prices.
    local_price_map = expr(
        "map_from_entries(collect_list(struct(slot, price))) AS local"
    )
    city_day_key = [*COUNTRY_DAY_KEY, "city_code"]
    city_baskets = lookup(
        daily_prices.select(city_day_key).distinct(),
        basket_prices.groupBy(city_day_key).agg(local_price_map),
        city_day_key,
    )
    city_baskets = materialize(
        city_baskets.withColumn("local", coalesce("local", create_map()))
    )
    local_prices = city_baskets.select(
        *COUNTRY_DAY_KEY, explode("local").alias("slot", "price")
    )
    medians = (
        exact_quantiles(
            local_prices, [*COUNTRY_DAY_KEY, "slot"], "price", {"median": 0.5}
        )
        .groupBy(*COUNTRY_DAY_KEY)
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(slot, median)))) AS national"
            )
        )
    )

    costs = "map_values(transform_values(national, (slot, median) -> coalesce(local[slot], median)))"
    return lookup(city_baskets, medians, COUNTRY_DAY_KEY).selectExpr(
        *COUNTRY_DAY_KEY,
        "city_code",
        "size(local) AS n_local",
        "nvl2(national, size(national) - size(local), 0) AS n_filled",
        f"aggregate({costs}, 0D, (total, cost) -> total + cost) AS basket_cost",
    )


def city_basket_cost(
    spark: SparkSession, data_dir: str, basket_size: int = 20
) -> DataFrame:
    """Compute the daily cost of a common basket of staples in each city."""
    weekly_prices = materialize(
        pack_weekly_prices(read_table(spark, data_dir, "price_staging"))
    )
    return compute_basket_costs(explode_weekly_prices(weekly_prices), basket_size)
