"""City-level comparisons: price levels and assortment similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, struct

from pricewatch.operators.components import with_components
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.fixed_effects import group_effects
from pricewatch.operators.joins import lookup, salted_lookup
from pricewatch.operators.set_similarity import find_similar_sets
from pricewatch.operators.sync import is_live
from pricewatch.plans.prices.cleaning import compute_median_prices
from pricewatch.schemas import CITY_KEY, ITEM_KEY, COUNTRY_PRODUCT_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize


def compute_price_levels(item_prices: DataFrame) -> DataFrame:
    """Compute each city's price level relative to its country's largest city, given one ``price`` per item.

    Uses the country-product-dummy method: log prices are decomposed into city and product fixed effects, so
    cities with different assortments can be compared. The level is null for a city that is not connected to
    the base city through shared products, either directly or transitively.
    """
    cities = item_prices.groupBy(*CITY_KEY).agg(count("*").alias("n_items"))
    cities = materialize(cities.withColumn("node", monotonically_increasing_id()))
    listings = salted_lookup(item_prices, cities, CITY_KEY, PRODUCT_KEY, "inner")
    products = listings.groupBy(*COUNTRY_PRODUCT_KEY).agg(
        F.min("node").alias("first_city")
    )
    products = materialize(products.withColumn("member", monotonically_increasing_id()))
    listings = salted_lookup(listings, products, COUNTRY_PRODUCT_KEY, ["node"], "inner")
    listings = materialize(
        listings.selectExpr("node AS group", "member", "ln(price) AS y", "first_city")
    )

    effects = group_effects(listings.drop("first_city")).withColumnRenamed(
        "group", "node"
    )
    city_components = with_components(
        cities, listings.selectExpr("group AS a", "first_city AS b")
    )
    fitted = city_components.join(effects, "node", "left").fillna({"effect": 0.0})
    base_city = expr(
        "min_by(struct(component, effect), struct(-n_items, city_code)) AS base"
    )
    return lookup(
        fitted, fitted.groupBy("country").agg(base_city), ["country"]
    ).selectExpr(
        *CITY_KEY,
        "n_items",
        "if(component = base.component, exp(effect - base.effect), NULL) AS price_level"
    )


def city_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's price level, controlling for differences in assortment."""
    return compute_price_levels(
        materialize(compute_median_prices(read_table(spark, data_dir, "price_staging")))
    )


def find_similar_assortments(
    table: DataFrame, min_similarity: float, min_products: int
) -> DataFrame:
    """Return same-country city pairs whose live products have a Jaccard similarity of at least ``min_similarity``."""
    live_items = (
        table.filter(is_live() & all_not_null(ITEM_KEY)).select(*ITEM_KEY).distinct()
    )
    members = live_items.select(
        "country",
        col("city_code").alias("set_id"),
        struct(*PRODUCT_KEY).alias("member"),
    )
    pairs = find_similar_sets(members, ["country"], min_similarity, min_products)
    return pairs.withColumnsRenamed({"set_a": "city_a", "set_b": "city_b"})


def similar_city_assortments(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    min_products: int = 10,
) -> DataFrame:
    """Find cities that list nearly the same products: comparable markets, or pages served for the wrong city."""
    return find_similar_assortments(
        read_table(spark, data_dir, "price_table"), min_similarity, min_products
    )
