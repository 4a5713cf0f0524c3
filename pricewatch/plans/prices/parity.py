"""Purchasing power parity between countries, compared with official exchange rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, try_divide

from pricewatch.defaults import HOME_COUNTRY
from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.plans.prices.cleaning import clean_prices
from pricewatch.plans.prices.dollars import join_dollar_rates
from pricewatch.schemas import COUNTRY_PRODUCT_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize


def compute_parities(
    staging: DataFrame, history: DataFrame, base_country: str
) -> DataFrame:
    """Compute each country's daily parity: the geometric mean of shared products' median price ratios to the base country.

    ``price_level`` is the parity divided by the ``market_rate`` between the two currencies; above 1, the country
    is more expensive than the base. Both columns are null on days when either country has no official rate.
    """
    country_day_key = ["run_date", "country"]
    medians = exact_quantiles(
        clean_prices(staging),
        ["run_date", *COUNTRY_PRODUCT_KEY],
        "price",
        {"median": 0.5},
    )
    country_prices = materialize(medians.drop("n_values"))
    is_base = col("country") == base_country
    base_prices = country_prices.filter(is_base).selectExpr(
        "run_date", *PRODUCT_KEY, "median AS base_median"
    )
    grouped = (
        country_prices.filter(~is_base)
        .join(base_prices, ["run_date", *PRODUCT_KEY])
        .groupBy(country_day_key)
    )
    parities = grouped.agg(
        count("*").alias("n_products"),
        expr("exp(avg(ln(median) - ln(base_median))) AS parity"),
    )

    country_days = country_prices.selectExpr("country", "run_date AS day").distinct()
    rates = materialize(
        join_dollar_rates(country_days, history).withColumnRenamed("day", "run_date")
    )
    base_rates = rates.filter(is_base).selectExpr("run_date", "rate AS base_rate")
    return (
        parities.join(rates, country_day_key, "left")
        .join(base_rates, "run_date", "left")
        .selectExpr(
            *country_day_key, "n_products", "parity", "rate / base_rate AS market_rate"
        )
        .withColumn("price_level", try_divide("parity", "market_rate"))
    )


def purchasing_power_parity(
    spark: SparkSession, data_dir: str, base_country: str = HOME_COUNTRY
) -> DataFrame:
    """Compute each country's relative price level by comparing prices of the same products with exchange rates."""
    staging = read_table(spark, data_dir, "price_staging")
    history = read_table(spark, data_dir, "fx_history")
    return compute_parities(staging, history, base_country)
