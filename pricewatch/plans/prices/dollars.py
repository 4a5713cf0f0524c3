"""Conversion of retail prices to USD at each country's official exchange rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, explode, expr

from pricewatch.functions.dates import date_range
from pricewatch.functions.numeric import is_finite_positive
from pricewatch.operators.joins import semi_join, lookup
from pricewatch.plans.prices.cleaning import clean_prices
from pricewatch.plans.rates.daily import latest_version_start, get_official_dollar_rates
from pricewatch.schemas import ITEM_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize


def join_dollar_rates(country_days: DataFrame, fx_history: DataFrame) -> DataFrame:
    """Inner join the USD ``rate`` on ``(country, day)``. Daily rates are expanded only for the input's countries."""
    versions = semi_join(fx_history, country_days, ["country"])
    rates = get_official_dollar_rates(
        versions, "country", country_days.agg(F.max("day")).scalar()
    )
    return country_days.join(rates, ["country", "day"])


def convert_prices(staging: DataFrame, fx_history: DataFrame) -> DataFrame:
    """Convert each clean price to USD at the rate effective on its run date; missing rates are not forward-filled."""
    country_days = materialize(
        staging.selectExpr("country", "run_date AS day").distinct()
    )
    rates = materialize(
        join_dollar_rates(country_days, fx_history).withColumnRenamed("day", "run_date")
    )
    prices_with_rates = lookup(clean_prices(staging), rates, ["country", "run_date"])
    return prices_with_rates.selectExpr(
        "run_date", *ITEM_KEY, "price", "rate", "price / rate AS price_usd"
    )


def prices_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every observed retail price to USD at that day's official rate."""
    return convert_prices(
        read_table(spark, data_dir, "price_staging"),
        read_table(spark, data_dir, "fx_history"),
    )


def convert_price_versions(table: DataFrame, fx_history: DataFrame) -> DataFrame:
    """Compute each price version's mean, min and max USD value over its validity period, skipping days without a rate.

    Rates are aggregated once per distinct country and validity period, as there are far fewer of these than prices.
    """
    period_key = ["country", "first_day", "last_day"]
    history_end = latest_version_start(fx_history)
    last_day = coalesce(date_sub(col("deleted_at").cast("date"), 1), history_end)
    versions = table.filter(is_finite_positive(col("price")))
    versions = versions.withColumns(
        {"first_day": col("created_at").cast("date"), "last_day": last_day}
    )
    days = explode(date_range(col("first_day"), col("last_day")))
    period_days = materialize(versions.select(period_key).distinct()).withColumn(
        "day", days
    )
    rate_stats = (
        join_dollar_rates(period_days, fx_history)
        .groupBy(period_key)
        .agg(
            count("*").cast("int").alias("n_days"),
            expr("avg(1 / rate) AS mean_dollars"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
        )
    )
    return lookup(versions, materialize(rate_stats), period_key).selectExpr(
        "price_id",
        "coalesce(n_days, 0) AS n_days",
        "price * mean_dollars AS mean_usd",
        "price / high_rate AS min_usd",
        "price / low_rate AS max_usd",
    )


def price_versions_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored price version to USD over its full validity period."""
    return convert_price_versions(
        read_table(spark, data_dir, "price_table"),
        read_table(spark, data_dir, "fx_history"),
    )
