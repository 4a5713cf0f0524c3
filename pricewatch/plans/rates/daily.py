"""Expand the rate history into daily rates and derive calendars, monthly aggregates and cross rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    lead,
    least,
    max_by,
    min_by,
    struct,
    trunc,
)

from pricewatch.defaults import USD_CURRENCY, HOME_CURRENCIES, OFFICIAL_SOURCE
from pricewatch.functions.dates import date_range
from pricewatch.functions.numeric import is_finite_positive
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.joins import lookup
from pricewatch.schemas import SERIES_KEY
from pricewatch.sources.tables import read_table


def filter_valid_versions(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return non-deleted versions with non-null key columns, a start date and a finite positive value."""
    is_valid = all_not_null([*key, "since"]) & is_finite_positive(col("value"))
    return history.filter(col("deleted_at").isNull() & is_valid)


def latest_version_start(versions: DataFrame) -> Column:
    """Return the latest version start date, the last day the history is known to cover, as a scalar subquery."""
    return versions.agg(F.max("since")).scalar()


def expand_daily_rates(
    versions: DataFrame, key: Sequence[str], last_day: Column
) -> DataFrame:
    """Expand versions into one ``value`` per key and covered ``day``, up to and including ``last_day``.

    Overlaps resolve to the version with the latest start date, then the highest ID. Partial aggregation resolves
    them before the shuffle, so each task shuffles at most one row per key and day.
    """
    intervals = versions.withColumn("last_day", last_day).filter("since <= last_day")
    days = date_range(col("since"), least(date_sub("until", 1), col("last_day")))
    latest_value = max_by("value", struct("since", "version_id")).alias("value")
    return (
        intervals.withColumn("day", explode(days))
        .groupBy(*key, "day")
        .agg(latest_value)
    )


def get_official_dollar_rates(
    history: DataFrame, key: str, last_day: Column
) -> DataFrame:
    """Return the official USD ``rate`` per ``day`` and ``key`` (country or unit)."""
    official = history.filter(
        (col("source") == OFFICIAL_SOURCE) & (col("reference_currency") == USD_CURRENCY)
    )
    return expand_daily_rates(
        filter_valid_versions(official, [key]), [key], last_day
    ).withColumnRenamed("value", "rate")


def build_rate_calendar(history: DataFrame) -> DataFrame:
    """Return one rate per series and day, forward-filling gaps and counting the filled days in ``days_carried``."""
    versions = filter_valid_versions(history, SERIES_KEY)
    last_day = latest_version_start(versions)
    next_day = lead("day").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    rates = expand_daily_rates(versions, SERIES_KEY, last_day).withColumn(
        "before_next", date_sub(next_day, 1)
    )
    with_gap = rates.withColumn(
        "gap", datediff(coalesce("before_next", last_day), "day")
    )
    forward_filled = with_gap.withColumn(
        "days_carried", expr("explode(sequence(0, gap))")
    )
    return forward_filled.selectExpr(
        *SERIES_KEY, "date_add(day, days_carried) AS day", "value", "days_carried"
    )


def fx_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the history into one rate per series and calendar day, forward-filling gaps."""
    return build_rate_calendar(read_table(spark, data_dir, "fx_history"))


def aggregate_monthly_rates(history: DataFrame) -> DataFrame:
    """Compute statistics per series and month over the days that have a rate; gaps are not filled."""
    versions = filter_valid_versions(history, SERIES_KEY)
    rates = expand_daily_rates(versions, SERIES_KEY, latest_version_start(versions))
    return rates.groupBy(*SERIES_KEY, trunc("day", "month").alias("month")).agg(
        count("*").cast("int").alias("n_days"),
        avg("value").alias("mean_rate"),
        min_by("value", "day").alias("open_rate"),
        max_by("value", "day").alias("close_rate"),
        F.min("value").alias("low_rate"),
        F.max("value").alias("high_rate"),
    )


def fx_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' day-weighted monthly mean and its open, close, low and high rates."""
    return aggregate_monthly_rates(read_table(spark, data_dir, "fx_history"))


def compute_cross_rates(
    history: DataFrame, home_currencies: Sequence[str]
) -> DataFrame:
    """Compute units of each USD-quoted currency per unit of each home currency, on days when both have a rate."""
    rates = get_official_dollar_rates(history, "unit", latest_version_start(history))
    # Each day's collected list is bounded: at most one entry per home currency.
    home_rates = (
        rates.filter(col("unit").isin(*home_currencies))
        .groupBy("day")
        .agg(
            expr("collect_list(struct(unit AS home_unit, rate AS home_rate)) AS homes")
        )
    )
    rate_pairs = lookup(rates, home_rates, ["day"], "inner").select(
        "day", "unit", "rate", inline("homes")
    )
    return rate_pairs.filter("unit != home_unit").selectExpr(
        "day", "unit", "home_unit", "rate / home_rate AS rate"
    )


def fx_cross_rates(
    spark: SparkSession, data_dir: str, home_currencies: Sequence[str] = HOME_CURRENCIES
) -> DataFrame:
    """Derive daily cross rates between every USD-quoted currency and the home currencies."""
    return compute_cross_rates(
        read_table(spark, data_dir, "fx_history"), home_currencies
    )
