"""Market statistics for published quotes: consensus across sources and rolling volatility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lag, log, sqrt, when

from pricewatch.defaults import OFFICIAL_SOURCE
from pricewatch.operators.joins import lookup
from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.plans.rates.observations import get_clean_quotes
from pricewatch.schemas import PAIR_KEY, SERIES_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize


def compute_source_consensus(quotes: DataFrame, tolerance: float) -> DataFrame:
    """Compute the median quote, the range and the number of sources outside ``tolerance`` per pair and day."""
    key = [*PAIR_KEY, "source_date"]
    value = col("value")
    consensus = col("consensus")
    is_outlier = (value > (1 + tolerance) * consensus) | (
        value < (1 - tolerance) * consensus
    )
    medians = exact_quantiles(quotes, key, "value", {"consensus": 0.5})
    return (
        lookup(quotes, medians, key, "inner")
        .groupBy(key)
        .agg(
            count("*").alias("n_sources"),
            F.max(consensus).alias("consensus"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count_if(is_outlier).alias("n_far"),
            F.max(when(col("source") == OFFICIAL_SOURCE, value)).alias("official"),
        )
    )


def fx_source_consensus(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Compare all sources of a currency pair each day: consensus, spread and outlier count."""
    return compute_source_consensus(
        materialize(get_clean_quotes(read_table(spark, data_dir, "fx_observations"))),
        tolerance,
    )


def compute_rolling_volatility(quotes: DataFrame, n_returns: int) -> DataFrame:
    """Add each quote's log return and the RMS of the last ``n_returns`` returns (null until the window is full)."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("source_date")
    rolling_window = series_window.rowsBetween(1 - n_returns, Window.currentRow)
    returns = quotes.withColumn(
        "log_return", log(col("value") / lag("value").over(series_window))
    )
    mean_square = avg(expr("log_return * log_return")).over(rolling_window)
    is_window_full = count("log_return").over(rolling_window) == n_returns
    return returns.withColumn("volatility", when(is_window_full, sqrt(mean_square)))


def fx_rolling_volatility(
    spark: SparkSession, data_dir: str, n_returns: int = 20
) -> DataFrame:
    """Compute quote-to-quote log returns and rolling volatility for each series."""
    return compute_rolling_volatility(
        get_clean_quotes(read_table(spark, data_dir, "fx_observations")), n_returns
    )
