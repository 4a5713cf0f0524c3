"""One-step-ahead exchange rate forecasts for each series.

Rates are close to a random walk, so the forecast is the last cleaned quote plus a momentum term fitted across
all series. The prediction interval is a quantile of the series' own past errors, shrunk towards the pooled
quantile when its history is short. Outliers are replaced by the rolling median of the last five quotes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
    percentile,
    row_number,
    sort_array,
    when,
)

from pricewatch.functions.numeric import bounded_exp
from pricewatch.plans.models.artifacts import report_scores
from pricewatch.plans.rates.observations import get_clean_quotes
from pricewatch.schemas import SERIES_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path

# A larger change in the log rate is an outlier, such as a quote that is inverted or scaled by 100.
_OUTLIER_THRESHOLD = 0.2
# Weight of the pooled error quantile, as an equivalent number of per-series observations.
_POOLED_WEIGHT = 5
_MIN_QUOTES = 10


def with_forecast_state(quotes: DataFrame) -> DataFrame:
    """Add the forecast inputs to each quote: the outlier-corrected log ``level`` and its latest change, ``move``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("source_date")
    with_recent = quotes.withColumn(
        "recent",
        sort_array(collect_list(log("value")).over(series_window.rowsBetween(-4, 0))),
    )
    median = expr("recent[size(recent) div 2]")
    level = when(F.abs(log("value") - median) > _OUTLIER_THRESHOLD, median).otherwise(
        log("value")
    )
    with_level = with_recent.withColumn("level", level).drop("recent")
    log_return = col("level") - lag("level").over(series_window)
    return with_level.withColumn(
        "move", when(F.abs(log_return) <= _OUTLIER_THRESHOLD, log_return).otherwise(0.0)
    )


def fit_rate_model(training: DataFrame, coverage: float) -> DataFrame:
    """Return ``momentum`` and ``half_width`` per series, fitted on forecast states labelled with ``next_value``."""
    next_log_return = log("next_value") - col("level")
    training = training.withColumn(
        "outcome", when(F.abs(next_log_return) <= _OUTLIER_THRESHOLD, next_log_return)
    )
    slope = "try_divide(sum(move * outcome), sum(move * move))"
    momentum = (
        training.filter("outcome IS NOT NULL").selectExpr(slope).first()[0] or 0.0
    )
    errors = training.withColumn("miss", F.abs(col("outcome") - momentum * col("move")))
    # Rounding to five decimals keeps the cardinality low enough for an exact quantile.
    pooled_quantile = (
        errors.agg(percentile(bround("miss", 5), coverage)).first()[0] or 0.0
    )

    n_errors = count("miss")
    series_quantile = coalesce(percentile("miss", coverage), lit(0.0))
    half_width = (n_errors * series_quantile + _POOLED_WEIGHT * pooled_quantile) / (
        n_errors + _POOLED_WEIGHT
    )
    # A minimum width keeps a constant rate inside its interval despite log/exp rounding error.
    clamped_half_width = greatest(half_width, lit(1e-9))
    return errors.groupBy(*SERIES_KEY).agg(
        lit(momentum).alias("momentum"), clamped_half_width.alias("half_width")
    )


def predict_rates(states: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` next rate and its ``low`` and ``high`` bounds to rows from ``with_forecast_state``."""
    log_forecast = expr("level + momentum * move")
    half_width = col("half_width")
    return states.join(model, list(SERIES_KEY)).withColumns(
        {
            "predicted": bounded_exp(log_forecast),
            "low": bounded_exp(log_forecast - half_width),
            "high": bounded_exp(log_forecast + half_width),
        }
    )


def fx_next_rate_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.9,
) -> DataFrame:
    """Hold out the latest quote of each series with enough history, and forecast it with a prediction interval."""
    output_dir = output_dir or generate_folder_path(spark, "rate-model")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("source_date")
    is_last_step = lead("value", 2).over(series_window).isNull()
    states = with_forecast_state(
        get_clean_quotes(read_table(spark, data_dir, "fx_observations"))
    ).withColumns(
        {
            "next_date": lead("source_date").over(series_window),
            "next_value": lead("value").over(series_window),
            "is_held_out": is_last_step
            & (row_number().over(series_window) + 1 >= _MIN_QUOTES),
        }
    )
    labelled = materialize(states.filter("next_value IS NOT NULL"))
    model = publish_snapshot(
        fit_rate_model(labelled.filter("NOT is_held_out"), coverage),
        f"{output_dir}/model",
    )
    forecasts = predict_rates(labelled.filter("is_held_out"), model).selectExpr(
        *SERIES_KEY,
        "next_date AS source_date",
        "next_value AS actual",
        "value AS previous",
        "predicted",
        "low",
        "high",
    )
    scores = forecasts.selectExpr(
        "count(*) AS n_held_out",
        "avg(least(0.05, abs(ln(predicted) - ln(actual)))) AS capped_error",
        "avg(least(0.05, abs(ln(previous) - ln(actual)))) AS capped_error_of_previous",
        "avg(double(actual BETWEEN low AND high)) AS coverage",
    )
    report_scores(scores, output_dir)
    return forecasts
