"""Detect inverted or incorrectly scaled quotes before they are merged into the rate history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    least,
    lit,
    sort_array,
    when,
)

from pricewatch.plans.rates.observations import get_clean_quotes
from pricewatch.schemas import SERIES_KEY
from pricewatch.sources.tables import read_table

# Maps each known error type to the SQL expression that corrects it.
REPAIR_EXPRESSIONS = {
    "inverted": "1 / value",
    "hundredfold": "value / 100",
    "hundredth": "value * 100",
}
_WINDOW_RADIUS = 3


def find_suspect_quotes(quotes: DataFrame, factor: float) -> DataFrame:
    """Return quotes that deviate from ``usual_value``, the centred seven-quote median, by a ratio above ``factor``.

    ``slip`` names the repair that comes closest to the median. If its deviation still exceeds ``factor``, ``slip``
    is ``'unexplained'`` and ``repaired_value`` is null. A sustained level shift moves the median and is not flagged.
    Series with fewer than three quotes are skipped because the outlier cannot be identified.
    """
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("source_date")
        .rowsBetween(-_WINDOW_RADIUS, _WINDOW_RADIUS)
    )
    windowed = quotes.withColumn(
        "nearby", sort_array(collect_list("value").over(window))
    ).filter("size(nearby) > 2")
    with_median = windowed.withColumn(
        "usual_value", expr("nearby[(size(nearby) - 1) div 2]")
    ).drop("nearby")

    def build_deviation_sql(value_sql: str) -> str:
        return f"exp(abs(ln({value_sql}) - ln(usual_value)))"

    candidates = [
        f"struct({build_deviation_sql(repair_sql)} AS off, '{error_type}' AS slip, {repair_sql} AS value)"
        for error_type, repair_sql in REPAIR_EXPRESSIONS.items()
    ]
    best_candidate = least(*map(expr, candidates))
    repair = when(best_candidate["off"] <= factor, best_candidate)
    return with_median.filter(expr(build_deviation_sql("value")) > factor).withColumns(
        {
            "slip": coalesce(repair["slip"], lit("unexplained")),
            "repaired_value": repair["value"],
        }
    )


def fx_suspect_quotes(
    spark: SparkSession, data_dir: str, factor: float = 1.25
) -> DataFrame:
    """Find outlier quotes and propose corrected values for those that are inverted or incorrectly scaled."""
    return find_suspect_quotes(
        get_clean_quotes(read_table(spark, data_dir, "fx_observations")), factor
    )
