"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key as sorted by ``order_by`` (nulls first), plus any additional group aggregates.

    Uses an aggregation instead of a window, so skewed keys are partially aggregated before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    grouped = rows.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def get_top_n_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a small rank limit in each input partition first, so only ``n`` rows per key and partition
    are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_mode_by_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the column's most frequent non-null value per key (the smallest on a tie), or null if there is none.

    Counting first keeps one value per key in memory, whereas Spark's ``mode`` keeps all distinct values.
    """
    counts = rows.groupBy(*keys, column).agg(count(column).alias("_count"))
    return counts.groupBy(*keys).agg(
        min_by(column, struct(-col("_count"), column)).alias(column)
    )
