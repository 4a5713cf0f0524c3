"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from pricewatch.operators.sequences import GroupOrder, group_sum, sum_before
from pricewatch.sources.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    frequency_col: str | None = None,
) -> DataFrame:
    """Return one row per key with ``n_values`` and the named quantiles of its non-null values.

    Quantile q is at index q * (n - 1) of the sorted values, linearly interpolated between neighbours. Each row
    counts once, or is weighted by ``frequency_col`` if given.

    Spark's ``percentile`` keeps all distinct values of a group in one task's memory. Here they are counted,
    ranked slice by slice, and only the two adjacent to each quantile's index are kept.
    """
    count = F.sum(frequency_col) if frequency_col else F.count("*")
    counts = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count.alias("_count"))
    )
    ranked = GroupOrder(counts, keys, [value_col]).scan(
        counts, _before=sum_before(col("_count")), n_values=group_sum(col("_count"))
    )

    def value_at(index: Column) -> Column:
        return F.max(when(col("_before") <= index, col(value_col)))

    def quantile(probability: float) -> Column:
        index = (col("n_values") - 1) * float(probability)
        low = value_at(floor(index))
        high = value_at(ceil(index))
        weight = index - floor(index)
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked.groupBy(*keys, "n_values").agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )
