"""Global prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from pricewatch.sources.workspace import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, weight: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a column with the sum of ``weight`` over all preceding rows. ``order_by`` must define a total order.

    Rows are range-partitioned, and only one total per partition is collected and broadcast.
    """
    partitioned = materialize(
        materialize(df)
        .repartitionByRange(*order_by)
        .withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(weight).alias("total"))
    offsets = totals.selectExpr(
        "_range", "sum(total) OVER (ORDER BY _range) - total AS _base"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_base") + F.sum(weight).over(running_window) - weight
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, prefix_sum)
        .drop("_range", "_base")
    )
