"""Skew-resistant window functions over ordered groups of any size.

A Spark window sorts each group in one task, which fails when one series holds a third of a table.
``GroupOrder`` splits skewed groups into slices of consecutive rows, runs the window within each slice, and
runs it again over one summary row per slice to carry values across slice boundaries. The result is identical
to that of a plain window, and only the plain window runs when no group is skewed.

Groups with at most one row per calendar day are small by construction and can use a plain window.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log2,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from pricewatch.operators.joins import lookup
from pricewatch.sources.workspace import materialize, settings

ROWS_PER_SLICE_SETTING = "spark.pricewatch.rowsPerSlice"
_ROWS_PER_SLICE = 100_000
_PROBES_PER_SLICE = 16
_SLICES_PER_TASK = 8
# Branching factor of the boundary search tree, which caps how many boundaries are joined to a row at once.
_BRANCHES = 64


class WindowMeasure(NamedTuple):
    """A window function that can be computed slice by slice."""

    value: Column
    # Applied to the rows of a slice, and then to the slices of a group.
    over: Callable[[Column, WindowSpec], Column]
    # Reduces a slice to one value, given the value and the sort key of its rows.
    summarize: Callable[[Column, Column], Column]
    # Combines the within-slice result with the cross-slice result, which is null in an unsplit group.
    merge: Callable[[Column, Column], Column]


def previous(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value (lag); null for the first row."""
    return WindowMeasure(
        array(column),
        lambda value, window: lag(value).over(window),
        max_by,
        _merge_neighbours,
    )


def lead_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's value (lead); null for the last row."""
    return WindowMeasure(
        array(column),
        lambda value, window: lead(value).over(window),
        min_by,
        _merge_neighbours,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows; null for the first row."""
    return _running_measure(F.max, value, -1, greatest)


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows; 0 for the first row."""
    return _running_measure(F.sum, value, -1, _merge_sums)


def count_before() -> WindowMeasure:
    """Return a measure for the row's zero-based index within its group."""
    return sum_before(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return _running_measure(F.sum, value, Window.unboundedFollowing, _merge_group_total)


def _running_measure(
    aggregate: Callable, value: Column, frame_end: int, merge: Callable
) -> WindowMeasure:
    def over(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowMeasure(value, over, lambda column, _: aggregate(column), merge)


def _merge_neighbours(inside: Column, outside: Column) -> Column:
    """Merge lag or lead results, wrapped in one-element arrays to distinguish a null value from a missing row."""
    return coalesce(inside, outside)[0]


def _merge_sums(inside: Column, outside: Column) -> Column:
    return coalesce(inside, lit(0)) + coalesce(outside, lit(0))


def _merge_group_total(inside: Column, outside: Column) -> Column:
    """Prefer the cross-slice total, which already includes the row's own slice."""
    return coalesce(outside, inside, lit(0))


class GroupSplit(NamedTuple):
    """Rows of regular groups (``short``), rows of skewed groups (``long``, or None), and a suggested task count."""

    short: DataFrame
    long: DataFrame | None
    tasks: int


def split_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> GroupSplit:
    """Separate the groups that are larger than a slice, so that the others can be shuffled whole.

    Map-side aggregation holds every key of an input split in memory, and gains little when groups are small.
    Repartitioning into ``tasks`` partitions first keeps memory per task constant however large the table is. Sizes
    are estimated by random sampling, which only affects which path a group takes. ``rows`` is read more than once.
    """
    rows_per_slice, samples_per_slice = _slice_size(rows)
    fraction = samples_per_slice / rows_per_slice
    sizes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_size"))
    )
    n_samples, max_size = (
        value or 0 for value in sizes.agg(F.sum("_size"), F.max("_size")).first()
    )
    rows_per_task = _SLICES_PER_TASK * _ROWS_PER_SLICE
    n_tasks = max(
        int(n_samples / fraction / rows_per_task) + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if max_size <= samples_per_slice:
        return GroupSplit(rows, None, n_tasks)
    hot_keys = materialize(sizes.filter(col("_size") > samples_per_slice).drop("_size"))
    return GroupSplit(
        lookup(rows, hot_keys, keys, "left_anti"),
        lookup(rows, hot_keys, keys, "left_semi"),
        n_tasks,
    )


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that raises the shuffle partition count as needed for the size of ``rows``.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation. ``rows`` is
    counted, so it should be a scan.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    n_tasks = rows.count() // (_SLICES_PER_TASK * _ROWS_PER_SLICE) + 1
    return settings(spark, {conf_key: str(max(n_tasks, int(spark.conf.get(conf_key))))})


def _slice_size(rows: DataFrame) -> tuple[int, int]:
    """Return the number of rows and the number of samples per slice."""
    rows_per_slice = int(
        rows.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(_ROWS_PER_SLICE))
    )
    return rows_per_slice, min(_PROBES_PER_SLICE, rows_per_slice)


class GroupOrder:
    """The ordering of rows within their groups. The sort key must be unique within a group."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        """Sample ``rows`` to detect skewed groups; ``scan`` then accepts these rows or any subset of them."""
        self._keys = list(keys)
        self._order = list(order_by)
        self._cuts, self._most_cuts = self._choose_cuts(rows)

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to every row."""
        if self._cuts is None:
            return self._finish(
                rows, self._keys, measures, dict.fromkeys(measures, lit(None))
            )

        slice_keys = [*self._keys, "_slice"]
        sliced = materialize(self._with_slices(rows))
        sort_key = struct(*self._order)
        summaries = (
            sliced.filter("_slice IS NOT NULL")
            .groupBy(slice_keys)
            .agg(
                *(
                    spec.summarize(spec.value, sort_key).alias(name)
                    for name, spec in measures.items()
                )
            )
        )
        by_slice = Window.partitionBy(self._keys).orderBy("_slice")
        carries = summaries.select(
            *slice_keys,
            *(
                spec.over(col(name), by_slice).alias(f"_carry_{name}")
                for name, spec in measures.items()
            ),
        )
        carry_cols = {name: col(f"_carry_{name}") for name in measures}
        result = self._finish(
            lookup(sliced, carries, slice_keys), slice_keys, measures, carry_cols
        )
        return result.drop("_slice", *(f"_carry_{name}" for name in measures))

    def _finish(
        self,
        rows: DataFrame,
        keys: list[str],
        measures: dict[str, WindowMeasure],
        carry_cols: dict[str, Column],
    ) -> DataFrame:
        window = Window.partitionBy(keys).orderBy(self._order)
        return rows.withColumns(
            {
                name: spec.merge(spec.over(spec.value, window), carry_cols[name])
                for name, spec in measures.items()
            }
        )

    def _choose_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int]:
        """Return the numbered slice boundaries (None if no group is skewed) and their maximum count per group.

        Like Spark's range partitioner, this samples the rows at random. The sample only affects how evenly
        the work is distributed: any choice of boundaries gives the same result.
        """
        rows_per_slice, samples_per_slice = _slice_size(rows)
        sort_keys = rows.select(*self._keys, struct(*self._order).alias("_position"))
        sample = sort_keys.sample(samples_per_slice / rows_per_slice, seed=0)
        sizes = sample.groupBy(self._keys).agg(count("*").alias("_size"))
        max_size = sizes.agg(F.max("_size")).first()[0] or 0
        if max_size <= samples_per_slice:
            return None, 0
        ranked = sample.withColumn(
            "_place",
            row_number().over(Window.partitionBy(self._keys).orderBy("_position")),
        )
        boundaries = ranked.filter(col("_place") % samples_per_slice == 0)
        numbered = boundaries.select(
            *self._keys, "_position", expr(f"_place DIV {samples_per_slice} AS _number")
        )
        return materialize(numbered), max_size // samples_per_slice

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries preceding a row in its group, using a top-down tree search.

        It is null in an unsplit group.
        """
        strides = [1]
        while strides[0] * _BRANCHES <= self._most_cuts:
            strides.insert(0, strides[0] * _BRANCHES)
        rows = rows.withColumn("_slice", lit(None).cast("bigint"))
        for stride in strides:
            span = stride * _BRANCHES
            nodes = (
                self._cuts.filter(f"_number % {stride} = 0 AND _number % {span} != 0")
                .groupBy(*self._keys, expr(f"_number DIV {span} AS _node"))
                .agg(sort_array(collect_list("_position")).alias("_cuts"))
            )
            with_node = rows.withColumn(
                "_node", expr(f"coalesce(_slice, 0) DIV {span}")
            )
            slice_id = coalesce("_slice", lit(0)) + stride * self._cuts_before()
            rows = lookup(with_node, nodes, [*self._keys, "_node"]).withColumn(
                "_slice", coalesce(slice_id, "_slice")
            )
            rows = rows.drop("_node", "_cuts")
        return rows

    def _cuts_before(self) -> Column:
        """Count the boundaries in ``_cuts`` that precede a row, using binary search; null if ``_cuts`` is null."""
        sort_key = struct(*self._order)

        def advance_search(acc: Column, exponent: Column) -> Column:
            candidate = acc + F.pow(2, exponent).cast("int")
            return when(
                try_element_at("_cuts", candidate) < sort_key, candidate
            ).otherwise(acc)

        exponents = sequence(log2(size("_cuts")).cast("int"), lit(0))
        return when(
            col("_cuts").isNotNull(), F.aggregate(exponents, lit(0), advance_search)
        )
