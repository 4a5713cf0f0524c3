"""Array expressions that process the elements of a single page without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)


def get_element(values: Column, index: int) -> Column:
    """Return the element at a Python-style index (0 is the first, -1 the last), or null if out of bounds."""
    return get(values, index) if index >= 0 else try_element_at(values, lit(index))


def drop_first(values: Column) -> Column:
    return F.filter(values, lambda _, index: index > 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; in lambdas and conditionals Spark would recompute it per use."""
    return transform(array(value), func)[0]


def deduplicate_keep_last(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by key, keeping the last entry at the position of the first occurrence."""

    def deduplicate_sorted(sorted_entries: Column) -> Column:
        def get_run_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_entries,
                lambda x, i: ~x["key"].eqNullSafe(
                    get(sorted_entries, i + offset)["key"]
                ),
            )

        deduplicated = zip_with(
            get_run_boundaries(-1),
            get_run_boundaries(1),
            lambda first, last: struct(
                first["place"].alias("place"), last["entry"].alias("entry")
            ),
        )
        return sort_array(deduplicated)["entry"]

    indexed = transform(
        entries,
        lambda entry, i: struct(
            entry[key].alias("key"), i.alias("place"), entry.alias("entry")
        ),
    )
    has_duplicates = array_size(array_distinct(entries[key])) < array_size(entries)
    return when(
        has_duplicates, evaluate_once(sort_array(indexed), deduplicate_sorted)
    ).otherwise(entries)
