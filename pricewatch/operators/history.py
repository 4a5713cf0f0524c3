"""Versioned histories (slowly changing dimensions, SCD Type 2).

A version's ``value`` is valid from ``since`` (inclusive) to ``until`` (exclusive). It is current while ``until``
and ``deleted_at`` are both null. An observation is a key with a ``value`` and a ``source_date``. Values are
compared exactly, and a null on either side is not a change. Dates are never compared, so a late-arriving change
produces an interval that ends before it starts.

Current versions are aggregated to one row per key before any join, so stored duplicates never cause fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from pricewatch.functions.dates import utc_time
from pricewatch.operators.conform import all_not_null, insert_by_name
from pricewatch.operators.joins import lookup
from pricewatch.operators.sequences import (
    GroupOrder,
    count_before,
    lead_value,
    group_sum,
    previous,
)
from pricewatch.sources.workspace import materialize


@dataclass(frozen=True)
class HistoryRules:
    """Rules for merging observations into a history.

    A change in one ``key`` closes every current version that shares its ``closing_key``, which is the key
    or a subset of its columns. Versions whose ``source`` is protected or null are never closed.
    """

    key: tuple[str, ...]
    closing_key: tuple[str, ...]
    protected_sources: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not set(self.closing_key) <= set(self.key):
            raise ValueError("The closing key must be a part of the key.")

    def is_protected(self) -> Column:
        return col("source").isNull() | col("source").isin(*self.protected_sources)


def is_current() -> Column:
    return expr("until IS NULL AND deleted_at IS NULL")


def end_day() -> Column:
    """Return ``until`` as days since the epoch, or the maximum integer for an open version."""
    return coalesce(unix_date("until"), lit(2**31 - 1))


def compare_with_current(
    observations: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Compare each observation with the current versions of its key. Keys containing a null never match.

    Adds ``n_current`` (the number of current versions), ``has_value`` (whether any has a value) and ``differs``
    (whether any value differs from the observation's), plus any named ``aggregates`` over those versions.
    """
    current = (
        history.filter(is_current() & all_not_null(key))
        .groupBy(*key)
        .agg(
            count("*").alias("n_current"),
            F.min("value").alias("_low"),
            F.max("value").alias("_high"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    comparison_cols = {
        "n_current": expr("coalesce(n_current, 0)"),
        "has_value": expr("_low IS NOT NULL"),
        "differs": expr("coalesce(value != _low OR value != _high, false)"),
    }
    return (
        lookup(observations, current, key)
        .withColumns(comparison_cols)
        .drop("_low", "_high")
    )


def aggregate_closings(compared: DataFrame, rules: HistoryRules) -> DataFrame:
    """Return the earliest change date and the change count for each closing key that changed."""
    changes = compared.filter("differs").groupBy(*rules.closing_key)
    return changes.agg(
        F.min("source_date").alias("new_until"), count("*").alias("n_changes")
    )


def close_versions(versions: DataFrame, new_until: Column, now: datetime) -> DataFrame:
    """Close each version for which ``new_until`` is not null, and set its ``updated_at``."""
    return versions.withColumns(
        {
            "until": coalesce(new_until, col("until")),
            "updated_at": when(new_until.isNotNull(), utc_time(now)).otherwise(
                col("updated_at")
            ),
        }
    )


def open_versions(observations: DataFrame) -> DataFrame:
    """Convert observations into current versions."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    return observations.withColumns(
        {
            "since": col("source_date"),
            "until": lit(None).cast("date"),
            "updated_at": null_timestamp,
            "deleted_at": null_timestamp,
        }
    )


def apply_changes(
    history: DataFrame,
    closings: DataFrame,
    new_versions: DataFrame,
    rules: HistoryRules,
    now: datetime,
) -> DataFrame:
    """Close current versions at the ``new_until`` of their closing key and insert the new versions.

    Versions that are already closed or deleted pass through without a shuffle.
    """
    current = lookup(history.filter(is_current()), closings, rules.closing_key)
    closed = close_versions(current, when(~rules.is_protected(), col("new_until")), now)
    return insert_by_name(
        history.filter(~is_current()).union(closed.select(history.columns)),
        new_versions,
    )


def merge_batch(
    history: DataFrame, batch: DataFrame, rules: HistoryRules, now: datetime
) -> DataFrame:
    """Merge a batch with at most one dated observation per key and return the updated history.

    Changes close versions first; then every observation whose key has no current version opens one.
    """
    return apply_changes(
        history, *_plan_version_changes(history, batch, rules), rules, now
    )


def compute_batch_changes(
    history: DataFrame, batch: DataFrame, rules: HistoryRules, now: datetime
) -> DataFrame:
    """Return only the versions that ``merge_batch`` closes or opens. The batch is read several times."""
    closings, new_versions = _plan_version_changes(history, batch, rules)
    to_close = lookup(
        history.filter(is_current() & ~rules.is_protected()),
        closings,
        rules.closing_key,
        "inner",
    )
    return insert_by_name(
        close_versions(to_close, col("new_until"), now).select(history.columns),
        new_versions,
    )


def _plan_version_changes(
    history: DataFrame, batch: DataFrame, rules: HistoryRules
) -> tuple[DataFrame, DataFrame]:
    compared = compare_with_current(batch, history, rules.key)
    closings = aggregate_closings(compared, rules)
    was_closed = col("new_until").isNotNull() & ~rules.is_protected()
    to_open = lookup(compared, closings, rules.closing_key).filter(
        (col("n_current") == 0) | was_closed
    )
    return closings, open_versions(to_open)


def extend_history(
    history: DataFrame,
    observations: DataFrame,
    order_by: Sequence[str],
    rules: HistoryRules,
    now: datetime,
) -> DataFrame:
    """Return the history after merging observations one at a time in the given order, computed in one pass.

    Keys must be independent, so the closing key must equal the key. Observations need a value, a date and
    non-null key columns.
    """
    if set(rules.closing_key) != set(rules.key):
        raise ValueError(
            "Use replay_runs when a change also closes the versions of other keys."
        )
    ordering = GroupOrder(observations, rules.key, order_by)
    changes = ordering.scan(observations, before=previous("value")).filter(
        "NOT value <=> before"
    )

    is_first = col("before").isNull()
    is_new_key = col("n_current") == 0
    # If all of a key's stored versions have null values, no change is ever detected and they stay current.
    replaces_current = when(is_first, col("differs")).otherwise(
        col("has_value") | is_new_key
    )
    opens_version = (is_first & is_new_key) | (replaces_current & ~rules.is_protected())
    to_open = compare_with_current(changes, history, rules.key).filter(opens_version)
    to_open = materialize(
        to_open.select(*dict.fromkeys([*rules.key, *order_by, "value", "source_date"]))
    )

    closings = to_open.groupBy(*rules.key).agg(
        min_by("source_date", struct(*order_by)).alias("new_until")
    )
    new_versions = open_versions(
        ordering.scan(to_open, next_date=lead_value("source_date"))
    )
    return apply_changes(
        history,
        closings,
        close_versions(new_versions, col("next_date"), now),
        rules,
        now,
    )


def build_versions(
    observations: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build numbered versions from scratch, collapsing consecutive equal values in the given order."""
    ordering = GroupOrder(observations, key, order_by)
    indexed = ordering.scan(
        observations,
        before=previous("value"),
        place=count_before(),
        size=group_sum(lit(1)),
    )
    versions = ordering.scan(
        indexed.filter("NOT value <=> before"),
        n_earlier=count_before(),
        until=lead_value("source_date"),
        next_place=lead_value("place"),
    )
    return versions.selectExpr(
        *key,
        "cast(n_earlier + 1 AS int) AS version_no",
        "value",
        "source_date AS since",
        "until",
        "coalesce(next_place, size) - place AS n_observations",
    )


def collapse_daily_to_versions(
    daily: DataFrame, key: Sequence[str], day_col: str, value_col: str
) -> DataFrame:
    """Collapse one non-null value per key and day into versions. Missing days do not close a version."""
    by_day = Window.partitionBy(*key).orderBy(day_col)
    changes = daily.withColumn(
        "_same", lag(value_col).over(by_day).eqNullSafe(col(value_col))
    ).filter("NOT _same")
    return changes.select(
        *key,
        col(day_col).alias("since"),
        lead(day_col).over(by_day).alias("until"),
        value_col,
    )
