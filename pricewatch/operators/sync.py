"""Reconcile a soft-delete table with a full snapshot.

A stored row is live while its ``deleted_at`` is null. A change soft-deletes the old row and inserts a new one.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from pricewatch.functions.dates import utc_time
from pricewatch.operators.conform import all_not_null, insert_by_name
from pricewatch.operators.joins import semi_join, lacking_key, lookup
from pricewatch.sources.workspace import materialize


class EmptySnapshotError(ValueError):
    """Raised for an empty snapshot, which would delete everything in scope and usually indicates a failed load."""


@dataclass(frozen=True)
class SyncRules:
    """Rules for matching stored rows to snapshot rows.

    A live row is stale if no snapshot row matches it on ``key`` and ``compared``; all live rows with its key are
    then soft-deleted. In compared columns, null matches both null and the column's entry in ``null_defaults``.
    A snapshot row is new if no live row has its ``insert_key``. A null in either key never matches.
    """

    key: tuple[str, ...]
    compared: tuple[str, ...]
    insert_key: tuple[str, ...]
    null_defaults: Mapping[str, object] = field(default_factory=dict)


def is_live() -> Column:
    return col("deleted_at").isNull()


def filter_live_in_scope(table: DataFrame, scope: Column | DataFrame) -> DataFrame:
    """Return the live rows eligible for deletion. ``scope`` is a filter condition or a DataFrame of keys."""
    live_rows = table.filter(is_live())
    return (
        live_rows.filter(scope)
        if isinstance(scope, Column)
        else semi_join(live_rows, scope, scope.columns)
    )


def find_stale_rows(
    live_rows: DataFrame, snapshot: DataFrame, rules: SyncRules
) -> DataFrame:
    """Return the live rows that match no snapshot row on the key and compared columns."""
    comparison_cols = {
        f"_compared_{column}": coalesce(column, lit(rules.null_defaults.get(column)))
        for column in rules.compared
    }
    snapshot_rows = snapshot.filter(all_not_null(rules.key)).withColumns(
        comparison_cols
    )
    return lacking_key(
        live_rows.withColumns(comparison_cols),
        snapshot_rows,
        [*rules.key, *comparison_cols],
    ).drop(*comparison_cols)


def find_stale_keys(
    table: DataFrame, snapshot: DataFrame, rules: SyncRules, scope: Column | DataFrame
) -> DataFrame:
    """Return the keys that have a stale row in scope. A sync soft-deletes all live rows with these keys."""
    stale_rows = find_stale_rows(
        filter_live_in_scope(table, scope).filter(all_not_null(rules.key)),
        snapshot,
        rules,
    )
    return stale_rows.select(*rules.key).distinct()


def mark_deleted(df: DataFrame, timestamp: Column) -> DataFrame:
    return df.withColumns({"updated_at": timestamp, "deleted_at": timestamp})


def mark_created(df: DataFrame, timestamp: Column) -> DataFrame:
    return df.withColumns(
        {
            "created_at": timestamp,
            "updated_at": timestamp,
            "deleted_at": lit(None).cast("timestamp_ntz"),
        }
    )


def find_new_rows(
    table: DataFrame, snapshot: DataFrame, rules: SyncRules, now: datetime
) -> DataFrame:
    """Return snapshot rows with no matching live row, including duplicates, with audit timestamps set for insertion."""
    live_rows = table.filter(is_live() & all_not_null(rules.insert_key))
    return mark_created(
        lacking_key(snapshot, live_rows, rules.insert_key), utc_time(now)
    )


def compute_sync_changes(
    table: DataFrame,
    snapshot: DataFrame,
    rules: SyncRules,
    scope: Column | DataFrame,
    now: datetime,
    allow_empty: bool = False,
) -> DataFrame:
    """Return the soft deletes for stale keys in scope and the subsequent inserts, which are not limited by scope."""
    if not allow_empty and snapshot.isEmpty():
        raise EmptySnapshotError(
            "The snapshot has no rows; pass allow_empty to delete everything in scope."
        )
    live_rows = table.filter(is_live())
    stale_keys = materialize(find_stale_keys(table, snapshot, rules, scope))
    deleted_rows = mark_deleted(
        lookup(live_rows, stale_keys, rules.key, "left_semi"), utc_time(now)
    )
    return insert_by_name(
        deleted_rows,
        find_new_rows(
            lookup(live_rows, stale_keys, rules.key, "left_anti"), snapshot, rules, now
        ),
    )


def sync_snapshot(
    table: DataFrame,
    snapshot: DataFrame,
    rules: SyncRules,
    scope: Column | DataFrame,
    now: datetime,
    allow_empty: bool = False,
) -> DataFrame:
    """Return the full table with the changes from ``compute_sync_changes`` applied."""
    changes = compute_sync_changes(table, snapshot, rules, scope, now, allow_empty)
    unchanged_rows = lacking_key(
        table.filter(is_live()), changes.filter(~is_live()), rules.key
    )
    return table.filter(~is_live()).unionByName(unchanged_rows).unionByName(changes)
