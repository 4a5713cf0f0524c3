"""Replay many daily merges in one query plan, where a change also closes the versions of sibling keys.

Runs depend on one another: a version that a sibling closed yesterday cannot change today. However, the only
state needed is when the group (the closing key) last closed. An observation that differs from the previous
one for its key is a change if and only if the group has not closed in between. So observations are aggregated
to one small row per group and run, only those rows are folded sequentially, and everything else is joins and
windows over at most one row per run. The plan does not grow with the number of runs.

Runs are represented as days since the epoch.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    desc,
    element_at,
    expr,
    first,
    inline,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    unix_date,
    when,
)

from pricewatch.operators.history import (
    HistoryRules,
    apply_changes,
    close_versions,
    compare_with_current,
    is_current,
    open_versions,
)
from pricewatch.operators.joins import lookup
from pricewatch.sources.workspace import materialize

_BEFORE_ALL_RUNS = -(2**31) + 1


def replay_runs(
    history: DataFrame, batches: DataFrame, rules: HistoryRules, now: datetime
) -> DataFrame:
    """Return the history as if ``merge_batch`` were applied for each ``run_date`` of the batches, oldest first.

    The batches must have at most one observation per key and run, with a value, a date and non-null key columns.
    """
    first_closings, new_versions = _plan_version_changes(history, batches, rules)
    to_insert = close_versions(
        new_versions, when(~rules.is_protected(), col("next_end")), now
    )
    return apply_changes(history, first_closings, to_insert, rules, now)


def replay_changes(
    history: DataFrame, batches: DataFrame, rules: HistoryRules, now: datetime
) -> DataFrame:
    """Return the ``compute_batch_changes`` rows of every run that ``replay_runs`` applies, with their ``run_date``."""
    first_closings, new_versions = _plan_version_changes(history, batches, rules)
    stored = lookup(
        history.filter(is_current()), first_closings, rules.closing_key, "inner"
    )
    to_close = stored.select(*history.columns, "run", "new_until").union(
        new_versions.filter("next_end IS NOT NULL").select(
            *history.columns, "next_close", "next_end"
        )
    )
    closed = close_versions(
        to_close.filter(~rules.is_protected()), col("new_until"), now
    ).drop("new_until")
    changes = closed.union(new_versions.select(closed.columns))
    return changes.select(
        *history.columns, date_from_unix_date("run").alias("run_date")
    )


def _plan_version_changes(
    history: DataFrame, batches: DataFrame, rules: HistoryRules
) -> tuple[DataFrame, DataFrame]:
    """Return the ``run`` and ``new_until`` of each group's first close, and all new versions in their open state."""
    observations = materialize(_with_change_conditions(history, batches, rules))
    timeline = materialize(_build_timeline(observations, rules))
    was_closed = col("last_close") > coalesce("previous_run", lit(_BEFORE_ALL_RUNS))
    opens_version = col("is_new") | (was_closed & ~rules.is_protected())
    # The stored timeline compresses so well that Spark would broadcast it, though it has almost a row per observation.
    to_open = lookup(
        observations, timeline.hint("merge"), [*rules.closing_key, "run"], "inner"
    ).filter(opens_version)
    closings = timeline.filter("end IS NOT NULL").groupBy(*rules.closing_key)
    return closings.agg(
        F.min("run").alias("run"), min_by("end", "run").alias("new_until")
    ), open_versions(to_open)


def _with_change_conditions(
    history: DataFrame, batches: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Annotate each observation with the conditions under which it is a change.

    It is a change if its group's last close is no later than ``change_up_to``. With ``needs_close`` the group must
    also have closed at least once, because until then the key's current versions all have null values.
    """
    by_run = Window.partitionBy(*rules.key).orderBy("run")
    observations = compare_with_current(
        batches.withColumn("run", unix_date("run_date")), history, rules.key
    )
    observations = observations.withColumns(
        {
            "previous_run": lag("run").over(by_run),
            "previous_value": lag("value").over(by_run),
            "first_value": first("value").over(by_run),
        }
    )
    is_first = col("previous_run").isNull()
    is_stored = col("n_current") > 0
    # A protected version is never closed, so it is always the baseline for comparison.
    differs_from_protected = when(is_stored, col("differs")).otherwise(
        col("value") != col("first_value")
    )
    change_up_to = (
        when(rules.is_protected(), when(differs_from_protected, col("run")))
        .when(is_first, when(col("differs"), _BEFORE_ALL_RUNS))
        .when(col("value") != col("previous_value"), col("previous_run"))
    )
    return observations.select(
        *rules.key,
        "run",
        "previous_run",
        "value",
        "source_date",
        change_up_to.alias("change_up_to"),
        (is_stored & ~col("has_value")).alias("needs_close"),
        (is_first & ~is_stored).alias("is_new"),
    )


def _is_change(closed_at: Column, change_up_to: Column, needs_close: Column) -> Column:
    return (closed_at <= change_up_to) & (~needs_close | (closed_at > _BEFORE_ALL_RUNS))


def _find_closing_runs(observations: DataFrame, rules: HistoryRules) -> DataFrame:
    """Return the runs in which each group closes, with the group's previous closing run as ``closed_at``."""
    candidates = (
        observations.filter("change_up_to IS NOT NULL")
        .groupBy(*rules.closing_key, "run", "needs_close")
        .agg(F.max("change_up_to").alias("change_up_to"))
    )
    # At most two entries per run, however many keys and observations the group has.
    sorted_candidates = sort_array(
        collect_list(struct("run", "needs_close", "change_up_to"))
    )

    def append_if_closing(acc: Column, candidate: Column) -> Column:
        last = element_at(acc, -1)
        is_closing = (last < candidate["run"]) & _is_change(
            last, candidate["change_up_to"], candidate["needs_close"]
        )
        return when(is_closing, array_append(acc, candidate["run"])).otherwise(acc)

    closing_runs = aggregate(
        sorted_candidates, array(lit(_BEFORE_ALL_RUNS)), append_if_closing
    ).alias("closes")
    run_pairs = expr(
        "transform(closes, (run, at) -> struct(run AS run, get(closes, at - 1) AS closed_at))"
    )
    return (
        candidates.groupBy(*rules.closing_key)
        .agg(closing_runs)
        .select(*rules.closing_key, inline(run_pairs))
    )


def _build_timeline(observations: DataFrame, rules: HistoryRules) -> DataFrame:
    """Return one row per group and run with its end date, the latest close, and the next close and its end date."""
    group_run_keys = [*rules.closing_key, "run"]
    is_change = _is_change(col("closed_at"), col("change_up_to"), col("needs_close"))
    runs = (
        lookup(
            observations,
            _find_closing_runs(observations, rules).hint("merge"),
            group_run_keys,
        )
        .groupBy(group_run_keys)
        .agg(F.min(when(is_change, col("source_date"))).alias("end"))
    )
    by_group = Window.partitionBy(*rules.closing_key)
    later_runs = by_group.orderBy(desc("run")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closing_run = when(col("end").isNotNull(), col("run"))
    return runs.withColumns(
        {
            "last_close": F.max(closing_run).over(by_group.orderBy("run")),
            "next_close": F.min(closing_run).over(later_runs),
            "next_end": F.last("end", ignorenulls=True).over(later_runs),
        }
    )
