"""Merge staged observations into the stored rate history, or preview the merge as a dry run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when

from pricewatch.defaults import AUDIT_TIME, PROTECTED_SOURCES
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.history import (
    HistoryRules,
    aggregate_closings,
    compare_with_current,
    extend_history,
    is_current,
    compute_batch_changes,
)
from pricewatch.operators.joins import lookup
from pricewatch.operators.replay import replay_runs
from pricewatch.plans.rates.observations import (
    open_history_table,
    get_invalid_observations,
    get_latest_valid_per_day,
    pair_rules,
    series_rules,
    get_valid_observations,
)
from pricewatch.schemas import ARRIVAL_ORDER, PAIR_KEY, SERIES_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path


def get_latest_observations(
    observations: DataFrame, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return each key's last-arriving observation that has a ``source_date``; values are not validated."""
    dated = observations.filter("source_date IS NOT NULL").drop("run_date")
    return get_latest_by_key(dated, key, ARRIVAL_ORDER)


def fx_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: Sequence[str] = SERIES_KEY,
    closing_key: Sequence[str] = PAIR_KEY,
    protected_sources: Sequence[str] = PROTECTED_SOURCES,
    now: datetime = AUDIT_TIME,
    run_tag: str = "",
) -> DataFrame:
    """Merge the latest staged rates into the history: close superseded versions, then insert new ones.

    A run with a ``run_tag`` is idempotent across scheduler retries.
    """
    output_dir = output_dir or generate_folder_path(spark, "rate-merge")
    rules = HistoryRules(tuple(key), tuple(closing_key), tuple(protected_sources))
    observations = read_table(spark, data_dir, "fx_observations")
    undated = observations.filter("source_date IS NULL").dropDuplicates(["obs_id"])
    publish_snapshot(
        undated.withColumn("error", lit("date")), f"{output_dir}/quarantine"
    )
    history = open_history_table(spark, output_dir)
    history.seed(read_table(spark, data_dir, "fx_history"))
    history.apply(
        compute_batch_changes(
            history.open_rows(),
            materialize(get_latest_observations(observations, key)),
            rules,
            now,
        ),
        run_tag,
    )
    return history.read()


def fx_history_extend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protected_sources: Sequence[str] = PROTECTED_SOURCES,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Apply all staged observations to the history in arrival order, treating each series independently.

    The output is a new table derived only from the input tables, so reruns are idempotent.
    """
    output_dir = output_dir or generate_folder_path(spark, "rate-extend")
    observations = read_table(spark, data_dir, "fx_observations")
    publish_snapshot(get_invalid_observations(observations), f"{output_dir}/quarantine")
    stored_versions = _read_stored_versions(spark, data_dir)
    rules = series_rules(protected_sources)
    extended = extend_history(
        stored_versions, get_valid_observations(observations), ARRIVAL_ORDER, rules, now
    )
    return publish_snapshot(extended, f"{output_dir}/history")


def fx_history_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protected_sources: Sequence[str] = PROTECTED_SOURCES,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Replay every missed daily run at once, each change also closing the other sources of its pair.

    The result is a new table made from the input tables alone, so a rerun applies nothing twice.
    """
    output_dir = output_dir or generate_folder_path(spark, "rate-replay")
    batches = get_latest_valid_per_day(
        read_table(spark, data_dir, "fx_observations"), "run_date"
    )
    replayed = replay_runs(
        _read_stored_versions(spark, data_dir),
        batches,
        pair_rules(protected_sources),
        now,
    )
    return publish_snapshot(replayed, f"{output_dir}/history")


def _read_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_history").drop("version_id")


def preview_merge(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each batch row as ``'new'``, ``'changed'`` or ``'unchanged'`` against its series' current versions."""
    compared = compare_with_current(
        batch, history, SERIES_KEY, old_value=max_by("value", "version_id")
    )
    change_type = (
        when(col("n_current") == 0, "new")
        .when(col("differs"), "changed")
        .otherwise("unchanged")
    )
    return compared.select(
        "obs_id",
        *SERIES_KEY,
        "value",
        "old_value",
        "n_current",
        change_type.alias("verdict"),
    )


def fx_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series' latest staged rate is new, changed or unchanged, without writing anything."""
    batch = get_latest_observations(read_table(spark, data_dir, "fx_observations"))
    return preview_merge(batch, read_table(spark, data_dir, "fx_history"))


def find_versions_to_close(
    batch: DataFrame, history: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Return the versions that merging the batch would close.

    If ``own_change`` is false, the version closes only because another series with the same closing key changed.
    If ``reopens`` is false, its series is left with no current rate.
    """
    compared = compare_with_current(batch, history, rules.key)
    compared = materialize(compared.select(*rules.key, "source_date", "differs"))
    closable = history.filter(is_current() & ~rules.is_protected())
    to_close = lookup(
        closable, aggregate_closings(compared, rules), rules.closing_key, "inner"
    )
    return lookup(to_close, compared, rules.key).selectExpr(
        "version_id",
        "new_until",
        "n_changes",
        "differs <=> true AS own_change",
        "differs IS NOT NULL AS reopens",
    )


def fx_versions_to_close(
    spark: SparkSession,
    data_dir: str,
    protected_sources: Sequence[str] = PROTECTED_SOURCES,
) -> DataFrame:
    """List the stored versions that a merge would close, flagging those closed by a change in another source."""
    batch = get_latest_observations(read_table(spark, data_dir, "fx_observations"))
    return find_versions_to_close(
        batch, read_table(spark, data_dir, "fx_history"), pair_rules(protected_sources)
    )
