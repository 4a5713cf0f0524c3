"""Rebuild the rate history from observations, or by compacting or repairing the stored history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    unix_date,
    when,
    xxhash64,
)

from pricewatch.defaults import AUDIT_TIME
from pricewatch.functions.dates import utc_time
from pricewatch.functions.numeric import is_finite, is_finite_positive
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.history import (
    build_versions,
    collapse_daily_to_versions,
    end_day,
)
from pricewatch.plans.rates.daily import (
    expand_daily_rates,
    latest_version_start,
    filter_valid_versions,
)
from pricewatch.plans.rates.observations import (
    get_invalid_observations,
    get_latest_valid_per_day,
    get_valid_observations,
)
from pricewatch.schemas import ARRIVAL_ORDER, SERIES_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import (
    materialize,
    generate_folder_path,
    temporary_folder,
)


def fx_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the history from scratch, as if every observation had been merged in arrival order."""
    output_dir = output_dir or generate_folder_path(spark, "rate-backfill")
    observations = read_table(spark, data_dir, "fx_observations")
    publish_snapshot(get_invalid_observations(observations), f"{output_dir}/quarantine")
    versions = build_versions(
        get_valid_observations(observations), SERIES_KEY, ARRIVAL_ORDER
    )
    return publish_snapshot(versions, f"{output_dir}/history")


def fx_history_restate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history by publication date, so late-arriving rows and corrections take effect on that date."""
    output_dir = output_dir or generate_folder_path(spark, "rate-restate")
    observations = read_table(spark, data_dir, "fx_observations")
    publish_snapshot(get_invalid_observations(observations), f"{output_dir}/quarantine")
    versions = collapse_daily_to_versions(
        get_latest_valid_per_day(observations, "source_date"),
        SERIES_KEY,
        "source_date",
        "value",
    )
    return publish_snapshot(versions, f"{output_dir}/history")


def compact_versions(history: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent non-deleted versions with the same series and value; gaps are not filled."""
    key = [*SERIES_KEY, "value"]
    has_coverage = expr("deleted_at IS NULL AND (until IS NULL OR until > since)")
    valid = history.filter(
        all_not_null([*SERIES_KEY, "since"]) & is_finite(col("value")) & has_coverage
    )
    # Pre-aggregate to one row per start date so that duplicates do not inflate the window partitions.
    intervals = valid.groupBy(*key, "since").agg(
        max_by("until", end_day()).alias("until"), count("*").alias("n_versions")
    )
    window = Window.partitionBy(key).orderBy("since")
    prev_max_end = F.max(end_day()).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = intervals.withColumn(
        "after_gap", unix_date("since") > prev_max_end
    ).withColumn("island", count_if("after_gap").over(window))
    merged = islands.groupBy(*key, "island").agg(
        F.min("since").alias("since"),
        max_by("until", end_day()).alias("until"),
        F.sum("n_versions").alias("n_versions"),
    )
    return merged.drop("island")


def fx_history_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted history, merging duplicate, overlapping and adjacent versions with the same value."""
    output_dir = output_dir or generate_folder_path(spark, "rate-compact")
    return publish_snapshot(
        compact_versions(read_table(spark, data_dir, "fx_history")),
        f"{output_dir}/history",
    )


def repair_history(history: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Return the repaired versions in the history schema, and the stored versions that supply no daily rate.

    A repaired version's ID is a hash of its series key and start date. Excluded versions have an ``error``:
    ``'deleted'``, ``'incomplete'``, ``'value'`` (non-finite or non-positive), ``'interval'`` (empty date range)
    or ``'overruled'`` (superseded by overlapping versions).
    """
    versions = filter_valid_versions(history, SERIES_KEY).withColumn(
        "value", struct("value", "version_id")
    )
    daily_rates = materialize(
        expand_daily_rates(versions, SERIES_KEY, latest_version_start(versions)).select(
            *SERIES_KEY, "day", "value.*"
        )
    )
    metadata_exprs = {
        "version_id": xxhash64(*SERIES_KEY, "since"),
        "updated_at": when(col("until").isNotNull(), utc_time(now)),
        "deleted_at": lit(None).cast("timestamp_ntz"),
    }
    error = (
        when(col("deleted_at").isNotNull(), "deleted")
        .when(~all_not_null([*SERIES_KEY, "since", "value"]), "incomplete")
        .when(~is_finite_positive(col("value")), "value")
        .when(expr("until <= since"), "interval")
        .otherwise("overruled")
    )
    repaired = (
        collapse_daily_to_versions(daily_rates, SERIES_KEY, "day", "value")
        .withColumns(metadata_exprs)
        .select(history.columns)
    )
    excluded = history.join(
        daily_rates.select("version_id").distinct(), "version_id", "left_anti"
    )
    return repaired, excluded.withColumn("error", error)


def fx_history_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Write a history that passes the audit and matches the rates in the daily calendar.

    Overlaps resolve to the later version, gaps are forward-filled, and each series ends in one current
    version. Every excluded version is quarantined with the reason.
    """
    output_dir = output_dir or generate_folder_path(spark, "rate-repair")
    with temporary_folder(spark):
        repaired, excluded = repair_history(
            read_table(spark, data_dir, "fx_history"), now
        )
        publish_snapshot(excluded, f"{output_dir}/quarantine")
        return publish_snapshot(repaired, f"{output_dir}/history")
