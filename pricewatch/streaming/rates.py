"""Streaming jobs for exchange rate responses and observations.

A late row changes the results for the rows after it, and late data must never be dropped, so every observation
is kept in a narrow log. A series whose rows arrive in order is updated incrementally from its small current state.
History is read only for series with a late row, which are reprocessed from that row onward.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricewatch.defaults import AUDIT_TIME, PROTECTED_SOURCES
from pricewatch.operators.conform import filter_valid_rows, rejected
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.history import (
    HistoryRules,
    extend_history,
    is_current,
    open_versions,
)
from pricewatch.operators.joins import semi_join, lacking_key, lookup
from pricewatch.operators.sequences import GroupOrder, previous
from pricewatch.plans.rates.extraction import extract_rates
from pricewatch.plans.rates.observations import series_rules, get_valid_observations
from pricewatch.schemas import (
    ARRIVAL_ORDER,
    FETCH_ORDER,
    RATE_ROW_SCHEMA,
    RATE_VERSION_SCHEMA,
    SERIES_KEY,
    column_types,
)
from pricewatch.sources.tables import read_table, ensure_min_partitions, stream_table
from pricewatch.sources.versioned import KeyedTable, SnapshotTable
from pricewatch.sources.workspace import materialize, generate_folder_path
from pricewatch.streaming.logs import SeriesLog, open_write_optimized_table
from pricewatch.streaming.runner import process_arrivals

JUMP_ALERT_SCHEMA = (
    "obs_id bigint, country string, unit string, reference_currency string, source string, "
    "staged_at timestamp_ntz, value double, previous_value double, ratio double"
)
_FETCH_SCHEMA = "fetched_at timestamp_ntz, payload_id bigint"
_STREAMED_VERSION_SCHEMA = f"{RATE_VERSION_SCHEMA}, {_FETCH_SCHEMA}, may_change boolean"
_STAGED_VALUE_SCHEMA = (
    "country string, unit string, reference_currency string, source string, staged_at timestamp_ntz, obs_id bigint, "
    "value double"
)


class StreamingRateHistory:
    """An SCD Type 2 rate history whose result does not depend on the order in which observations arrive.

    Each version records the fetch that created it, so it can be rolled back. The versions that were current before
    the first fetch are stored separately as a baseline for series that are new to the stream or fully rolled back.
    """

    def __init__(self, spark: SparkSession, output_dir: str, rules: HistoryRules):
        self._rules = rules
        self._observations = SeriesLog(
            spark, output_dir, f"{RATE_ROW_SCHEMA}, {_FETCH_SCHEMA}", FETCH_ORDER
        )
        self._origin = SnapshotTable(
            spark, f"{output_dir}/origin", _STREAMED_VERSION_SCHEMA
        )
        self._current = KeyedTable(
            spark, f"{output_dir}/current", SERIES_KEY, _STREAMED_VERSION_SCHEMA
        )
        key_cols = [*SERIES_KEY, "payload_id", "may_change"]
        self._versions = open_write_optimized_table(
            spark, f"{output_dir}/history", key_cols, _STREAMED_VERSION_SCHEMA
        )

    def seed(self, history_df: DataFrame) -> None:
        """Initialize the history with existing versions. Subsequent calls have no effect."""
        null_fetch_cols = {
            name: lit(None).cast(data_type)
            for name, data_type in column_types(_FETCH_SCHEMA).items()
        }
        versions_df = history_df.withColumns(
            {**null_fetch_cols, "may_change": is_current()}
        )
        self._origin.replace(versions_df.filter("may_change"), "seed")
        self._versions.upsert(versions_df, "seed")

    def add(self, observations_df: DataFrame, now: datetime, tag: str) -> None:
        """Log the observations, then commit the resulting history changes atomically."""
        batch = self._observations.append(observations_df, tag)
        current_df = semi_join(self._current.read(), batch.arrived, SERIES_KEY)
        rolled_back_df = None
        if batch.late is not None:
            reopened_df, rolled_back_df = self._rewind(batch.late)
            current_df = lacking_key(current_df, batch.late, SERIES_KEY).unionByName(
                reopened_df
            )
        baseline_df = lacking_key(
            semi_join(self._origin.read(), batch.arrived, SERIES_KEY),
            current_df,
            SERIES_KEY,
        )
        initial_df = materialize(baseline_df.unionByName(current_df).drop("may_change"))

        updated_df = extend_history(
            initial_df,
            batch.arrived.unionByName(batch.overtaken),
            FETCH_ORDER,
            self._rules,
            now,
        )
        updated_df = materialize(updated_df.withColumn("may_change", lit(True)))
        self._versions.upsert(updated_df, tag, delete=rolled_back_df)
        self._current.upsert(updated_df.filter(is_current()), tag)
        self._observations.finish(batch, tag)

    def _rewind(self, late_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """For each late series, return the last version before its late row, reopened, and the versions to roll back."""
        versions_df = materialize(
            lookup(
                self._versions.read().filter("payload_id IS NOT NULL"),
                late_df,
                SERIES_KEY,
                "inner",
            )
        )
        previous_df = get_latest_by_key(
            versions_df.filter("fetched_at < earliest").drop("earliest"),
            SERIES_KEY,
            FETCH_ORDER,
        )
        reopened_df = open_versions(
            previous_df.withColumnRenamed("since", "source_date")
        ).drop("source_date")
        return reopened_df, versions_df.filter("fetched_at >= earliest")

    def read(self) -> DataFrame:
        return self._versions.read().select(*column_types(RATE_VERSION_SCHEMA))


def fx_history_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    protected_sources: Sequence[str] = PROTECTED_SOURCES,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Merge new rate responses into the history, with the same result as processing them in fetch order."""
    output_dir = output_dir or generate_folder_path(spark, "rate-stream")
    quarantine_table = open_write_optimized_table(
        spark, f"{output_dir}/quarantine", ["payload_id"]
    )
    history = StreamingRateHistory(spark, output_dir, series_rules(protected_sources))
    history.seed(read_table(spark, data_dir, "fx_history"))

    def apply_batch(payloads_df: DataFrame, tag: str) -> None:
        rates_df = materialize(
            extract_rates(
                ensure_min_partitions(payloads_df),
                read_table(spark, data_dir, "fx_feeds"),
            ),
            spark,
        )
        quarantine_table.upsert(rejected(rates_df), tag)
        history.add(filter_valid_rows(rates_df), now, tag)

    process_arrivals(
        stream_table(spark, data_dir, "fx_payloads", files_per_batch),
        output_dir,
        apply_batch,
    )
    return history.read()


def detect_rate_jumps(observations_df: DataFrame, threshold: float) -> DataFrame:
    """Return observations whose relative change from the previous value in their series exceeds ``threshold``.

    Expects deduplicated observations with positive values.
    """
    lagged_df = GroupOrder(observations_df, SERIES_KEY, ARRIVAL_ORDER).scan(
        observations_df, previous_value=previous("value")
    )
    value = col("value")
    previous_value = col("previous_value")
    jumps_df = lagged_df.filter(
        (value > (1 + threshold) * previous_value)
        | (value < (1 - threshold) * previous_value)
    )
    return jumps_df.withColumn("ratio", value / previous_value)


def fx_jump_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = 0.03,
) -> DataFrame:
    """Maintain one alert per staged rate whose relative change exceeds ``threshold``. Late rows can retract alerts."""
    output_dir = output_dir or generate_folder_path(spark, "jump-stream")
    series_log = SeriesLog(spark, output_dir, _STAGED_VALUE_SCHEMA, ARRIVAL_ORDER)
    alerts_table = open_write_optimized_table(
        spark, f"{output_dir}/alerts", ["obs_id"], JUMP_ALERT_SCHEMA
    )

    def apply_batch(staged_df: DataFrame, tag: str) -> None:
        batch = series_log.append(
            get_valid_observations(staged_df.filter("value > 0")), tag
        )
        series_df = materialize(
            series_log.last_before(batch)
            .unionByName(batch.arrived)
            .unionByName(batch.overtaken)
        )
        alerts_table.upsert(
            detect_rate_jumps(series_df, threshold), tag, delete=batch.overtaken
        )
        series_log.finish(batch, tag)

    process_arrivals(
        stream_table(spark, data_dir, "fx_observations", files_per_batch),
        output_dir,
        apply_batch,
    )
    return alerts_table.read()
