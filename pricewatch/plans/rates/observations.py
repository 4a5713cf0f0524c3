"""Validation and deduplication of staged observations, and the rules for merging them into the rate history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pricewatch.defaults import PROTECTED_SOURCES
from pricewatch.functions.numeric import is_finite
from pricewatch.operators.conform import filter_valid_rows, all_not_null, rejected
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.history import HistoryRules, is_current
from pricewatch.schemas import ARRIVAL_ORDER, PAIR_KEY, RATE_VERSION_SCHEMA, SERIES_KEY
from pricewatch.sources.versioned import LedgerTable


def pair_rules(protected_sources: Sequence[str] = PROTECTED_SOURCES) -> HistoryRules:
    """Return the warehouse merge rules: a change in one source closes all unprotected versions of the pair."""
    return HistoryRules(SERIES_KEY, PAIR_KEY, tuple(protected_sources))


def series_rules(protected_sources: Sequence[str] = PROTECTED_SOURCES) -> HistoryRules:
    """Return merge rules under which a change closes only versions of the same series."""
    return HistoryRules(SERIES_KEY, SERIES_KEY, tuple(protected_sources))


def open_history_table(spark: SparkSession, output_dir: str) -> LedgerTable:
    """Open the rate history table in a job's output directory."""
    return LedgerTable(
        spark, f"{output_dir}/history", RATE_VERSION_SCHEMA, SERIES_KEY, is_current()
    )


def check_observations(observations: DataFrame) -> DataFrame:
    """Add ``error``: ``'series'`` (null key column), ``'date'`` (null date) or ``'value'`` (null or non-finite)."""
    error = (
        when(~all_not_null(SERIES_KEY), "series")
        .when(col("source_date").isNull(), "date")
        .when(~is_finite(col("value")).eqNullSafe(True), "value")
    )
    return observations.withColumn("error", error)


def get_valid_observations(observations: DataFrame) -> DataFrame:
    """Return the observations that pass validation, deduplicated by ``obs_id``."""
    return filter_valid_rows(check_observations(observations)).dropDuplicates(
        ["obs_id"]
    )


def get_invalid_observations(observations: DataFrame) -> DataFrame:
    return rejected(check_observations(observations)).dropDuplicates(["obs_id"])


def get_latest_valid_per_day(observations: DataFrame, date_col: str) -> DataFrame:
    """Return the last-arriving valid observation per series and ``date_col`` (``run_date`` or ``source_date``)."""
    valid = filter_valid_rows(check_observations(observations))
    columns = dict.fromkeys(
        [*SERIES_KEY, date_col, "source_date", "value", *ARRIVAL_ORDER]
    )
    return get_latest_by_key(
        valid.select(*columns), [*SERIES_KEY, date_col], ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def get_clean_quotes(observations: DataFrame) -> DataFrame:
    """Return the latest positive quote per series and ``source_date``, so corrections replace earlier values."""
    return get_latest_valid_per_day(observations.filter("value > 0"), "source_date")
