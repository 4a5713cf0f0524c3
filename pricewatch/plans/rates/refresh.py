"""The daily rate job: extract, stage, merge."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from pricewatch.defaults import AUDIT_TIME, PROTECTED_SOURCES
from pricewatch.operators.conform import filter_valid_rows, rejected
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.history import HistoryRules
from pricewatch.operators.replay import replay_changes
from pricewatch.plans.rates.extraction import extract_rates
from pricewatch.plans.rates.layouts import BUILT_IN_LAYOUTS, Layout
from pricewatch.plans.rates.observations import open_history_table, pair_rules
from pricewatch.schemas import FETCH_ORDER
from pricewatch.sources.tables import read_documents, read_table
from pricewatch.sources.versioned import KeyedTable
from pricewatch.sources.workspace import (
    materialize,
    materialize_partitioned,
    generate_folder_path,
    temporary_folder,
)

log = logging.getLogger(__name__)


def refresh_history(
    payloads: DataFrame,
    feeds: DataFrame,
    output_dir: str,
    rules: HistoryRules,
    now: datetime,
    layouts: Mapping[str, Layout] = BUILT_IN_LAYOUTS,
) -> list[date]:
    """Apply pending runs to the stored history, oldest first, and return their dates.

    Each run is one commit tagged with its date, so a restart resumes where the job stopped. The latest
    observation per run and series is staged by country, and the staging data is dropped when the job finishes.
    Changes for all runs come from one query plan, so a catch-up reads the current versions once, not once per run.
    """
    spark = payloads.sparkSession
    history = open_history_table(spark, output_dir)
    applied_dates = [date.fromisoformat(tag) for tag in history.tags()]
    with temporary_folder(spark):
        extracted = materialize(
            extract_rates(
                payloads.filter(~col("run_date").isin(applied_dates)), feeds, layouts
            )
        )
        # Safe to collect on the driver: there is at most one run per calendar day.
        pending_dates = sorted(extracted.agg(collect_set("run_date")).first()[0])
        if not pending_dates:
            return pending_dates
        KeyedTable(spark, f"{output_dir}/quarantine", ["run_date"]).upsert(
            rejected(extracted)
        )
        batches = get_latest_by_key(
            filter_valid_rows(extracted), ["run_date", *rules.key], FETCH_ORDER
        )
        staging = materialize(batches.sortWithinPartitions("country", "run_date"))
        changes = materialize_partitioned(
            replay_changes(history.open_rows(), staging, rules, now), "run_date"
        )
        for run_date in pending_dates:
            history.apply(
                changes.filter(col("run_date") == run_date), run_date.isoformat()
            )
            log.info("Merged the rates of %s", run_date)
    return pending_dates


def fx_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protected_sources: Sequence[str] = PROTECTED_SOURCES,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Extract observations from each day's fetched responses and merge them into the rate history.

    A new history is seeded from ``fx_history``. Responses that fail extraction are quarantined with their error.
    """
    output_dir = output_dir or generate_folder_path(spark, "rate-refresh")
    history = open_history_table(spark, output_dir)
    history.seed(read_table(spark, data_dir, "fx_history"))
    payloads = read_documents(spark, data_dir, "fx_payloads")
    feeds = read_table(spark, data_dir, "fx_feeds")
    refresh_history(payloads, feeds, output_dir, pair_rules(protected_sources), now)
    return history.read()
