"""Streaming jobs that process and monitor a running crawl."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    octet_length,
    window,
)

from pricewatch.functions.dates import utc_time
from pricewatch.functions.status import fetch_succeeded, fetch_throttled
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.joins import (
    semi_join,
    lacking_key,
    lookup,
    semi_join_with_pushdown,
)
from pricewatch.plans.crawl.pages import deduplicate_fetches, parse_trees
from pricewatch.plans.crawl.snapshot import ingest_new_home_pages, write_snapshots
from pricewatch.schemas import CATEGORY_RUN_KEY, CITY_RUN_KEY
from pricewatch.sources.snapshot_store import SnapshotStore
from pricewatch.sources.tables import (
    read_documents,
    ensure_min_partitions,
    stream_table,
)
from pricewatch.sources.versioned import KeyedTable, AppendOnlyTable
from pricewatch.sources.workspace import materialize, generate_folder_path
from pricewatch.streaming.logs import (
    TimeIndexedLog,
    open_write_optimized_table,
    to_seconds,
)
from pricewatch.streaming.runner import process_arrivals

FETCH_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, kind string, n_fetches bigint, n_failed bigint, n_throttled bigint, "
    "body_bytes bigint"
)
EXPECTED_PAGE_SCHEMA = "payload_id bigint, category_code string, run_id string, city_code string, deadline timestamp_ntz"
_ARRIVAL_SCHEMA = "run_id string, city_code string, category_code string, period bigint, first timestamp_ntz, last timestamp_ntz"


def price_snapshot_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each city's snapshot once, as soon as the crawl log marks it as fetched, and return each city's state.

    The state is ``'written'``, ``'failed'`` (retried on a crawl log event that follows a new fetch) or
    ``'unlisted'`` (not listed on its home page).
    """
    output_dir = output_dir or generate_folder_path(spark, "snapshot-stream")
    store = SnapshotStore(spark, output_dir)
    finished_table = AppendOnlyTable(
        spark, f"{output_dir}/finished", "run_id string, city_code string"
    )

    def apply_batch(batch_df: DataFrame, tag: str) -> None:
        finished_df = finished_table.append(
            batch_df.select(*CITY_RUN_KEY).distinct(), tag
        )
        pages_df = semi_join_with_pushdown(
            read_documents(spark, data_dir, "price_pages"), finished_df, ["run_id"]
        )
        ingest_new_home_pages(pages_df, store)
        write_snapshots(
            pages_df, semi_join(store.cities(), finished_df, CITY_RUN_KEY), store
        )

    events_df = stream_table(spark, data_dir, "crawl_log", files_per_batch).filter(
        "state = 'fetched'"
    )
    process_arrivals(events_df, output_dir, apply_batch)
    cities_df = (
        finished_table.read()
        .distinct()
        .join(store.manifest(), list(CITY_RUN_KEY), "left")
    )
    state_expr = "CASE WHEN n_rows IS NOT NULL THEN 'written' WHEN error IS NOT NULL THEN 'failed' ELSE 'unlisted' END"
    return cities_df.join(store.failures(), list(CITY_RUN_KEY), "left").selectExpr(
        *CITY_RUN_KEY, f"{state_expr} AS state", "n_rows", "price_sum"
    )


def aggregate_fetch_counts(pages_df: DataFrame, window_minutes: int) -> DataFrame:
    """Count fetches, failures and bytes per time window and page kind, for a batch or streaming DataFrame.

    No watermark is set, because fetches must be counted however late they arrive. The deduplication state holds
    only payload IDs; bodies are reduced to their length first.
    """
    fetches_df = pages_df.select(
        "payload_id",
        "kind",
        "status",
        "fetched_at",
        octet_length("body").alias("n_bytes"),
    )
    grouped = deduplicate_fetches(fetches_df).groupBy(
        window("fetched_at", f"{window_minutes} minutes"), "kind"
    )
    counts_df = grouped.agg(
        count("*").alias("n_fetches"),
        count_if(~fetch_succeeded()).alias("n_failed"),
        count_if(fetch_throttled()).alias("n_throttled"),
        expr("sum(coalesce(n_bytes, 0)) AS body_bytes"),
    )
    return counts_df.selectExpr("window.start AS window_start", "*").drop("window")


def fetch_health_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window_minutes: int = 15,
) -> DataFrame:
    """Maintain fetch, failure and byte counts per time window and page kind, deduplicating redelivered rows."""
    output_dir = output_dir or generate_folder_path(spark, "fetch-health")
    table = KeyedTable(
        spark, f"{output_dir}/counts", ["window_start", "kind"], FETCH_COUNTS_SCHEMA
    )
    counts_df = aggregate_fetch_counts(
        stream_table(spark, data_dir, "price_pages", files_per_batch), window_minutes
    )

    def apply_batch(totals_df: DataFrame, tag: str) -> None:
        # A replayed batch is not written again, but it must still be evaluated to update Spark's state store.
        table.upsert(materialize(totals_df, spark), tag)

    process_arrivals(counts_df, output_dir, apply_batch, output_mode="update")
    return table.read()


def _time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains ``timestamp``."""
    return floor(to_seconds(timestamp) / bucket_size.total_seconds())


def get_expected_pages(pages_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return one row per valid tree page and category, with the ``deadline`` for fetching its price page."""
    trees_df = deduplicate_fetches(
        parse_trees(pages_df).select(
            "payload_id", *CITY_RUN_KEY, "fetched_at", "categories"
        )
    )
    category = explode("categories.category_code").alias("category_code")
    return trees_df.select(
        "payload_id",
        category,
        *CITY_RUN_KEY,
        (col("fetched_at") + timeout).alias("deadline"),
    )


def aggregate_price_list_arrivals(pages_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return the ``first`` and ``last`` successful fetch time per price list and ``timeout``-sized time bucket."""
    valid_df = pages_df.filter(
        (col("kind") == "prices") & fetch_succeeded() & all_not_null(CATEGORY_RUN_KEY)
    )
    grouped = valid_df.groupBy(
        *CATEGORY_RUN_KEY, _time_bucket(col("fetched_at"), timeout).alias("period")
    )
    return grouped.agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )


def find_missing_pages(
    expected_df: DataFrame, arrivals_df: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the expected pages with no arrival between their tree page's fetch time and their deadline.

    That interval spans the end of one time bucket and the start of the next, so it is enough to check the last
    arrival in the earlier bucket and the first in the later one. This avoids a many-to-many join between
    refetched trees and retried pages.
    """
    join_keys = [*CATEGORY_RUN_KEY, "period"]
    stack_expr = (
        "stack(2, period, first, NULL, period + 1, NULL, last) AS (period, first, last)"
    )
    grouped = arrivals_df.selectExpr(*CATEGORY_RUN_KEY, stack_expr).groupBy(join_keys)
    bounds_df = grouped.agg(
        F.min("first").alias("first"), F.max("last").alias("last_before")
    )
    is_on_time = (col("first") <= col("deadline")) | (
        col("last_before") + timeout >= col("deadline")
    )
    joined_df = lookup(
        expected_df.withColumn("period", _time_bucket(col("deadline"), timeout)),
        bounds_df,
        join_keys,
    )
    return joined_df.filter(~is_on_time.eqNullSafe(True)).select(expected_df.columns)


def overdue_pages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    patience_minutes: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report listed categories whose price page was not fetched within ``patience_minutes`` of their tree page.

    The check uses event time: a page fetched on time but delivered late still retracts its report. While the crawl
    is running, pass ``as_of`` to exclude pages that are not yet due. Each batch skips log commits that end before
    its earliest fetch, and writes only the reports it adds or retracts.
    """
    output_dir = output_dir or generate_folder_path(spark, "overdue-pages")
    timeout = timedelta(minutes=patience_minutes)
    key_cols = ["payload_id", "category_code"]
    arrival_log = TimeIndexedLog(
        spark, f"{output_dir}/arrivals", _ARRIVAL_SCHEMA, "last"
    )
    report_log = TimeIndexedLog(
        spark, f"{output_dir}/reports", EXPECTED_PAGE_SCHEMA, "deadline"
    )
    table = open_write_optimized_table(
        spark, f"{output_dir}/awaited", key_cols, EXPECTED_PAGE_SCHEMA
    )

    def apply_batch(pages_df: DataFrame, tag: str) -> None:
        arrivals_df = arrival_log.append(
            aggregate_price_list_arrivals(pages_df, timeout), tag
        )
        expected_df = materialize(
            get_expected_pages(ensure_min_partitions(pages_df), timeout), spark
        )
        candidate_arrivals_df = arrival_log.reaching(
            expected_df, col("deadline") - timeout
        )
        missing_df = report_log.append(
            find_missing_pages(expected_df, candidate_arrivals_df, timeout), tag
        )
        affected_df = semi_join(
            report_log.reaching(arrivals_df, col("first")),
            arrivals_df,
            CATEGORY_RUN_KEY,
        )
        table.upsert(
            missing_df,
            tag,
            delete=lacking_key(
                affected_df,
                find_missing_pages(affected_df, arrivals_df, timeout),
                key_cols,
            ),
        )

    process_arrivals(
        stream_table(spark, data_dir, "price_pages", files_per_batch),
        output_dir,
        apply_batch,
    )
    return (
        table.read()
        if as_of is None
        else table.read().filter(col("deadline") < utc_time(as_of))
    )
