"""Crawl monitoring: retry queue, completeness checks and change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    sha2,
    struct,
    unhex,
    when,
)

from pricewatch.functions.status import fetch_succeeded
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.joins import lookup
from pricewatch.operators.sequences import GroupOrder, max_before, previous
from pricewatch.plans.crawl.discovery import extract_cities, get_listed_cities
from pricewatch.plans.crawl.snapshot import join_city_pages
from pricewatch.schemas import CITY_RUN_KEY, FETCH_ORDER
from pricewatch.sources.tables import read_documents, read_table
from pricewatch.sources.workspace import materialize

# A URL does not identify a page, because the portal stores the selected city in the session.
PAGE_KEY = ("kind", "city_code", "category_code")
PAGE_RUN_KEY = ("run_id", *PAGE_KEY)


def build_retry_queue(pages: DataFrame) -> DataFrame:
    """Return pages whose latest attempt failed, with counts of total attempts and failures since the last success."""
    attempts = pages.select(*PAGE_RUN_KEY, *FETCH_ORDER, "url", "status")
    order_key = struct(*FETCH_ORDER)
    latest_attempts = get_latest_by_key(
        attempts,
        PAGE_RUN_KEY,
        FETCH_ORDER,
        last_pass=F.max(when(fetch_succeeded(), order_key)),
    )
    failed_pages = latest_attempts.filter(~fetch_succeeded()).selectExpr(
        *PAGE_RUN_KEY,
        "url",
        "status AS last_status",
        "fetched_at AS last_fetched_at",
        "last_pass"
    )
    attempt_history = lookup(
        attempts.drop("url", "status"), materialize(failed_pages), PAGE_RUN_KEY, "inner"
    ).distinct()
    return attempt_history.groupBy(
        *PAGE_RUN_KEY, "url", "last_status", "last_fetched_at"
    ).agg(
        count("*").alias("n_attempts"),
        count_if(col("last_pass").isNull() | (order_key > col("last_pass"))).alias(
            "failures_in_a_row"
        ),
    )


def fetch_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that must be fetched again."""
    return build_retry_queue(read_table(spark, data_dir, "price_pages"))


def completeness(pages: DataFrame) -> DataFrame:
    """Return each listed city's tree state and its category page counts by state."""
    counts = (
        join_city_pages(pages, get_listed_cities(extract_cities(pages)))
        .groupBy(
            *CITY_RUN_KEY,
            expr(
                "if(tree_state IN ('ok', 'missing'), tree_state, 'failed') AS tree_state"
            )
        )
        .agg(
            count("category_code").alias("n_listed"),
            expr("count_if(page_state = 'missing') AS n_missing"),
            expr("count_if(page_state NOT IN ('ok', 'missing')) AS n_failed"),
            expr("count_if(array_size(prices) = 0) AS n_empty"),
            expr("count_if(array_size(prices) > 0) AS n_good"),
        )
    )
    price_lists = pages.filter("kind = 'prices'").groupBy(*CITY_RUN_KEY)
    fetched_counts = price_lists.agg(count_distinct("category_code").alias("n_fetched"))
    n_unlisted = expr("coalesce(n_fetched, 0) - (n_listed - n_missing)")
    return (
        counts.join(fetched_counts, list(CITY_RUN_KEY), "left")
        .withColumn("n_unlisted", n_unlisted)
        .drop("n_fetched")
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of good, empty, failed, missing and unlisted category pages for each listed city."""
    return completeness(read_documents(spark, data_dir, "price_pages"))


def detect_page_changes(pages: DataFrame) -> DataFrame:
    """Compare each run's latest successful fetch of a tree or price list with the previous run's.

    Bodies are compared by their SHA-256 digests, so only 32 bytes per page are shuffled.
    """
    is_comparable = expr(
        "kind IN ('tree', 'prices') AND body IS NOT NULL AND city_code IS NOT NULL"
    )
    digests = pages.filter(fetch_succeeded() & is_comparable).select(
        *PAGE_RUN_KEY, *FETCH_ORDER, unhex(sha2("body", 256)).alias("digest")
    )
    latest_digests = materialize(
        get_latest_by_key(digests, PAGE_RUN_KEY, FETCH_ORDER).drop(*FETCH_ORDER)
    )
    run_order = GroupOrder(latest_digests, PAGE_KEY, ["run_id"])
    change_type = expr(
        "CASE WHEN previous_run_id IS NULL THEN 'new' WHEN digest = before THEN 'same' ELSE 'changed' END"
    )
    with_previous = run_order.scan(
        latest_digests, previous_run_id=previous("run_id"), before=previous("digest")
    )
    version_start = expr("if(change = 'same', NULL, run_id)")
    change_history = run_order.scan(
        with_previous.withColumn("change", change_type),
        started=max_before(version_start),
    )
    same_since = coalesce(version_start, "started").alias("same_since")
    return change_history.select(*PAGE_RUN_KEY, "previous_run_id", "change", same_since)


def page_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trees and price lists changed since the previous crawl and need to be re-extracted."""
    return detect_page_changes(read_table(spark, data_dir, "price_pages"))
