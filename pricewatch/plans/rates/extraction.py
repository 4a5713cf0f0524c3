"""Extract validated observations from fetched rate responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, struct, when

from pricewatch.functions.status import fetch_succeeded
from pricewatch.operators.conform import (
    filter_valid_rows,
    nullify_on_error,
    rejected,
    require_empty,
    too_wide,
)
from pricewatch.plans.rates.layouts import BUILT_IN_LAYOUTS, Layout, Quote
from pricewatch.schemas import RATE_WIDTHS
from pricewatch.sources.tables import read_documents, read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path


def parse_quotes(feed_payloads: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Parse payloads already joined to their feeds, returning one row per payload with its quote and ``error``.

    ``error`` is ``'status'``, ``'feed'`` (unknown feed or layout), ``'content'`` or null. All layouts are applied
    in one pass, each only to its matching bodies. Deduplication runs after parsing, when rows are small.
    """
    quote_exprs = []
    for name, layout in layouts.items():
        should_parse = fetch_succeeded() & (col("layout") == name)
        source_date, value = layout(when(should_parse, col("body")))
        quote_exprs.append(
            when(
                should_parse,
                struct(source_date.alias("source_date"), value.alias("value")),
            )
        )
    parsed = (
        feed_payloads.withColumn("quote", coalesce(*quote_exprs))
        .drop("url", "body")
        .dropDuplicates(["payload_id"])
    )
    error = (
        when(~fetch_succeeded(), "status")
        .when(col("layout").isNull() | ~col("layout").isin(*layouts), "feed")
        .when(expr("source_date IS NULL OR value IS NULL"), "content")
    )
    return nullify_on_error(
        parsed.select("*", "quote.*").drop("quote").withColumn("error", error),
        Quote._fields,
    )


def extract_rates(
    payloads: DataFrame,
    feeds: DataFrame,
    layouts: Mapping[str, Layout] = BUILT_IN_LAYOUTS,
) -> DataFrame:
    """Return one canonical observation per distinct payload, keeping failed payloads with their ``error``.

    In addition to the ``parse_quotes`` errors, ``'width'`` flags codes that exceed the warehouse column widths.
    """
    quotes = parse_quotes(payloads.join(feeds, "feed_id", "left"), layouts)
    validated = quotes.withColumn(
        "error", coalesce("error", when(too_wide(RATE_WIDTHS), "width"))
    )
    payload_cols = ["payload_id", "feed_id", "run_date", "fetched_at"]
    series_cols = ["unit", "reference_currency", "country", "source"]
    return nullify_on_error(validated, Quote._fields).select(
        *payload_cols, *Quote._fields, *series_cols, "error"
    )


def fx_extract_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract rates from all fetched responses, write the observations and quarantine the failures.

    In strict mode, any failure aborts the job before it publishes any output.
    """
    output_dir = output_dir or generate_folder_path(spark, "rate-extraction")
    payloads = read_documents(spark, data_dir, "fx_payloads")
    extracted = materialize(
        extract_rates(payloads, read_table(spark, data_dir, "fx_feeds"))
    )
    if strict:
        require_empty(rejected(extracted), "Some rate responses cannot be extracted")
    publish_snapshot(rejected(extracted), f"{output_dir}/quarantine")
    publish_snapshot(filter_valid_rows(extracted), f"{output_dir}/observations")
    return extracted.drop("feed_id")


def fx_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rate from responses that are a JSON array of quotes."""
    return _read_layout_quotes(spark, data_dir, "json_array")


def fx_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the buying rate from responses that wrap their quotes in a JSON object."""
    return _read_layout_quotes(spark, data_dir, "json_envelope")


def fx_html_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rate from localised free text on currency converter pages."""
    return _read_layout_quotes(spark, data_dir, "html_quote")


def fx_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rate from pages that publish it in an HTML table."""
    return _read_layout_quotes(spark, data_dir, "html_table")


def _read_layout_quotes(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    feeds = read_table(spark, data_dir, "fx_feeds").filter(col("layout") == layout)
    feed_payloads = read_documents(spark, data_dir, "fx_payloads").join(
        feeds, "feed_id"
    )
    return parse_quotes(feed_payloads, {layout: BUILT_IN_LAYOUTS[layout]}).select(
        "payload_id", *Quote._fields, "error"
    )


def summarize_feed_health(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per feed with its error counts, last successful run and the number of runs since then."""
    feed_stats = (
        extract_rates(payloads, feeds)
        .groupBy("feed_id")
        .agg(
            count("*").alias("n_payloads"),
            expr("count_if(error = 'status') AS n_status_errors"),
            expr("count_if(error = 'content') AS n_content_errors"),
            expr("count(DISTINCT if(error IS NULL, run_date, NULL)) AS good_runs"),
            expr("max(if(error IS NULL, run_date, NULL)) AS last_good_run"),
            F.max("source_date").alias("newest_source_date"),
        )
    )
    health = feeds.select("feed_id").join(feed_stats, "feed_id", "left").fillna(0)
    # The collected set of run dates is bounded: at most one entry per calendar day.
    with_runs = health.withColumn(
        "runs", payloads.agg(collect_set("run_date")).scalar()
    )
    runs_since_good = expr(
        "size(filter(runs, run -> last_good_run IS NULL OR run > last_good_run))"
    )
    return with_runs.withColumn("runs_since_good", runs_since_good.cast("bigint")).drop(
        "runs"
    )


def fx_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report health metrics that identify failing, inactive or stale rate feeds."""
    return summarize_feed_health(
        read_documents(spark, data_dir, "fx_payloads"),
        read_table(spark, data_dir, "fx_feeds"),
    )
