"""Report the outcome of each crawl run to prevent silent failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from pricewatch.operators.conform import require_empty
from pricewatch.operators.joins import lacking_key, semi_join_with_pushdown
from pricewatch.plans.crawl.snapshot import (
    summarize_city_crawls,
    count_home_pages,
    join_home_page_results,
    join_city_pages,
)
from pricewatch.schemas import CITY_RUN_KEY
from pricewatch.sources.tables import read_documents, read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import (
    materialize,
    generate_folder_path,
    temporary_folder,
)


def run_outcomes(pages: DataFrame, crawl_log: DataFrame) -> DataFrame:
    """Return city counts by state and the ``outcome`` for each run in the pages or the crawl log.

    Pages of cities already logged as written are not parsed.
    """
    run_records = pages.select("run_id", "kind").unionByName(
        crawl_log.select("run_id"), allowMissingColumns=True
    )
    home_results = materialize(
        join_home_page_results(pages, materialize(count_home_pages(run_records)))
    )
    listed_cities = home_results.filter("city_code IS NOT NULL").select(
        *CITY_RUN_KEY, "city"
    )
    pending = materialize(
        lacking_key(listed_cities, crawl_log.filter("state = 'written'"), CITY_RUN_KEY)
    )
    crawls_by_run = summarize_city_crawls(
        join_city_pages(semi_join_with_pushdown(pages, pending, CITY_RUN_KEY), pending)
    ).groupBy("run_id")
    city_counts = crawls_by_run.agg(
        expr("count_if(error IS NULL) AS n_complete"), count("error").alias("n_failed")
    )

    runs = home_results.groupBy("run_id").agg(
        F.max("error").alias("home_error"), count("city_code").alias("n_cities")
    )
    outcome = (
        when(col("home_error").isNotNull(), "failed")
        .when(col("n_cities") == 0, "empty")
        .when(col("n_failed") == 0, "ok")
        .when(col("n_failed") == col("n_cities"), "failed")
        .otherwise("partial")
    )
    n_skipped = expr("n_cities - n_complete - n_failed AS n_skipped")
    run_stats = runs.join(city_counts, "run_id", "left").fillna(0)
    return run_stats.select(
        *runs.columns, n_skipped, "n_complete", "n_failed", outcome.alias("outcome")
    )


def crawl_run_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one outcome per crawl run: ``'ok'``, ``'empty'``, ``'partial'`` or ``'failed'``.

    In strict mode, a failed or partial run fails the job after the write, with an error identifying the run.
    """
    output_dir = output_dir or generate_folder_path(spark, "run-outcomes")
    with temporary_folder(spark):
        pages = read_documents(spark, data_dir, "price_pages")
        crawl_log = read_table(spark, data_dir, "crawl_log")
        outcomes = publish_snapshot(
            run_outcomes(pages, crawl_log), f"{output_dir}/run_outcomes"
        )
    if strict:
        require_empty(
            outcomes.filter("outcome IN ('failed', 'partial')").orderBy("run_id"),
            "Some runs are incomplete",
        )
    return outcomes
