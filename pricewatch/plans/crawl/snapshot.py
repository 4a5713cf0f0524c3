"""Price snapshot job: join cities, categories and price lists into one CSV snapshot per run and city.

A city is written only when its category tree and the page of every listed category are valid. Downstream jobs
would treat prices missing from a partial snapshot as deletions.

New data is detected from fetch counts, without reading page bodies. Bodies are scanned only for runs with new
fetches, and pages are parsed only for pending cities.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from pricewatch.operators.conform import require_empty
from pricewatch.operators.joins import lacking_key, lookup, semi_join_with_pushdown
from pricewatch.plans.crawl.discovery import open_city_table, extract_cities
from pricewatch.plans.crawl.pages import (
    get_latest_fetches,
    parse_price_lists,
    parse_trees,
)
from pricewatch.schemas import CATEGORY_RUN_KEY, CITY_RUN_KEY
from pricewatch.sources.snapshot_store import CSV_COLUMNS, SnapshotStore
from pricewatch.sources.tables import read_documents, read_table
from pricewatch.sources.workspace import (
    materialize,
    generate_folder_path,
    temporary_folder,
)

log = logging.getLogger(__name__)


def join_city_pages(pages: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per city and listed category, with the ``prices`` from its latest page.

    A city without categories keeps one row. ``tree_state`` and ``page_state`` are ``'ok'``, ``'missing'`` or
    the page's error, and ``page_state`` is null where there is no category.
    """
    state = coalesce("error", lit("ok"))
    trees = get_latest_fetches(parse_trees(pages), CITY_RUN_KEY, "categories")
    price_lists = get_latest_fetches(
        parse_price_lists(pages), CATEGORY_RUN_KEY, "prices"
    )
    with_tree = cities.join(
        trees.withColumn("tree_state", state).drop("error"), list(CITY_RUN_KEY), "left"
    )
    categories = with_tree.select(
        "*", posexplode_outer("categories").alias("category_pos", "entry")
    ).selectExpr(
        *CITY_RUN_KEY,
        "city",
        "coalesce(tree_state, 'missing') AS tree_state",
        "category_pos",
        "entry.*",
    )
    with_page = categories.join(
        price_lists.withColumn("page_state", state).drop("error"),
        list(CATEGORY_RUN_KEY),
        "left",
    )
    return with_page.withColumn(
        "page_state", expr("nvl2(category_code, coalesce(page_state, 'missing'), NULL)")
    )


def summarize_city_crawls(city_pages: DataFrame) -> DataFrame:
    """Return each city's price count and sum, plus an ``error`` naming a failed or missing page, if any."""
    error_message = when(
        col("tree_state") != "ok", format_string("tree: %s", "tree_state")
    ).when(
        col("page_state") != "ok",
        format_string("category %s: %s", "category_code", "page_state"),
    )
    return city_pages.groupBy(*CITY_RUN_KEY, "city").agg(
        expr("coalesce(sum(array_size(prices)), 0) AS n_rows"),
        expr(
            "coalesce(sum(aggregate(prices.price, 0D, (total, price) -> total + price)), 0D) AS price_sum"
        ),
        F.min(error_message).alias("error"),
    )


def explode_prices(city_pages: DataFrame) -> DataFrame:
    """Return one row per price with its city and category; ``line`` preserves tree and page order."""
    exploded = city_pages.select("*", posexplode("prices").alias("pos", "entry"))
    line_expr = "shiftleft(cast(category_pos AS bigint), 32) + pos AS line"
    return exploded.select("*", "entry.*").selectExpr("run_id", *CSV_COLUMNS, line_expr)


def join_home_page_results(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Join runs ``(run_id, n_pages)`` to their cities; a failed or missing home page yields one error row with no city."""
    discovered = extract_cities(
        semi_join_with_pushdown(pages.filter("kind = 'home'"), runs, ["run_id"])
    )
    return runs.join(discovered, "run_id", "left").withColumn(
        "error", expr("if(n_pages = 0, 'missing', error)")
    )


def count_home_pages(pages: DataFrame) -> DataFrame:
    return pages.groupBy("run_id").agg(expr("count_if(kind = 'home') AS n_pages"))


def ingest_new_home_pages(pages: DataFrame, store: SnapshotStore) -> None:
    """Upsert home page results into the store for new runs and runs with a new home page fetch."""
    with temporary_folder(pages.sparkSession):
        runs = materialize(
            lacking_key(
                count_home_pages(pages), store.homes.read(), ["run_id", "n_pages"]
            )
        )
        if not runs.isEmpty():
            store.homes.upsert(join_home_page_results(pages, runs))


def write_snapshots(pages: DataFrame, cities: DataFrame, store: SnapshotStore) -> None:
    """Write snapshots for complete cities not yet in the store. Failed cities are retried after a new fetch."""
    store.recover()
    with temporary_folder(pages.sparkSession):
        fetch_counts = pages.groupBy(*CITY_RUN_KEY).agg(count("*").alias("n_pages"))
        unwritten = (
            lacking_key(cities, store.manifest(), CITY_RUN_KEY)
            .join(fetch_counts, list(CITY_RUN_KEY), "left")
            .fillna(0)
        )
        pending = materialize(
            lacking_key(unwritten, store.failed_attempts(), [*CITY_RUN_KEY, "n_pages"])
        )
        n_pending = pending.count()
        log.info("%d cities are waiting to be written", n_pending)
        if n_pending:
            city_pages = materialize(
                join_city_pages(
                    semi_join_with_pushdown(pages, pending, CITY_RUN_KEY), pending
                )
            )
            store.write(
                summarize_city_crawls(city_pages).join(
                    pending.drop("city"), list(CITY_RUN_KEY)
                ),
                explode_prices(city_pages),
            )


def city_price_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discovery_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one CSV snapshot per run and complete city, and return the prices of those cities.

    Cities come from the home pages, or from the ``city_discovery`` output in ``discovery_dir``. Cities already
    in the output folder are neither parsed nor written again. In strict mode an incomplete city or a
    failed or missing home page fails the job, but only after the complete cities are written.
    """
    store = SnapshotStore(
        spark, output_dir or generate_folder_path(spark, "price-snapshots")
    )
    pages = read_documents(spark, data_dir, "price_pages")
    if discovery_dir:
        store.homes.upsert(
            open_city_table(spark, discovery_dir)
            .read()
            .withColumn("n_pages", lit(None).cast("bigint"))
        )
    else:
        ingest_new_home_pages(pages, store)
    write_snapshots(pages, store.cities(), store)
    if strict:
        require_empty(store.failures(), "Some runs or cities are incomplete")
    return store.prices()


def price_snapshot_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the snapshot job: skip cities already written, write the rest, and return every city's status.

    A city counts as written if the crawl log or the output manifest marks it as such. ``path`` is its logical name;
    files are stored by city code, so cities with ``name_shared`` do not overwrite one another.
    """
    store = SnapshotStore(
        spark, output_dir or generate_folder_path(spark, "price-snapshots")
    )
    store.recover()
    pages = read_documents(spark, data_dir, "price_pages")
    ingest_new_home_pages(pages, store)
    cities = store.cities()
    logged_writes = read_table(spark, data_dir, "crawl_log").filter("state = 'written'")
    written_keys = (
        logged_writes.select(*CITY_RUN_KEY)
        .union(store.manifest().select(*CITY_RUN_KEY))
        .distinct()
    )
    write_snapshots(pages, lacking_key(cities, written_keys, CITY_RUN_KEY), store)

    shared_name_flags = cities.groupBy("run_id", "city").agg(
        expr("count(*) > 1 AS name_shared")
    )
    report = (
        lookup(cities, shared_name_flags, ["run_id", "city"])
        .join(written_keys.withColumn("skipped", lit(True)), list(CITY_RUN_KEY), "left")
        .join(
            store.manifest().select(*CITY_RUN_KEY, "n_rows"), list(CITY_RUN_KEY), "left"
        )
    )
    state = (
        when(col("skipped"), "skipped")
        .when(col("n_rows").isNotNull(), "written")
        .otherwise("failed")
    )
    return report.withColumn("state", state).selectExpr(
        *CITY_RUN_KEY,
        "city",
        "state",
        "if(state = 'written', n_rows, NULL) AS n_rows",
        "if(state = 'failed', NULL, format_string('prices/%s/%s.csv', run_id, city)) AS path",
        "name_shared",
    )
