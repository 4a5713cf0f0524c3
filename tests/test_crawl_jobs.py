"""Compare page extraction and snapshot jobs with page-by-page reference implementations."""

import pytest
from pyspark.sql.functions import raise_error, when

from pricewatch.operators.conform import RejectedRowsError
from pricewatch.operators.markup import select_html
from pricewatch.plans.crawl import extraction
from pricewatch.plans.crawl.discovery import build_requests, city_discovery
from pricewatch.plans.crawl.monitoring import crawl_completeness
from pricewatch.plans.crawl.outcomes import crawl_run_outcomes
from pricewatch.plans.crawl.snapshot import city_price_snapshot, price_snapshot_resume
from pricewatch.sources.snapshot_store import CSV_COLUMNS, SnapshotStore
from pricewatch.sources.versioned import SnapshotTable
from pricewatch.sources.workspace import settings
from tests.brute_force.common import part
from tests.brute_force.crawl import (
    selected_links,
    extract_page_entries,
    selected_elements,
)
from tests.columns import with_schema_check
from tests.samples import home_page, page, price_page, tree_page
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    plans_written,
    collect_rows,
    read_csv_snapshots,
)


def test_form_fields(spark, tables, crawl):
    assert_rows_equal(
        with_schema_check(extraction.extract_form_fields)(spark, tables.path),
        crawl.forms(),
    )


def test_categories(spark, tables, crawl):
    expected = extract_page_entries(crawl.pages("tree"), "category_code", "category")
    assert_rows_equal(
        with_schema_check(extraction.extract_categories)(spark, tables.path), expected
    )


def test_prices_are_parsed_once_with_filter_pushdown(spark, tables, crawl):
    prices_df = with_schema_check(extraction.extract_prices)(spark, tables.path)
    assert_rows_equal(
        prices_df, extract_page_entries(crawl.pages("prices"), "name", "price")
    )
    assert get_executed_plan(prices_df).count(
        "find_elements("
    ) == 1 and "EqualTo(kind,prices)" in get_executed_plan(prices_df)


def test_selectors(spark, tables):
    assert_rows_equal(
        with_schema_check(extraction.html_select)(spark, tables.path),
        selected_elements(tables),
    )


def test_positional_link_selection(spark, tables):
    assert_rows_equal(
        with_schema_check(extraction.positional_link_picks)(spark, tables.path),
        selected_links(tables),
    )


def test_requests(spark, tables, crawl):
    assert_rows_equal(
        with_schema_check(build_requests)(spark, tables.path), crawl.requests()
    )


def test_completeness(spark, tables, crawl):
    assert_rows_equal(
        with_schema_check(crawl_completeness)(spark, tables.path), crawl.completeness()
    )


def test_snapshot_job_writes_one_file_per_complete_discovered_city(
    spark, tables, crawl, tmp_path, output
):
    discovery_dir = str(tmp_path / "discovery")
    complete_snapshots = crawl.snapshots()
    assert_rows_equal(
        with_schema_check(city_discovery)(spark, tables.path, discovery_dir),
        crawl.discovery(),
    )
    prices_df = with_schema_check(city_price_snapshot)(
        spark, tables.path, output, discovery_dir
    )
    assert_rows_equal(
        prices_df, [row for rows in complete_snapshots.values() for row in rows]
    )

    expected_files = [
        [part(row, CSV_COLUMNS) for row in rows] for rows in complete_snapshots.values()
    ]
    assert [] in expected_files and read_csv_snapshots(output) == sorted(
        expected_files, key=repr
    )
    store = SnapshotStore(spark, output)
    expected_counts = [
        (*city_key, len(rows)) for city_key, rows in complete_snapshots.items()
    ]
    assert_rows_equal(
        store.manifest().select("run_id", "city_code", "n_rows"), expected_counts
    )
    failures = {
        (row["run_id"], row["city_code"]): row["error"]
        for row in collect_rows(store.failures())
    }
    assert (
        failures.keys()
        == crawl.cities().keys() - complete_snapshots.keys() | crawl.failed_runs()
    )
    assert {
        "tree: missing",
        "tree: content",
        "category 012: missing",
        "category 007: content",
    } <= {*failures.values()}


def test_strict_snapshot_job_fails_after_writing_the_complete_cities(
    spark, tables, crawl, output
):
    with pytest.raises(RejectedRowsError, match="incomplete"):
        city_price_snapshot(spark, tables.path, output, strict=True)
    assert len(read_csv_snapshots(output)) == len(crawl.snapshots())


def test_resume_skips_written_cities_and_is_idempotent(spark, tables, crawl, output):
    expected = crawl.resumed()
    assert_rows_equal(
        with_schema_check(price_snapshot_resume)(spark, tables.path, output), expected
    )
    files = read_csv_snapshots(output)
    assert len(files) == sum(city["state"] == "written" for city in expected)

    expected_on_rerun = [
        {**city, "state": city["state"].replace("written", "skipped"), "n_rows": None}
        for city in expected
    ]
    assert_rows_equal(
        price_snapshot_resume(spark, tables.path, output), expected_on_rerun
    )
    assert read_csv_snapshots(output) == files


def test_resume_with_too_many_pending_cities_to_broadcast(spark, tables, crawl):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(price_snapshot_resume(spark, tables.path), crawl.resumed())


def city_pages(run_id, city_code, name, price):
    tree = page(run_id, "tree", tree_page(("007", name)), city_code)
    return [tree, page(run_id, "prices", price_page((name, price)), city_code, "007")]


@pytest.fixture
def forbid_parsing(monkeypatch):
    """Return a function that patches the HTML parser to fail on any page containing the given marker."""

    def patch_parser(marker):
        def guarded_select_html(body, **selections):
            return select_html(
                when(body.contains(marker), raise_error("parsed again")).otherwise(
                    body
                ),
                **selections,
            )

        monkeypatch.setattr(
            "pricewatch.plans.crawl.pages.select_html", guarded_select_html
        )

    return patch_parser


def test_rerun_parses_only_new_pages(spark, inbox, output, forbid_parsing):
    cities = [("01", "old"), ("02", "old"), ("03", "old")]
    inbox.add(
        "price_pages",
        [page("r1", "home", home_page(*cities)), *city_pages("r1", "01", "old", "1")],
    )
    inbox.add(
        "price_pages",
        [*city_pages("r1", "02", "old", "?"), *city_pages("r1", "03", "retried", "?")],
    )
    assert city_price_snapshot(spark, inbox.path, output).count() == 1

    forbid_parsing("old")
    inbox.add(
        "price_pages",
        [
            page("r2", "home", home_page(("01", "Sur"))),
            *city_pages("r2", "01", "new", "2"),
        ],
    )
    with plans_written() as plans:
        city_price_snapshot(spark, inbox.path, output)
    scans = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "ReadSchema" in node and "body:string" in node
    ]
    assert scans and all("EqualTo(run_id,r2)" in scan for scan in scans)

    inbox.add("price_pages", city_pages("r1", "03", "retried", "3"))
    prices_df = city_price_snapshot(spark, inbox.path, output).select(
        "run_id", "city_code", "price"
    )
    assert_rows_equal(
        prices_df, [("r1", "01", 1.0), ("r2", "01", 2.0), ("r1", "03", 3.0)]
    )


def test_failed_home_page_is_reported_and_fails_strict_mode_until_refetched(
    spark, inbox, output
):
    inbox.add(
        "price_pages",
        [
            page("r1", "home", home_page(), status=500),
            page("r2", "tree", tree_page(), "01"),
        ],
    )
    with pytest.raises(RejectedRowsError, match="home: "):
        city_price_snapshot(spark, inbox.path, output, strict=True)
    assert_rows_equal(
        SnapshotStore(spark, output).failures(),
        [("r1", None, "home: status"), ("r2", None, "home: missing")],
    )
    inbox.add(
        "price_pages",
        [page(run_id, "home", home_page(), minute=1) for run_id in ("r1", "r2")],
    )
    assert_rows_equal(city_price_snapshot(spark, inbox.path, output, strict=True), [])


def test_every_run_gets_one_outcome(spark, inbox, output, forbid_parsing):
    two_city_html = home_page(("01", "Sur"), ("02", "Norte"))
    home_pages = [
        page(run_id, "home", two_city_html)
        for run_id in ("good", "half", "none", "relapse")
    ]
    home_pages += [
        page("relapse", "home", None, minute=1),
        page("deserted", "home", home_page()),
        home_pages[0],
    ]
    cities = [
        ("good", "01", "stored", "?"),
        ("good", "02", "Sal", "1"),
        ("half", "01", "Sal", "1"),
    ]
    cities += [
        ("half", "09", "Sal", "1"),
        ("none", "01", "Sal", "?"),
        ("homeless", "01", "Sal", "1"),
    ]
    inbox.add(
        "price_pages",
        [*home_pages, *(row for city in cities for row in city_pages(*city))],
    )
    log_entries = [("good", "01", "written")] * 2 + [
        ("half", "02", "fetched"),
        ("noted", "01", "written"),
    ]
    inbox.add(
        "crawl_log",
        [dict(zip(["run_id", "city_code", "state"], entry)) for entry in log_entries],
    )

    forbid_parsing("stored")
    with pytest.raises(RejectedRowsError, match="'run_id': 'half'"):
        with_schema_check(crawl_run_outcomes)(spark, inbox.path, output, strict=True)
    expected = [
        ("good", None, 2, 1, 1, 0, "ok"),
        ("half", None, 2, 0, 1, 1, "partial"),
        ("none", None, 2, 0, 0, 2, "failed"),
        ("deserted", None, 0, 0, 0, 0, "empty"),
        ("relapse", "content", 0, 0, 0, 0, "failed"),
        ("homeless", "missing", 0, 0, 0, 0, "failed"),
        ("noted", "missing", 0, 0, 0, 0, "failed"),
    ]
    assert_rows_equal(SnapshotTable(spark, f"{output}/run_outcomes").read(), expected)
