"""Tests for price load, sync and summary jobs that need checks beyond their reference SQL."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from pricewatch.operators.sync import EmptySnapshotError
from pricewatch.plans.prices import sql, summaries
from pricewatch.plans.prices.change_log import price_sync_change_log
from pricewatch.plans.prices.cities import city_price_levels
from pricewatch.plans.prices.end_to_end import price_pages_to_table
from pricewatch.plans.prices.load import price_warehouse_load, snapshot_csv_load
from pricewatch.plans.prices.names import product_name_clusters
from pricewatch.plans.prices.sync import (
    price_guarded_sync,
    price_snapshot_sync,
    price_table,
)
from pricewatch.schemas import CATEGORY_KEY, CITY_KEY, ITEM_KEY, PRODUCT_KEY
from pricewatch.sources.versioned import SnapshotTable
from tests.brute_force import prices
from tests.brute_force.common import group_by, get_key
from tests.columns import with_schema_check
from tests.samples import (
    EDGE_CASE_ROWS,
    home_page,
    january_date,
    page,
    price_page,
    tree_page,
)
from tests.support import (
    Stopped,
    assert_rows_equal,
    collect_rows,
    fail_at_commit,
    median_prices,
    read_csv_snapshots,
)


def test_csv_load_stages_valid_records_and_quarantines_invalid_records(
    spark, tables, output
):
    expected = [
        record for file in tables["price_files"] for record in prices.load_file(file)
    ]
    assert {record["error"] for record in expected} == {
        None,
        "header",
        "fields",
        "price",
        "width",
    }
    assert_rows_equal(
        with_schema_check(snapshot_csv_load)(spark, tables.path, output), expected
    )
    assert_rows_equal(
        SnapshotTable(spark, f"{output}/staging").read(),
        [row for row in expected if not row["error"]],
    )
    assert_rows_equal(
        SnapshotTable(spark, f"{output}/quarantine").read(),
        [row for row in expected if row["error"]],
    )


def test_csv_load_from_directory_matches_load_from_table(spark, tmp_path):
    for file in EDGE_CASE_ROWS["price_files"]:
        (tmp_path / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["path"]).write_bytes(file["content"].encode())
    expected = [
        record
        for file in EDGE_CASE_ROWS["price_files"]
        for record in prices.load_file(file)
    ]
    assert_rows_equal(
        snapshot_csv_load(spark, str(tmp_path), loose_files=True).drop("path"), expected
    )


def test_warehouse_load_is_idempotent(spark, tables, output):
    price_warehouse_load(spark, tables.path, output)
    assert_rows_equal(
        price_warehouse_load(spark, tables.path, output),
        tables.sql(sql.WAREHOUSE_COUNTS_SQL),
    )


def test_snapshot_sync_is_idempotent(spark, tables, output):
    price_snapshot_sync(spark, tables.path, output)
    assert_rows_equal(
        price_snapshot_sync(spark, tables.path, output),
        tables.sql(sql.SYNCED_PRICES_SQL),
    )
    null_key_rows = [
        {**row, "error": "item"}
        for row in tables["price_staging"]
        if None in get_key(row, ITEM_KEY)
    ]
    assert_rows_equal(
        SnapshotTable(spark, f"{output}/quarantine").read(), null_key_rows
    )


def test_guarded_sync_skips_deletes_and_reports_cities_with_short_or_missing_snapshots(
    spark, inbox, output
):
    def make_items(names_by_city, **overrides):
        base_row = {
            "country": "MEX",
            "category_code": "007",
            "price": 1.0,
            "row_id": 1,
            **overrides,
        }
        return [
            {**base_row, "city_code": city, "name": name}
            for city, names in names_by_city.items()
            for name in names
        ]

    inbox.add(
        "price_table",
        make_items(dict.fromkeys(["whole", "short", "paused", "missing"], "abcde")),
    )
    inbox.add(
        "price_staging",
        make_items(
            {"whole": "abcde", "short": "abcde", "paused": "abce"},
            run_date=january_date(1),
        ),
    )
    inbox.add(
        "price_staging",
        make_items({"whole": "abcd", "short": "af"}, run_date=january_date(2)),
    )
    with_schema_check(price_guarded_sync)(spark, inbox.path, output)
    changed_df = price_guarded_sync(spark, inbox.path, output).filter(
        "updated_at IS NOT NULL"
    )
    expected = [("whole", "e", False), ("paused", "d", False), ("short", "f", True)]
    assert_rows_equal(
        changed_df.selectExpr("city_code", "name", "deleted_at IS NULL"), expected
    )
    held_back_df = (
        SnapshotTable(spark, f"{output}/held_back")
        .read()
        .select("city_code", "verdict", "n_items", "baseline")
    )
    assert_rows_equal(
        held_back_df, [("short", "short", 2, 5), ("missing", "missing", None, None)]
    )


def test_change_log_matches_sequential_sync_and_resumes_after_failure(
    spark, tables, output
):
    with fail_at_commit("prices", tag="2024-01-13"), pytest.raises(Stopped):
        price_sync_change_log(spark, tables.path, output)
    synced_rows = [
        row for row in tables["price_staging"] if row["run_date"] < january_date(13)
    ]
    assert_rows_equal(
        price_table(spark, output).read(),
        prices.sync_run_by_run(tables["price_table"], synced_rows)[0],
    )

    expected_table, expected_log = prices.sync_run_by_run(
        tables["price_table"], tables["price_staging"]
    )
    assert_rows_equal(price_sync_change_log(spark, tables.path, output), expected_log)
    assert_rows_equal(price_table(spark, output).read(), expected_table)
    last_commit = price_table(spark, output).commits()[-1]
    assert spark.read.parquet(last_commit.path).count() == sum(
        row["run_date"].isoformat() == last_commit.tag for row in expected_log
    )


def test_price_sync_rejects_empty_snapshot(spark, inbox):
    inbox.add("price_table", EDGE_CASE_ROWS["price_table"])
    inbox.add("price_staging", [])
    with pytest.raises(EmptySnapshotError):
        price_snapshot_sync(spark, inbox.path)


def test_pipeline_produces_same_table_when_restarted_at_each_stage(
    spark, tables, crawl, output
):
    for stage in ("manifest", "loaded"):
        with fail_at_commit(stage), pytest.raises(Stopped):
            with_schema_check(price_pages_to_table)(spark, tables.path, output)
    assert_rows_equal(
        price_pages_to_table(spark, tables.path, output),
        prices.sync_prices_from_pages(tables),
    )
    assert len(read_csv_snapshots(output)) == len(crawl.snapshots())
    valid_cities = {
        city for city, rows in crawl.snapshots().items() if all(map(prices.fits, rows))
    }
    excluded = crawl.cities().keys() - valid_cities | crawl.failed_runs()
    assert_rows_equal(
        SnapshotTable(spark, f"{output}/left_out").read().drop("error"), excluded
    )


def test_pipeline_processes_runs_incrementally_and_ignores_late_older_run(
    spark, inbox, output
):
    inbox.add("price_table", [])
    for run_id, price in [("day 1", "3"), ("day 3", "4"), ("day 2", "9")]:
        home = page(run_id, "home", home_page(("01", "Sur")))
        tree = page(run_id, "tree", tree_page(("007", "A")), "01")
        inbox.add(
            "price_pages",
            [
                home,
                tree,
                page(run_id, "prices", price_page(("Sal", price)), "01", "007"),
            ],
        )
        prices_df = price_pages_to_table(spark, inbox.path, output)
    assert_rows_equal(
        prices_df.selectExpr("price", "deleted_at IS NULL"), [(3.0, False), (4.0, True)]
    )


def test_pipeline_without_pages_deletes_nothing(spark, inbox):
    inbox.add("price_table", EDGE_CASE_ROWS["price_table"])
    inbox.add("price_pages", [])
    assert_rows_equal(
        price_pages_to_table(spark, inbox.path), EDGE_CASE_ROWS["price_table"]
    )


def test_name_clusters_match_pairwise_comparison(spark, tables):
    assert_rows_equal(
        with_schema_check(product_name_clusters)(spark, tables.path),
        prices.cluster_names(tables),
    )


def test_city_price_levels(spark, tables):
    expected = prices.fit_price_levels(median_prices(tables))
    assert_rows_equal(
        with_schema_check(city_price_levels)(spark, tables.path),
        expected,
        tolerance=1e-5,
    )


def test_distinct_counts_merge_sketches_across_runs(spark, tables, inbox, output):
    staged_rows = [
        row for row in tables["price_staging"] if None not in get_key(row, ITEM_KEY)
    ]
    new_rows = [
        {**row, "run_date": row["run_date"] + timedelta(days=22), "name": "New"}
        for row in staged_rows[:500]
    ]
    inbox.add("price_staging", new_rows)
    with_schema_check(summaries.approx_distinct_products)(spark, tables.path, output)
    estimates = collect_rows(
        summaries.approx_distinct_products(spark, inbox.path, output)
    )

    def expand_by_grain(row):
        day = row["run_date"]
        period_starts = {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "all": None,
        }
        return [
            {**row, "grain": grain, "period_start": start}
            for grain, start in period_starts.items()
        ]

    group_key = ["country", "grain", "period_start"]
    groups = group_by(
        (
            period_row
            for row in staged_rows + new_rows
            for period_row in expand_by_grain(row)
        ),
        group_key,
    )
    assert len(estimates) == len(groups)
    for estimate in estimates:
        for column, distinct_key in [
            ("n_products", PRODUCT_KEY),
            ("n_items", ITEM_KEY),
        ]:
            exact_count = len(
                {
                    get_key(row, distinct_key)
                    for row in groups[get_key(estimate, group_key)]
                }
            )
            assert estimate[column] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    rows_by_category = group_by(tables.sql(sql.CLEAN_PRICES_SQL), CATEGORY_KEY)
    estimates = collect_rows(
        with_schema_check(summaries.approx_price_quantiles)(spark, tables.path)
    )
    assert len(estimates) == len(rows_by_category)
    for estimate in estimates:
        sorted_prices = sorted(
            row["price"] for row in rows_by_category[get_key(estimate, CATEGORY_KEY)]
        )
        assert estimate["n_prices"] == len(sorted_prices)
        for percentile in (10, 50, 90, 99):
            min_rank = math.floor((percentile - 0.5) / 100 * len(sorted_prices))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(sorted_prices))
            assert (
                estimate[f"p{percentile}"]
                in sorted_prices[max(min_rank - 1, 0) : max_rank]
            )


def test_audit_sample_draws_active_rows_from_every_city(spark, tables):
    cities = group_by(
        (
            row
            for row in tables["price_table"]
            if row["city_code"] and not row["deleted_at"]
        ),
        CITY_KEY,
    )
    samples = group_by(
        collect_rows(
            with_schema_check(summaries.price_audit_sample)(spark, tables.path)
        ),
        CITY_KEY,
    )
    assert samples.keys() == cities.keys()
    for city, sample in samples.items():
        population = {row["price_id"] for row in cities[city]}
        assert sorted(row["draw_no"] for row in sample) == list(
            range(1, min(5, len(population)) + 1)
        )
        assert len({row["price_id"] for row in sample} & population) == len(sample)
        assert sum(row["weight"] for row in sample) == pytest.approx(len(population))


def test_audit_sample_is_uniform_and_depends_only_on_seed(spark):
    prices_df = spark.range(20_000).selectExpr(
        "'MEX' AS country",
        "string(id div 20) AS city_code",
        "id AS price_id",
        "NULL AS deleted_at",
    )

    def sample_price_ids(df, seed):
        return {
            row["price_id"]
            for row in collect_rows(summaries.sample_for_audit(df, 5, seed))
        }

    sampled_ids = sample_price_ids(prices_df, 1)
    assert (
        sample_price_ids(prices_df.repartition(3), 1)
        == sampled_ids
        != sample_price_ids(prices_df, 2)
    )
    counts_by_position = Counter(price_id % 20 for price_id in sampled_ids)
    assert len(counts_by_position) == 20 and all(
        200 < count < 300 for count in counts_by_position.values()
    )
