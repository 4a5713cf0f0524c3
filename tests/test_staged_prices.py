"""Tests that jobs on staged prices shuffle once, into partitions of bounded size. All price data is synthetic."""

import random
import re
from datetime import date

import pytest

from pricewatch.operators.sequences import ROWS_PER_SLICE_SETTING
from pricewatch.plans.models.segments import city_price_segments
from pricewatch.plans.prices import (
    change_log,
    cities,
    cleaning,
    comparison,
    dynamics,
    sql,
    summaries,
)
from pricewatch.sources.workspace import settings
from pricewatch.streaming.prices import latest_price_stream
from pricewatch.streaming.sql import LATEST_PRICES_SQL
from tests.brute_force import prices
from tests.support import assert_rows_equal, get_executed_plan, plans_written

SMALL_SLICE_CONF = {ROWS_PER_SLICE_SETTING: "16"}
REPORT_JOBS = [
    dynamics.price_outliers,
    latest_price_stream,
    summaries.approx_price_quantiles,
    comparison.category_price_rollup,
    dynamics.chained_price_index,
    cities.city_price_levels,
    city_price_segments,
    dynamics.price_change_frequency,
]


@pytest.fixture
def staged(inbox):
    rng = random.Random(22)
    items = (
        [(city, name) for city in ("01", "02", "03") for name in "abc"]
        + [("01", "a")] * 30
        + [("04", "a")]
    )
    listings = [
        (day, *item) for day in range(10, 17) for item in items if rng.random() < 0.8
    ]
    base_row = {"country": "MEX", "category_code": "005"}
    rows = [
        dict(
            base_row,
            row_id=i,
            run_date=date(2024, 1, day),
            city_code=city,
            name=name,
            price=rng.choice([1, 1, 1, 9]),
        )
        for i, (day, city, name) in enumerate(listings)
    ]
    inbox.add("price_staging", rows)
    inbox.add("price_table", [])
    return inbox


def test_dedup_keeps_last_values_and_first_positions_in_single_shuffle(spark, staged):
    expected = staged.sql(sql.DEDUPLICATED_PRICES_SQL)
    with plans_written() as plans:
        deduplicated_df = cleaning.price_dedup_last_wins(spark, staged.path)
    assert (
        not plans
        and len(re.findall("Exchange", get_executed_plan(deduplicated_df))) == 1
    )
    assert_rows_equal(deduplicated_df, expected)
    with settings(spark, SMALL_SLICE_CONF):
        assert_rows_equal(cleaning.price_dedup_last_wins(spark, staged.path), expected)


@pytest.mark.parametrize("values", [{ROWS_PER_SLICE_SETTING: "200"}, SMALL_SLICE_CONF])
def test_cleaning_partition_count_scales_with_row_count(
    spark, staged, monkeypatch, values
):
    monkeypatch.setattr("pricewatch.operators.sequences._ROWS_PER_SLICE", 1)
    with settings(spark, values):
        clean_df = cleaning.daily_clean_prices(spark, staged.path)
    assert clean_df.rdd.getNumPartitions() > 10
    assert_rows_equal(clean_df, staged.sql(sql.CLEAN_PRICES_SQL))


@pytest.mark.parametrize("values", [{}, SMALL_SLICE_CONF])
def test_change_log_does_not_materialize_snapshots(spark, staged, values):
    with settings(spark, values), plans_written() as plans:
        changes_df = change_log.price_sync_change_log(spark, staged.path)
    assert_rows_equal(
        changes_df, prices.sync_run_by_run([], staged["price_staging"])[1]
    )
    dedup_plans = [plan for plan in plans if "_latest" in plan]
    assert dedup_plans and all("is_first" in plan for plan in dedup_plans)


def test_basket_cost_collects_only_basket_prices(spark, staged):
    with plans_written() as plans:
        costs_df = comparison.city_basket_cost(spark, staged.path)
    assert_rows_equal(costs_df, staged.sql(sql.BASKET_COSTS_SQL))
    assert not any("FILTER (WHERE isnotnull(slot" in plan for plan in plans)


@pytest.mark.parametrize("report", REPORT_JOBS)
def test_reports_repartition_by_item_before_aggregating(spark, staged, report):
    with plans_written() as plans:
        plans.append(get_executed_plan(report(spark, staged.path)))
    pattern = r"hashpartitioning\(country#\d+, city_code#\d+, category_code#\d+, name#\d+, \d+\), REPARTITION_BY_NUM"
    assert any(re.search(pattern, plan) for plan in plans)


def test_rollup_partition_count_scales_with_row_count(spark, staged, monkeypatch):
    monkeypatch.setattr("pricewatch.operators.sequences._ROWS_PER_SLICE", 2)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, single_partition_conf):
        rollup_df = comparison.category_price_rollup(spark, staged.path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert len(rollup_df.inputFiles()) > 10
    assert_rows_equal(rollup_df, staged.sql(sql.PRICE_ROLLUP_SQL))


def test_new_stream_cleans_backlog_once(spark, staged):
    with plans_written() as plans:
        latest_df = latest_price_stream(spark, staged.path)
    assert_rows_equal(latest_df, staged.sql(LATEST_PRICES_SQL))
    assert sum("max_by" in plan for plan in plans) == 1
