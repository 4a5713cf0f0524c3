"""Tests that the volume guard counts items in partitions of bounded size. All price data is synthetic."""

import re

import pytest

from pricewatch.operators.sequences import ROWS_PER_SLICE_SETTING
from pricewatch.plans.prices.history import snapshot_volume_guard
from pricewatch.schemas import ITEM_KEY
from pricewatch.sources.workspace import settings
from tests.samples import january_date
from tests.support import assert_rows_equal, plans_written


@pytest.mark.parametrize("values", [{}, {ROWS_PER_SLICE_SETTING: "16"}])
def test_items_are_repartitioned_and_counted_once_per_run(spark, inbox, values):
    listings = [
        *[(7, "MEX", "01", "005", name) for name in "a" * 40 + "bc"],
        (8, "MEX", "01", "005", "a"),
        (8, "MEX", "01", None, "b"),
        (8, "MEX", "02", "005", None),
        (10, "COL", None, "005", "a"),
    ]
    inbox.add(
        "price_staging",
        [
            dict(zip(ITEM_KEY, item), run_date=january_date(day))
            for day, *item in listings
        ],
    )
    with settings(spark, values), plans_written() as plans:
        volumes_df = snapshot_volume_guard(spark, inbox.path)
    expected = [
        ("01", 7, 3, None, "ok"),
        ("01", 8, 1, 3, "short"),
        ("01", 10, 0, 3, "missing"),
        ("02", 8, 0, None, "missing"),
        ("02", 10, 0, 0, "missing"),
    ]
    assert_rows_equal(
        volumes_df.selectExpr(
            "city_code", "day(run_date)", "n_items", "baseline", "verdict"
        ),
        expected,
    )
    assert any(
        re.search(r"name#\d+, \d+\), REPARTITION_BY_NUM", plan) for plan in plans
    )


def test_empty_staging_table_produces_no_volumes(spark, inbox):
    inbox.add("price_staging", [])
    assert_rows_equal(snapshot_volume_guard(spark, inbox.path), [])
