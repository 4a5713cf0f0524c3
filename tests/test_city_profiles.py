"""Test that city profiles broadcast the national means, never the items. Prices are synthetic."""

import math

from pricewatch.plans.models.segments import build_city_profiles
from pricewatch.sources.workspace import materialize
from tests.support import assert_rows_equal, get_executed_plan


def test_items_are_not_broadcast(spark):
    items_df = spark.range(20).selectExpr(
        "'MEX' AS country",
        "string(id % 2) AS city_code",
        "'005' AS category_code",
        "string(id div 2) AS name",
        "if(id % 2 = 0, 1D, 4D) AS price",
    )
    profiles_df = build_city_profiles(materialize(items_df))
    assert "Join" in get_executed_plan(
        profiles_df
    ) and "Inner" not in get_executed_plan(profiles_df)
    gaps_df = profiles_df.selectExpr("city_code", "n_items", "gaps['005'] AS gap")
    assert_rows_equal(gaps_df, [("0", 10, -math.log(2)), ("1", 10, math.log(2))])
