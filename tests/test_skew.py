"""Tests that skew-aware operators match naive implementations and distribute hot keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from pricewatch.operators import sequences
from pricewatch.operators.dedup import (
    get_latest_by_key,
    get_mode_by_key,
    get_top_n_by_key,
)
from pricewatch.operators.joins import (
    lacking_key,
    lookup,
    semi_join_with_pushdown,
    salted_lookup,
)
from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.operators.sequences import ROWS_PER_SLICE_SETTING, GroupOrder
from pricewatch.sources.workspace import materialize, settings
from tests.brute_force.common import group_by
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 8 + [None] * 3 + list("abcdefghijklm")
    values = [*range(40), None, None, None]
    return [
        {
            "key": rng.choice(keys),
            "day": rng.randrange(5),
            "id": n,
            "value": rng.choice(values),
        }
        for n in range(600)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key string, day int, id int, value int")


@pytest.fixture
def one_third_hot(spark):
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )


@pytest.mark.parametrize("rows_per_slice", [1, 30, 100_000])
def test_scan_matches_window_functions_for_any_slice_size(
    spark, skewed, skewed_rows, rows_per_slice, monkeypatch
):
    monkeypatch.setattr(sequences, "_BRANCHES", 8)
    with settings(spark, {ROWS_PER_SLICE_SETTING: str(rows_per_slice)}):
        order = GroupOrder(skewed, ["key"], ["day", "id"])
    value_col = col("value")
    scanned_df = order.scan(
        skewed,
        place=sequences.count_before(),
        before=sequences.previous("value"),
        after=sequences.lead_value("value"),
        peak=sequences.max_before(value_col),
        running=sequences.sum_before(value_col),
        total=sequences.group_sum(value_col),
    )
    expected = []
    for rows in group_by(
        sorted(skewed_rows, key=lambda row: (row["day"], row["id"])), ["key"]
    ).values():
        padded = [None, *(row["value"] for row in rows), None]
        for i, row in enumerate(rows):
            preceding = [value for value in padded[: i + 1] if value is not None]
            sums = sum(preceding), sum(filter(None, padded))
            expected.append(
                (
                    *row.values(),
                    i,
                    padded[i],
                    padded[i + 2],
                    max(preceding, default=None),
                    *sums,
                )
            )
    assert_rows_equal(scanned_df, expected)


def test_scan_distributes_hot_key_across_tasks(spark, one_third_hot):
    with settings(
        spark,
        {
            ROWS_PER_SLICE_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        ranked_df = GroupOrder(one_third_hot, ["key"], ["id"]).scan(
            one_third_hot, place=sequences.count_before()
        )
        hot_key_df = ranked_df.withColumn("task", spark_partition_id()).filter(
            "key = -1 AND place * 3 = id"
        )
        partition_sizes = [
            size for _, size in hot_key_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 8_000


@pytest.mark.parametrize("rows_per_slice", [4, 100_000])
def test_quantiles_match_numpy(spark, skewed, skewed_rows, rows_per_slice):
    quantiles = {"low": 0, "p25": 0.25, "median": 0.5, "high": 1}
    with settings(spark, {ROWS_PER_SLICE_SETTING: str(rows_per_slice)}):
        result_df = exact_quantiles(skewed, ["key"], "value", quantiles)
    groups = group_by((row for row in skewed_rows if row["value"] is not None), ["key"])
    values_by_key = {
        key: [row["value"] for row in rows] for (key,), rows in groups.items()
    }
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("join", [lookup, lacking_key])
def test_join_to_large_aggregate_splits_skewed_partition(spark, one_third_hot, join):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join(one_third_hot, one_third_hot.groupBy("key").count(), ["key"])
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


def test_salted_lookup_distributes_hot_key_without_adaptive_execution(
    spark, one_third_hot
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_lookup(
            one_third_hot,
            one_third_hot.groupBy("key").count().filter("key < 1"),
            ["key"],
            ["id"],
        )
        assert dict(joined_df.groupBy("count").agg(count("*")).collect()) == {
            20_000: 20_000,
            40: 40,
            None: 39_960,
        }
        hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter(
            "key = -1"
        )
        partition_sizes_df = hot_key_df.groupBy("task").agg(count("count"))
        assert max(size for _, size in partition_sizes_df.collect()) < 11_000


@pytest.mark.parametrize(
    ("n_wanted", "pushed"), [(3, "In(id"), (1500, "GreaterThanOrEqual(id,0)")]
)
def test_semi_join_pushes_key_filter_down_to_scan(
    spark, one_third_hot, n_wanted, pushed
):
    matched_df = semi_join_with_pushdown(
        materialize(one_third_hot), spark.range(0, 2 * n_wanted, 2), ["id"]
    ).select("id")
    assert_rows_equal(matched_df, [(2 * n,) for n in range(n_wanted)])
    assert pushed in get_executed_plan(matched_df)


def test_latest_and_top_n_by_key_reduce_rows_before_shuffle(skewed):
    assert "partial_max_by" in get_executed_plan(
        get_latest_by_key(skewed, ["key"], ["day", "id"])
    )
    assert "2, Partial" in get_executed_plan(
        get_top_n_by_key(skewed, ["key"], ["id"], 2, "place")
    )


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, None),
        (1, None),
        (2, "z"),
        (2, "z"),
        (2, "a"),
        (3, None),
    ]
    result_df = get_mode_by_key(
        spark.createDataFrame(rows, "key int, label string"), ["key"], "label"
    )
    assert_rows_equal(result_df, [(1, "a"), (2, "z"), (3, None)])
