"""Table-driven tests for the history merge and snapshot sync rules."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from pricewatch.operators.history import HistoryRules, extend_history, merge_batch
from pricewatch.operators.sync import EmptySnapshotError, sync_snapshot
from pricewatch.plans.rates.observations import pair_rules
from pricewatch.plans.transfers.sync import TRANSFER_RULES
from pricewatch.schemas import (
    RATE_ROW_SCHEMA,
    RATE_VERSION_SCHEMA,
    STORED_TRANSFER_SCHEMA,
    TRANSFER_ROW_SCHEMA,
)
from tests.brute_force.common import NOW
from tests.samples import january_date
from tests.support import assert_rows_equal

EARLIER = datetime(2024, 1, 1)

# Each case uses a separate currency pair and lists the existing versions (source, value, since, until),
# the observations (source, value, day), and the expected versions. Source P is protected.
MERGE_CASES = {
    "new key": ([], [("A", 10, 5)], [("A", 10, 5, None)]),
    "unchanged": ([("A", 10, 3, None)], [("A", 10, 5)], [("A", 10, 3, None)]),
    "changed": (
        [("A", 10, 3, None)],
        [("A", 11, 5)],
        [("A", 10, 3, 5), ("A", 11, 5, None)],
    ),
    "value returns": (
        [("A", 10, 1, 3), ("A", 11, 3, None)],
        [("A", 10, 5)],
        [("A", 10, 1, 3), ("A", 11, 3, 5), ("A", 10, 5, None)],
    ),
    "other sources": (
        [
            ("A", 10, 3, None),
            ("B", 20, 3, None),
            ("P", 30, 3, None),
            (None, 40, 3, None),
        ],
        [("A", 11, 5)],
        [
            ("A", 10, 3, 5),
            ("B", 20, 3, 5),
            ("P", 30, 3, None),
            (None, 40, 3, None),
            ("A", 11, 5, None),
        ],
    ),
    "earliest change ends both": (
        [("A", 10, 3, None), ("B", 20, 3, None)],
        [("A", 11, 6), ("B", 21, 5)],
        [("A", 10, 3, 5), ("B", 20, 3, 5), ("A", 11, 6, None), ("B", 21, 5, None)],
    ),
    "new source": (
        [("A", 10, 3, None)],
        [("B", 20, 5)],
        [("A", 10, 3, None), ("B", 20, 5, None)],
    ),
    "protected": (
        [("P", 30, 3, None), ("A", 10, 3, None)],
        [("P", 31, 5)],
        [("P", 30, 3, None), ("A", 10, 3, 5)],
    ),
    "null value": ([("A", 10, 3, None)], [("A", None, 5)], [("A", 10, 3, None)]),
    "not a number": (
        [("A", math.nan, 3, None)],
        [("A", math.nan, 5)],
        [("A", math.nan, 3, None)],
    ),
    "same day": (
        [("A", 10, 3, None)],
        [("A", 11, 3)],
        [("A", 10, 3, 3), ("A", 11, 3, None)],
    ),
    "late": (
        [("A", 10, 3, None)],
        [("A", 11, 2)],
        [("A", 10, 3, 2), ("A", 11, 2, None)],
    ),
    "null key": (
        [(None, 10, 3, None)],
        [(None, 10, 5)],
        [(None, 10, 3, None), (None, 10, 5, None)],
    ),
}

# Each case uses a separate order and lists the overrides to the default shipment for its stored rows and
# its snapshot rows, followed by the expected outcome of each resulting row.
SYNC_CASES = {
    "identical": ([{}], [{}], ["kept"]),
    "attribute differs": ([{}], [{"status": "open "}], ["deleted", "inserted"]),
    "missing": ([{}], [], ["deleted"]),
    "only deleted before": ([{"deleted_at": EARLIER}], [{}], ["kept", "inserted"]),
    "missing abroad": ([{"country": "COL"}], [], ["kept"]),
    "new abroad, twice": ([], [{"country": "COL"}] * 2, ["inserted"] * 2),
    "null is its default": (
        [{"status": None, "completely_received": True}],
        [{"status": "", "receipt_date": date(2000, 1, 1)}],
        ["kept"],
    ),
    "falls with its order": (
        [{}, {"status": "late"}],
        [{}],
        ["deleted", "deleted", "inserted"],
    ),
    "no shipment date": (
        [{"shipment_date": None}],
        [{"shipment_date": None}],
        ["kept", "inserted"],
    ),
    None: ([{}], [{}], ["kept", "inserted"]),
}


def rate(case, source, value, since, until=None):
    dates = {
        "since": january_date(since),
        "source_date": january_date(since),
        "until": january_date(until),
    }
    pair = {"country": case, "unit": "MXN", "reference_currency": "USD"}
    return {
        **pair,
        "source": source,
        "value": None if value is None else float(value),
        **dates,
    }


def test_merge_cases(spark):
    existing, observed, expected = (
        [rate(case, *row) for case in MERGE_CASES for row in MERGE_CASES[case][index]]
        for index in range(3)
    )
    history_df = spark.createDataFrame(existing, RATE_VERSION_SCHEMA)
    batch_df = spark.createDataFrame(observed, RATE_ROW_SCHEMA)
    assert_rows_equal(
        merge_batch(history_df, batch_df, pair_rules(["P"]), NOW).drop(
            "updated_at", "deleted_at"
        ),
        expected,
    )


def test_extra_history_columns_are_preserved_and_null_in_new_versions(spark):
    history_df = spark.createDataFrame(
        [rate("MEX", "A", 10, 3)], RATE_VERSION_SCHEMA
    ).withColumn("version_id", lit(7))
    merged_df = merge_batch(
        history_df,
        spark.createDataFrame([rate("MEX", "A", 11, 5)], RATE_ROW_SCHEMA),
        pair_rules(),
        NOW,
    )
    assert_rows_equal(
        merged_df.select("version_id", "value", "updated_at"),
        [(7, 10.0, NOW), (None, 11.0, None)],
    )


def test_rejects_invalid_history_rules(spark):
    with pytest.raises(ValueError, match="part of the key"):
        HistoryRules(key=("unit",), closing_key=("country",))
    with pytest.raises(ValueError, match="replay_runs"):
        extend_history(spark.range(0), spark.range(0), ["id"], pair_rules(), NOW)


def make_shipments_df(spark, side_index, schema):
    defaults = {
        "country": "MEX",
        "shipment_date": january_date(5),
        "status": "open",
        "updated_at": EARLIER,
    }
    return spark.createDataFrame(
        [
            {**defaults, "no": case, **overrides}
            for case in SYNC_CASES
            for overrides in SYNC_CASES[case][side_index]
        ],
        schema,
    )


def test_sync_cases(spark):
    stored_df = make_shipments_df(spark, 0, STORED_TRANSFER_SCHEMA)
    snapshot_df = make_shipments_df(spark, 1, TRANSFER_ROW_SCHEMA)
    synced_df = sync_snapshot(
        stored_df, snapshot_df, TRANSFER_RULES, col("country") == "MEX", NOW
    )
    outcome_expr = (
        "CASE WHEN month(updated_at) = 1 THEN 'kept' WHEN deleted_at = updated_at THEN 'deleted' "
        "WHEN created_at = updated_at THEN 'inserted' END AS fate"
    )
    assert_rows_equal(
        synced_df.selectExpr("no", outcome_expr),
        [(case, outcome) for case in SYNC_CASES for outcome in SYNC_CASES[case][2]],
    )


def test_empty_snapshot_soft_deletes_rows_in_scope_only_when_allowed(spark):
    arguments = [
        make_shipments_df(spark, 0, STORED_TRANSFER_SCHEMA),
        spark.createDataFrame([], TRANSFER_ROW_SCHEMA),
        TRANSFER_RULES,
    ]
    with pytest.raises(EmptySnapshotError):
        sync_snapshot(*arguments, col("country") == "MEX", NOW)
    synced_df = sync_snapshot(
        *arguments, col("country") == "MEX", NOW, allow_empty=True
    )
    assert_rows_equal(
        synced_df.filter("deleted_at IS NULL").select("no"),
        [("missing abroad",), (None,)],
    )
