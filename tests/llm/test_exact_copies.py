"""Tests for exact deduplication and its Misra-Gries summaries."""

from collections import Counter
from hashlib import sha256

import pytest

from pricewatch.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_frequent_digests,
)
from pricewatch.llm.queries import exact_duplicates
from pricewatch.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.samples import documents
from tests.support import InputTables, assert_rows_equal, get_executed_plan

ROWS = [
    *enumerate(
        ["hot"] * 40
        + [f"text {n % 30}" for n in range(70)]
        + ["Hot", "hot ", "long " * 400_000]
    ),
    *[
        (200, None),
        (201, ""),
        (202, "twice"),
        (202, "twice"),
        (None, "hot"),
        (None, "only without an id"),
    ],
]


def keep_id(text):
    return max(
        (
            doc_id
            for doc_id, doc_text in ROWS
            if (doc_text or "") == (text or "") and doc_id is not None
        ),
        default=None,
    )


@pytest.mark.parametrize("counters", [3, 512])
def test_duplicate_groups_match_on_broadcast_and_shuffle_paths(spark, counters):
    group_sizes = Counter(text or "" for _, text in ROWS)
    expected = [
        (
            doc_id,
            keep_id(text),
            group_sizes[text or ""],
            doc_id == keep_id(text),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in ROWS
    ]
    assert_rows_equal(
        find_exact_duplicate_groups(documents(spark, ROWS), counters), expected
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, counters=3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {row for row in ROWS if row[0] == keep_id(row[1])},
    )


def test_misra_gries_summary_respects_size_and_error_bounds(spark):
    digest_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id > 42000 THEN -2 ELSE id END AS digest"
    )
    summary = dict(
        find_frequent_digests(
            spark.range(0, 60_000, numPartitions=5).selectExpr(digest_expr), counters=9
        ).collect()
    )
    assert (
        len(summary) <= 9
        and 14_000 <= summary[-1] <= 20_000
        and 6_000 <= summary[-2] <= 12_000
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_exact_duplicate_groups(documents(spark, [])), [])


def test_query_matches_reference_sql_without_python_udfs(spark, data_root):
    samples = InputTables(data_root / "sf0.01")
    groups_df = exact_duplicates(spark, samples.path)
    assert_rows_equal(groups_df, samples.sql(EXACT_DUPLICATE_GROUPS_SQL))
    assert not any(
        keyword in get_executed_plan(groups_df) for keyword in ("Python", "Arrow")
    )
