"""Test that the edit-distance search shuffles texts rather than their patterns. Product names are synthetic."""

import random

import pytest

from pricewatch.operators import edit_distance
from pricewatch.plans.prices.catalog import product_catalog_matching
from pricewatch.plans.prices.names import product_name_clusters
from pricewatch.plans.prices.shops import match_listings
from tests.brute_force.common import group_by
from tests.support import plans_written, collect_rows

NAMES = [
    *["Leche entera, Lomasol, 1 L"] * 4,
    "Leche entera, Lomasl, 1 L",
    "Crema dulce, Rivana, 1 L",
]


def stores_all_patterns(plans):
    return any("first_gap" in plan for plan in plans)


@pytest.fixture
def staged(inbox):
    base_row = {"country": "MEX", "category_code": "005"}
    inbox.add(
        "price_staging",
        [
            {**base_row, "city_code": str(i), "name": name}
            for i, name in enumerate(NAMES)
        ],
    )
    return inbox.path


@pytest.mark.parametrize(
    "limits", [{"_TEXTS_AT_ONCE": 16, "_BUNDLE_CHARS": 300}, {"_MAX_BLOCK_CHARS": 300}]
)
def test_shared_pattern_groups_are_independent_of_block_search_strategy(
    spark, monkeypatch, limits
):
    rng = random.Random(21)
    texts = [
        "".join(rng.choices("aaabb\0\N{GRINNING FACE}", k=rng.randrange(10)))
        for _ in range(400)
    ]
    rows = [
        (i, rng.choice([None, rng.randrange(20)]), text)
        for i, text in enumerate([*texts, None])
    ]
    df = spark.createDataFrame(rows, "id long, block int, text string")

    def find_id_groups(**overrides):
        for name, value in overrides.items():
            monkeypatch.setattr(edit_distance, name, value)
        by_pattern = group_by(
            collect_rows(
                edit_distance.find_shared_patterns(df).select("id", "pattern.*")
            ),
            ["low", "high"],
        )
        return {frozenset(row["id"] for row in rows) for rows in by_pattern.values()}

    assert find_id_groups(**limits) == find_id_groups(_MAX_BLOCK_CHARS=0) != set()


def test_listings_are_matched_without_materializing_all_patterns(spark):
    rows = [(i, f"shop {i}", "005", name, None) for i, name in enumerate(NAMES)]
    schema = "listing_id long, shop string, category_code string, name string, barcode string"
    with plans_written() as plans:
        matched = collect_rows(
            match_listings(spark.createDataFrame(rows, schema)).orderBy("listing_id")
        )
    assert [row["catalog_name"] for row in matched] == [NAMES[0]] * 5 + [NAMES[5]]
    assert not stores_all_patterns(plans)


def test_names_are_clustered_without_materializing_all_patterns(spark, staged):
    with plans_written() as plans:
        clusters = collect_rows(product_name_clusters(spark, staged).orderBy("name"))
    assert [row["cluster_size"] for row in clusters] == [1, 2, 2]
    assert not stores_all_patterns(plans)


def test_catalog_is_built_without_materializing_all_patterns(spark, staged):
    with plans_written() as plans:
        catalog = collect_rows(product_catalog_matching(spark, staged).orderBy("name"))
    assert [row["matched_by"] for row in catalog] == ["exact", "slip", "exact"]
    assert not stores_all_patterns(plans)
