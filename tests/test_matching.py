"""Compare graph, similarity and least-squares operators with brute-force implementations on edge cases."""

import math
import random
from itertools import combinations, pairwise
from unittest import mock

import pytest

from pricewatch.operators import set_similarity
from pricewatch.operators.components import with_components
from pricewatch.operators.edit_distance import find_shared_patterns
from pricewatch.operators.set_similarity import find_similar_sets
from pricewatch.plans.prices.cities import compute_price_levels
from pricewatch.plans.rates.chains import fx_usd_chains
from tests.brute_force import prices, rates
from tests.brute_force.common import group_by
from tests.columns import with_schema_check
from tests.support import assert_rows_equal, collect_rows


def test_connected_components_of_chain_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((150, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    result_df = with_components(
        spark.range(300).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(members))
            for node, members in prices.find_connected_components(
                range(300), edges
            ).items()
        ],
    )


def test_strings_share_a_pattern_iff_within_two_edits(spark):
    rng = random.Random(5)

    def apply_random_edits(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "b", "\N{GRINNING FACE}"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    # In two-string blocks, no third string can add a branch point by chance; the last block covers the dense case.
    base_texts = ["".join(rng.choices("aab", k=rng.randrange(12))) for _ in range(600)]
    texts = [
        (block, apply_random_edits(base_text))
        for block, base_text in enumerate(base_texts)
        for _ in range(2)
    ]
    texts += [(-1, base_text) for base_text in base_texts[:150]]
    texts_df = spark.createDataFrame(
        [(i, *text) for i, text in enumerate(texts)], "id long, block int, text string"
    )
    pattern_groups = group_by(
        collect_rows(find_shared_patterns(texts_df).select("id", "pattern.*")),
        ["low", "high"],
    ).values()
    matched_pairs = {
        pair
        for rows in pattern_groups
        for pair in combinations(sorted({row["id"] for row in rows}), 2)
    }
    all_pairs = combinations(enumerate(texts), 2)
    assert matched_pairs == {
        (i, j)
        for (i, a), (j, b) in all_pairs
        if a[0] == b[0] and prices.is_within_edit_distance(a[1], b[1], 2)
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_match_brute_force(spark, threshold, monkeypatch):
    monkeypatch.setattr("pricewatch.operators.set_similarity._SETS_PER_SALT", 2)
    rng = random.Random(4)
    sets = [
        (i % 2, i, {0, *rng.choices(range(9), k=rng.randrange(9)), rng.choice([0, -i])})
        for i in range(90)
    ]
    sets += [
        (block, set_id + 100 * copy, members)
        for block, set_id, members in sets[:6]
        for copy in range(1, 6)
    ]
    rows = [
        (block, set_id, member) for block, set_id, members in sets for member in members
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(rows, "block int, set_id int, member int"),
        ["block"],
        threshold,
        3,
    )
    expected = [
        (block, i, j, len(a & b), len(a & b) / len(a | b))
        for (block, i, a), (other_block, j, b) in combinations(sets, 2)
        if block == other_block
        and min(len(a), len(b)) >= 3
        and len(a & b) / len(a | b) >= threshold
    ]
    assert expected
    assert_rows_equal(result_df, expected)


def test_low_overlap_candidates_are_pruned_before_exact_comparison(spark):
    rng = random.Random(9)
    sets = [rng.sample(range(200), 20) for _ in range(300)]
    rows = [
        (0, set_id, member)
        for set_id, members in enumerate([*sets, sets[0][:15]])
        for member in members
    ]
    with mock.patch.object(
        set_similarity, "_overlaps", wraps=set_similarity._overlaps
    ) as overlaps_spy:
        result_df = find_similar_sets(
            spark.createDataFrame(rows, "block int, set_id int, member int"),
            ["block"],
            0.5,
        )
    assert_rows_equal(result_df, [(0, 0, 300, 15, 0.75)])
    assert overlaps_spy.call_args.args[0].count() < 10


def test_price_levels_match_dense_least_squares(spark):
    rng = random.Random(6)
    listings = {
        ("MEX", f"well {rng.randrange(6)}", f"staple {rng.randrange(12)}")
        for _ in range(50)
    }
    listings |= {
        ("MEX", f"chain {i}", f"link {i + step}") for i in range(4) for step in (0, 1)
    }
    listings |= {
        ("MEX", "well 0", "link 0"),
        ("MEX", "island 1", "local"),
        ("MEX", "island 2", "local"),
    }
    listings |= {("MEX", "alone", "unique"), ("COL", "only city", "staple 1")}
    items = [
        {
            "country": country,
            "city_code": city,
            "category_code": "1",
            "name": name,
            "price": math.exp(rng.gauss(0, 1)),
        }
        for country, city, name in sorted(listings)
    ]
    assert_rows_equal(
        compute_price_levels(spark.createDataFrame(items)),
        prices.fit_price_levels(items),
        tolerance=1e-5,
    )


def test_usd_chains_handle_long_paths_and_cycles(spark, inbox):
    rng = random.Random(8)
    edges = [
        *pairwise([*(f"L{i}" for i in range(70)), "USD"]),
        *pairwise("abca"),
        ("self", "self"),
        ("USD", "L3"),
    ]
    edges += [("lost", "nowhere"), (None, "USD"), ("L69", None)]
    mesh_nodes = [f"M{i}" for i in range(25)]
    edges += [
        (rng.choice(mesh_nodes), rng.choice([*mesh_nodes, "USD", "L60", "a"]))
        for _ in range(55)
    ]
    versions = [
        {
            "version_id": i,
            "unit": unit,
            "reference_currency": reference,
            "value": rng.uniform(0.5, 2),
            "source": "official",
        }
        for i, (unit, reference) in enumerate(edges)
    ]
    ineligible_overrides = [{"value": 0.0}, {"value": math.nan}, {"source": "bank"}]
    for i, override in enumerate(ineligible_overrides, 1):
        versions.append(
            {**versions[0], "version_id": -i, "reference_currency": "USD", **override}
        )
    inbox.add("fx_history", versions)
    assert_rows_equal(
        with_schema_check(fx_usd_chains)(spark, inbox.path),
        rates.find_usd_conversion_paths(inbox),
    )
