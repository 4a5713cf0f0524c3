"""Tests for product name matching. Brands and barcodes are synthetic."""

import random
from collections import Counter
from itertools import product

from pyspark.sql.functions import col, crc32, when

from pricewatch.plans.prices.catalog import product_catalog_matching
from pricewatch.plans.prices.shops import match_listings
from pricewatch.sources.tables import read_table
from tests.support import collect_rows


def build_catalog(spark, inbox, city_counts):
    base_row = {"country": "MEX", "category_code": "005"}
    rows = [
        {**base_row, "city_code": str(i), "name": name}
        for name, n in city_counts.items()
        for i in range(n)
    ]
    inbox.add("price_staging", rows)
    return {
        row["name"]: row
        for row in collect_rows(product_catalog_matching(spark, inbox.path))
    }


def precision_and_recall(labels):
    """Return pairwise precision and recall for ``(true product, predicted product)`` labels."""

    def n_pairs(values):
        return sum(n * (n - 1) for n in Counter(values).values())

    return n_pairs(labels) / n_pairs(pred for _, pred in labels), n_pairs(
        labels
    ) / n_pairs(true for true, _ in labels)


def test_catalog_merges_name_variants_and_typos_but_not_brands_or_sizes(spark, inbox):
    variants = [
        "Leche entera, Lolaso, envase 1 L",
        "LECHE  ENTERA, Lólaso, botella 1000 ml",
        "Lolaso: leche entera 1l",
    ]
    variants += ["Lehce entera, Lolaso, envase 1 L", "Lehce entra, Lolso, envase 1 L"]
    other_brand = "Leche entera, Lolasa, envase 1 L"
    other_size = "Leche entera, Lolaso, envase 2 L"
    brands = ("Lolaso", "Lolasa")
    other_products = [
        f"{kind} entera, {brand}, lata 1 kg"
        for kind in ("Crema", "Nata", "Yogur")
        for brand in brands
    ]
    names = [variants[0], *variants, other_brand, other_size, *other_products, "", None]
    listings = [
        {"country": "MEX", "city_code": "01", "category_code": "005", "name": name}
        for name in names
    ]
    inbox.add("price_staging", [*listings, {**listings[0], "country": "COL"}])

    rows = collect_rows(product_catalog_matching(spark, inbox.path))
    by_name = {row["name"]: row for row in rows}
    cluster = [
        row for row in rows if row["catalog_id"] == by_name[variants[0]]["catalog_id"]
    ]
    assert {(row["country"], row["name"]) for row in cluster} == {
        ("COL", variants[0]),
        *(("MEX", name) for name in variants),
    }
    assert {row["catalog_name"] for row in cluster} == {variants[0]}
    assert [by_name[name]["matched_by"] for name in variants] == [
        "exact",
        "wording",
        "wording",
        "slip",
        "slip",
    ]
    assert len({row["catalog_id"] for row in rows}) == len(other_products) + 4
    assert (
        by_name[other_brand]["equivalent_id"]
        == cluster[0]["equivalent_id"]
        != by_name[other_size]["equivalent_id"]
    )


def test_catalog_separates_similarly_named_products_and_parses_sizes_in_any_position(
    spark, inbox
):
    distinct_products = {
        "Cafe con azucar": 30,
        "Cafe sin azucar": 30,
        "Jugo de pera": 1,
        "Jugo de piña": 30,
    }
    distinct_products |= {
        "Queso panela, Lala, 1 kg": 30,
        "Queso canela, Lala, 1 kg": 20,
    }
    distinct_products |= {
        "Leche, entera, Lala, envase 1 L": 2,
        "Leche, deslactosada, Lala, envase 1 L": 2,
    }
    variants = [
        "Agua, Ciel, botella 1.5 L",
        "Agua, Ciel, botella 1,5 L",
        "1500ml Agua (Ciel)",
        "Agua 1.5 lt - Ciel",
    ]
    catalog = build_catalog(
        spark,
        inbox,
        distinct_products
        | dict.fromkeys(variants, 2)
        | {"Leche 1 L, entera, Alpura": 2},
    )
    for column in ("catalog_id", "equivalent_id"):
        assert len({catalog[name][column] for name in distinct_products}) == len(
            distinct_products
        )
        assert len({catalog[name][column] for name in variants}) == 1
    equivalent_names = ["Leche 1 L, entera, Alpura", "Leche, entera, Lala, envase 1 L"]
    assert len({catalog[name]["equivalent_id"] for name in equivalent_names}) == 1


def test_precision_and_recall_on_synthetic_variants_typos_and_similar_names(
    spark, inbox
):
    rng = random.Random(1)
    city_counts = {}
    true_ids = {}
    varieties = ["con sal", "sin sal", "de pera", "de piña", "ligero"]
    sizes = [("500 g", "0,5 Kg"), ("900 g", "900gr")]
    for product_id, (kind, variety, brand, (size, size_variant)) in enumerate(
        product(
            ["Galletas", "Mermelada", "Yogur"],
            varieties,
            ["Lolaso", "Lolasa", "Tebefi"],
            sizes,
        )
    ):
        name, pos = f"{kind} {variety}, {brand}, bolsa {size}", rng.randrange(
            1, len(kind)
        )
        typo = name[:pos] + rng.choice(["", "x", name[pos] * 2]) + name[pos + 1 :]
        name_variant = f"{size_variant} {brand.upper()} {kind} {variety}"
        for spelling, n_cities in [
            (name, rng.randint(2, 30)),
            (name_variant, 2),
            (typo, 1),
        ]:
            city_counts[spelling], true_ids[spelling] = n_cities, product_id
    catalog = build_catalog(spark, inbox, city_counts)
    precision, recall = precision_and_recall(
        [(true_ids[name], row["catalog_id"]) for name, row in catalog.items()]
    )
    assert precision >= 0.98 and recall >= 0.95


def test_shop_listings_match_by_name_when_barcodes_are_masked(spark, data_root):
    listings_df = read_table(spark, str(data_root / "sf0.01"), "shop_listings")
    is_masked = crc32("barcode") % 3 == 0
    matched_df = match_listings(
        listings_df.withColumn("barcode", when(~is_masked, col("barcode")))
    )
    assert matched_df.count() == listings_df.count()
    masked_rows = collect_rows(
        matched_df.join(listings_df.filter(is_masked), "listing_id").filter(
            "catalog_id IS NOT NULL"
        )
    )
    precision, recall = precision_and_recall(
        [(row["barcode"], row["catalog_id"]) for row in masked_rows]
    )
    assert precision >= 0.95 and recall >= 0.6, (precision, recall)
