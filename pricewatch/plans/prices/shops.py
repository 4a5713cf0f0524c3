"""Match shop catalogue listings across regional terms, abbreviations and languages.

Synonyms are learned from barcodes: when two names with the same barcode differ in a single term, those terms are
probably synonyms. The synonyms are then applied to all listings, including products with no barcode in any shop.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count_distinct,
    explode,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from pricewatch.operators.conform import all_not_null
from pricewatch.operators.dedup import get_mode_by_key
from pricewatch.operators.joins import lookup
from pricewatch.plans.prices.catalog import (
    MATCH_KEY,
    match_products,
    with_name_features,
)
from pricewatch.schemas import PRODUCT_KEY
from pricewatch.sources.tables import read_table, ensure_min_partitions
from pricewatch.sources.workspace import materialize, self_cleaning

# A translated name differs in several terms; each iteration resolves one more of them.
_SYNONYM_ITERATIONS = 3
_MIN_BARCODES = 2


def learn_synonyms(barcode_terms: DataFrame) -> DataFrame:
    """Learn ``(term, synonym)`` pairs from ``(category_code, size, terms, barcode)`` rows.

    Each name is compared only with the most frequent one for its barcode. A term maps to a more frequent term only
    with votes from several barcodes and a majority of all votes, so one wrong barcode cannot create a synonym.
    """
    barcode_key = ["category_code", "size", "barcode"]
    mode_terms = get_mode_by_key(barcode_terms, barcode_key, "terms").withColumnRenamed(
        "terms", "usual"
    )
    differences = lookup(barcode_terms, mode_terms, barcode_key).selectExpr(
        *barcode_key,
        "array_except(terms, usual) AS own",
        "array_except(usual, terms) AS other",
    )
    candidate_pairs = differences.filter(
        "size(own) = 1 AND size(other) = 1"
    ).selectExpr(
        "barcode", "stack(2, own[0], other[0], other[0], own[0]) AS (term, synonym)"
    )
    votes = candidate_pairs.groupBy("term", "synonym").agg(
        count_distinct("barcode").alias("votes")
    )
    term_counts = (
        barcode_terms.select(explode("terms").alias("term")).groupBy("term").count()
    )
    with_counts = votes.join(term_counts, "term").join(
        term_counts.toDF("synonym", "more"), "synonym"
    )
    candidates_by_term = with_counts.filter(
        "more > count OR (more = count AND synonym > term)"
    ).groupBy("term")
    top_candidates = candidates_by_term.agg(
        F.max(struct("votes", "synonym")).alias("best"), F.sum("votes").alias("total")
    )
    return top_candidates.filter(
        f"best.votes >= {_MIN_BARCODES} AND 2 * best.votes > total"
    ).select("term", "best.synonym")


@self_cleaning
def match_listings(listings: DataFrame) -> DataFrame:
    """Return ``(listing_id, catalog_id, catalog_name, catalog_barcode, barcode_conflict)`` for every listing.

    ``catalog_barcode`` is the most frequent barcode among the product's listings. A listing with no category or no
    terms in its name is left unmatched and gets nulls.
    """
    valid_listings = listings.filter(all_not_null(PRODUCT_KEY))
    names = materialize(
        valid_listings.groupBy(*PRODUCT_KEY).agg(count_distinct("shop").alias("usage"))
    )
    products = with_name_features(ensure_min_partitions(names)).withColumn(
        "wording", monotonically_increasing_id()
    )
    products = materialize(products).filter("size(terms) > 0")
    # Names are long and not needed to learn synonyms, so use a surrogate key during the iterations.
    name_features = products.select("wording", *MATCH_KEY)
    barcodes = lookup(
        valid_listings.filter("barcode IS NOT NULL"),
        products.select(*PRODUCT_KEY, "wording"),
        PRODUCT_KEY,
        "inner",
    )
    barcodes = materialize(barcodes.select("wording", "barcode"))
    for _ in range(_SYNONYM_ITERATIONS):
        barcode_terms = materialize(
            lookup(barcodes, name_features, ["wording"], "inner").drop("wording")
        )
        name_features = materialize(
            _apply_synonyms(name_features, materialize(learn_synonyms(barcode_terms)))
        )
    products = (
        products.drop("terms")
        .join(name_features.select("wording", "terms"), "wording")
        .drop("wording")
    )

    matched = lookup(listings, match_products(products), PRODUCT_KEY)
    matched = materialize(
        matched.select("listing_id", "barcode", "catalog_id", "catalog_name")
    )
    catalog_barcodes = get_mode_by_key(
        matched.filter("catalog_id IS NOT NULL"), ["catalog_id"], "barcode"
    )
    return lookup(
        matched, catalog_barcodes.toDF("catalog_id", "catalog_barcode"), ["catalog_id"]
    ).selectExpr(
        "listing_id",
        "catalog_id",
        "catalog_name",
        "catalog_barcode",
        "barcode != catalog_barcode AS barcode_conflict",
    )


def _apply_synonyms(products: DataFrame, synonyms: DataFrame) -> DataFrame:
    terms = lookup(products.withColumn("term", explode("terms")), synonyms, ["term"])
    group_columns = [column for column in products.columns if column != "terms"]
    return terms.groupBy(group_columns).agg(
        sort_array(collect_set(coalesce("synonym", "term"))).alias("terms")
    )


def shop_listing_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all shop listings to one catalogue, filling in missing barcodes and flagging conflicting ones."""
    return match_listings(read_table(spark, data_dir, "shop_listings"))
