"""Entity resolution: build one product catalogue from listings named differently across cities, shops and countries.

Two names in a category are the same product if

* they have the same size and the same set of words, ignoring case, accents, order, punctuation, packaging
  words and units (``1,5 L`` is ``1500 ml``); or
* one is a typo of the other: within edit distance 2, with the same digits, and clearly less frequent.

A typo is linked only to its best correction, so it cannot merge two distinct products. Products are
equivalent if they differ only by brand.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode_outer,
    expr,
    format_string,
    length,
    levenshtein,
    lit,
    log,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    try_element_at,
    when,
)

from pricewatch.functions.arrays import evaluate_once
from pricewatch.functions.products import fold_name, pack_size
from pricewatch.functions.text import extract_digits, words
from pricewatch.operators.components import with_components
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.edit_distance import find_shared_patterns
from pricewatch.operators.joins import lookup
from pricewatch.schemas import COUNTRY_PRODUCT_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table, ensure_min_partitions
from pricewatch.sources.workspace import materialize, self_cleaning

# Spanish and Portuguese packaging, promotion and function words, which do not distinguish products.
STOP_WORDS = (
    "bolsa bot botella caja envase frasco granel lata paq paquete saco caixa embalagem garrafa pacote sacola "
    "oferta promo de del en la el y"
).split()
# Alternative spellings of the units that ``pack_size`` supports.
UNIT_ALIASES = {
    "gr": "g",
    "lt": "l",
    "piezas": "pzas",
    "un": "pzas",
    "unidades": "pzas",
}
MATCH_KEY = ("category_code", "size", "terms")

_SIZE_PATTERN = rf"(?<!\w|\d[.,])(?:(\d++) ?x ?)?(\d++(?:[.,]\d++)?) ?(g|kg|ml|l|pzas|{'|'.join(UNIT_ALIASES)})\b"
# Minimum ratio of a correction's frequency to that of its typo.
_TYPO_FREQUENCY_RATIO = 3


def with_name_features(names: DataFrame) -> DataFrame:
    """Add the normalized ``name`` as ``folded``, the pack ``size`` found anywhere in it, and the remaining ``terms``."""
    normalized = materialize(names.withColumn("folded", fold_name(col("name"))))
    size = evaluate_once(regexp_extract("folded", _SIZE_PATTERN, 0), _extract_pack_size)
    name_without_size = array_join(split("folded", _SIZE_PATTERN, 2), " ")
    return normalized.withColumns(
        {"size": size, "terms": _extract_terms(name_without_size)}
    )


def _extract_pack_size(text: Column) -> Column:
    count, amount, unit = (
        regexp_extract(text, _SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    alias_map = map_from_arrays(
        lit(list(UNIT_ALIASES)), lit(list(UNIT_ALIASES.values()))
    )
    canonical_unit = coalesce(alias_map[unit], unit)
    parts = [
        when(count == "", "1").otherwise(count),
        translate(amount, ",", "."),
        canonical_unit,
    ]
    size = pack_size(format_string(" %s x %s %s", *parts))
    return concat_ws(" ", F.round(size["quantity"], 6), size["base_unit"])


def _extract_terms(text: Column) -> Column:
    return sort_array(array_except(words(text), lit(STOP_WORDS)))


def _extract_brand_terms(normalized_name: Column) -> Column:
    """Return the terms of the last comma-separated field with words and no digits, excluding the first field."""
    fields = F.slice(
        split(regexp_replace(normalized_name, _SIZE_PATTERN, " "), ","),
        2,
        length(normalized_name),
    )
    candidates = transform(
        F.filter(fields, lambda field: ~field.rlike(r"\d")), _extract_terms
    )
    return coalesce(
        try_element_at(F.filter(candidates, lambda terms: F.size(terms) > 0), lit(-1)),
        array(),
    )


@self_cleaning
def match_products(products: DataFrame) -> DataFrame:
    """Return ``catalog_id``, ``catalog_name``, ``equivalent_id`` and ``matched_by`` for each product.

    ``products`` must hold distinct products from ``with_name_features``, with ``usage``: the number of cities or
    shops listing the name. The catalogue name is the most used spelling of the variant (distinct ``MATCH_KEY``)
    with the highest term frequency score. ``matched_by`` records how a name matched it: ``'exact'``,
    ``'wording'`` (same variant) or ``'slip'`` (typo).
    """
    products = materialize(products)
    variants = products.groupBy(*MATCH_KEY).agg(F.sum("usage").alias("usage"))
    variants = materialize(
        _with_term_frequency_score(
            materialize(variants.withColumn("node", monotonically_increasing_id()))
        )
    )
    spellings = materialize(lookup(products, variants.drop("usage"), MATCH_KEY))
    clustered = with_components(spellings, _find_typo_corrections(spellings, variants))

    canonical_expr = "min_by(struct(name, folded, node, size, terms), struct(-familiarity, -usage, name)) AS best"
    catalog_entries = clustered.groupBy("component").agg(expr(canonical_expr))
    return lookup(clustered, catalog_entries, ["component"], "inner").select(
        *PRODUCT_KEY,
        _stable_id(col("best.terms")).alias("catalog_id"),
        col("best.name").alias("catalog_name"),
        _stable_id(
            array_except("best.terms", _extract_brand_terms(col("best.folded")))
        ).alias("equivalent_id"),
        expr(
            "if(name = best.name, 'exact', if(node = best.node, 'wording', 'slip')) AS matched_by"
        ),
    )


def _stable_id(terms: Column) -> Column:
    return md5(concat_ws(" ", "category_code", "best.size", terms))


def _with_term_frequency_score(variants: DataFrame) -> DataFrame:
    """Add ``familiarity``: the sum of the log frequencies of a variant's terms.

    For two similar variants, the score difference measures the relative frequency of the terms they do not
    share. The score is a decimal so that identical terms give exactly equal sums.
    """
    terms = variants.select("node", "usage", explode_outer("terms").alias("term"))
    log_freqs = materialize(
        terms.groupBy("term").agg(
            log(F.sum("usage")).cast("decimal(8, 4)").alias("log")
        )
    )
    return variants.join(
        lookup(terms, log_freqs, ["term"])
        .groupBy("node")
        .agg(F.sum("log").alias("familiarity")),
        "node",
    )


def _find_typo_corrections(spellings: DataFrame, variants: DataFrame) -> DataFrame:
    """Link each misspelled variant to a correction within edit distance 2, in original or sorted term order.

    Prefer the candidate that changes the fewest terms, breaking ties by highest usage.
    """
    original_texts = spellings.select(
        "node", concat_ws(" ", "category_code", extract_digits(col("folded"))), "folded"
    )
    joined_terms = array_join("terms", " ")
    sorted_texts = variants.select(
        "node",
        concat_ws("/", "category_code", "size", extract_digits(joined_terms)),
        joined_terms,
    )
    texts = original_texts.union(sorted_texts).toDF("node", "block", "text").distinct()
    texts = materialize(texts.withColumn("id", monotonically_increasing_id()))
    ranking_keys = variants.selectExpr(
        "node", "struct(usage, familiarity, terms, size, node) AS merit"
    )
    pattern_nodes = lookup(
        find_shared_patterns(texts), texts.select("id", "node"), ["id"]
    ).select("pattern", "node")
    patterns = materialize(lookup(pattern_nodes, ranking_keys, ["node"]).drop("node"))
    best_per_pattern = patterns.groupBy("pattern").agg(F.max("merit").alias("best"))
    candidate_pairs = (
        lookup(patterns, best_per_pattern, ["pattern"])
        .select("merit", "best")
        .distinct()
    )

    is_less_frequent = col("best.usage") >= _TYPO_FREQUENCY_RATIO * col("merit.usage")
    has_rarer_terms = expr("best.familiarity - merit.familiarity") >= math.log(
        _TYPO_FREQUENCY_RATIO
    )
    has_more_terms = F.size("merit.terms") > F.size("best.terms")
    is_typo = (is_less_frequent | (col("merit.usage") == 1)) & (
        has_rarer_terms | has_more_terms
    )
    typos = candidate_pairs.filter(
        is_typo & ~_is_different_word(col("merit.terms"), col("best.terms"))
    )
    best_correction = expr(
        "max_by(best.node, struct(-size(array_except(merit.terms, best.terms)), best)) AS b"
    )
    return typos.groupBy(col("merit.node").alias("a")).agg(best_correction)


def _is_different_word(terms: Column, corrected_terms: Column) -> Column:
    """Check whether a correction substitutes a different short word instead of fixing a typo.

    Two edits can turn a short word into an unrelated one, such as ``con`` into ``sin``. Reordered letters still
    count as a typo.
    """
    removed = array_join(array_except(terms, corrected_terms), "")
    added = array_join(array_except(corrected_terms, terms), "")
    is_anagram = sort_array(split(removed, "")) == sort_array(split(added, ""))
    return length(added).between(1, 4) & (levenshtein(removed, added) > 1) & ~is_anagram


def product_catalog_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match differently named listings into one catalogue, returning one row per country and product spelling."""
    staging = read_table(spark, data_dir, "price_staging").filter(
        all_not_null(PRODUCT_KEY)
    )
    counts = [
        count_distinct("city_code").alias("n_cities"),
        F.count("*").alias("n_rows"),
    ]
    listings = materialize(staging.groupBy(*COUNTRY_PRODUCT_KEY).agg(*counts))
    products = listings.groupBy(*PRODUCT_KEY).agg(
        expr("greatest(sum(n_cities), 1) AS usage")
    )
    return lookup(
        listings, match_products(with_name_features(products)), PRODUCT_KEY, "inner"
    )
