"""Parse pack sizes from product names, and group spelling variants and typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    monotonically_increasing_id,
    struct,
)

from pricewatch.functions.numeric import is_finite_positive
from pricewatch.functions.products import fold_name, pack_size
from pricewatch.functions.text import extract_digits
from pricewatch.operators.components import with_components
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.edit_distance import find_edit_distance_edges
from pricewatch.operators.joins import lookup
from pricewatch.operators.sync import is_live
from pricewatch.schemas import PRODUCT_KEY
from pricewatch.sources.tables import read_table, ensure_min_partitions
from pricewatch.sources.workspace import materialize


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pack sizes from product names and return live prices per kilogram, litre or piece."""
    live_prices = read_table(spark, data_dir, "price_table").filter(
        is_live() & is_finite_positive(col("price"))
    )
    with_size = live_prices.withColumn("size", pack_size(col("name")))
    return with_size.selectExpr(
        "price_id", "size.*", "price / size.quantity AS unit_price"
    )


def get_distinct_products(staging: DataFrame) -> DataFrame:
    """Return each distinct product spelling with its staging row count, ``n_rows``."""
    return (
        staging.filter(all_not_null(PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("n_rows"))
    )


def group_name_variants(products: DataFrame) -> DataFrame:
    """Group names by category and normalized text, choosing the most frequent as the preferred name."""
    key = ["category_code", "folded"]
    normalized = materialize(products.withColumn("folded", fold_name(col("name"))))
    groups = normalized.groupBy(key).agg(
        count("*").alias("n_variants"),
        expr("min_by(name, struct(-n_rows, name)) AS preferred_name"),
    )
    return lookup(normalized, groups, key, "inner")


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spellings of a product that differ only in case, accents or spacing to one preferred name."""
    return group_name_variants(
        get_distinct_products(read_table(spark, data_dir, "price_staging"))
    )


def cluster_names(products: DataFrame) -> DataFrame:
    """Cluster each category's names into connected components, linking those within edit distance 2, ignoring case.

    Linked names must have the same digits, so different pack sizes stay in separate clusters.
    """
    name = col("name")
    nodes = materialize(
        products.select(*PRODUCT_KEY, monotonically_increasing_id().alias("node"))
    )
    texts = ensure_min_partitions(nodes).select(
        col("node").alias("id"),
        struct("category_code", extract_digits(name)).alias("block"),
        lower(name).alias("text"),
    )
    members = with_components(nodes, find_edit_distance_edges(texts))
    clusters = members.groupBy("component").agg(
        F.min(name).alias("cluster_name"), count("*").alias("cluster_size")
    )
    return lookup(members, clusters, ["component"], "inner").drop("node", "component")


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product names that differ by typos, including transitive matches."""
    return cluster_names(
        get_distinct_products(read_table(spark, data_dir, "price_staging"))
    )
