"""Cluster cities by their relative price level in each category, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
)

from pricewatch.operators.joins import lookup
from pricewatch.plans.prices.cleaning import compute_median_prices
from pricewatch.schemas import CITY_KEY, COUNTRY_PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path


def build_city_profiles(items: DataFrame) -> DataFrame:
    """Return ``gaps`` per city: a map from category to the average log price deviation from the national means."""
    national_means = items.groupBy(*COUNTRY_PRODUCT_KEY).agg(
        avg(log("price")).alias("mean")
    )
    # Items compress so well that an inner join would broadcast them, and every task would hold them all.
    city_category_gaps = (
        lookup(items, national_means, COUNTRY_PRODUCT_KEY)
        .groupBy(*CITY_KEY, "category_code")
        .agg(count("*").alias("n_items"), expr("avg(ln(price) - mean) AS gap"))
    )
    return city_category_gaps.groupBy(*CITY_KEY).agg(
        F.sum("n_items").alias("n_items"),
        map_from_entries(collect_list(struct("category_code", "gap"))).alias("gaps"),
    )


def assign_segments(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Add the k-means ``segment``. Each category is one feature, set to 0 where a city has no listings."""
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    category_codes = profiles.select(explode(map_keys("gaps")).alias("code"))
    with_categories = profiles.withColumn(
        "axes", category_codes.agg(sort_array(collect_set("code"))).scalar()
    )
    vector = array_to_vector(expr("transform(axes, code -> coalesce(gaps[code], 0D))"))
    features = materialize(
        with_categories.withColumn("features", vector)
        .drop("axes")
        .sortWithinPartitions(*CITY_KEY)
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=50, predictionCol="segment").fit(
        features
    )
    return model.transform(features).drop("features")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return ``mean_gap`` per segment and category; categories absent from a segment have no row (implicitly 0)."""
    sizes = segmented.groupBy("segment").agg(count("*").alias("n_cities"))
    gaps = segmented.select("segment", explode("gaps").alias("category_code", "gap"))
    totals = gaps.groupBy("segment", "category_code").agg(F.sum("gap").alias("total"))
    means = totals.join(sizes, "segment").withColumn(
        "mean_gap", expr("total / n_cities")
    )
    return means.select("segment", "n_cities", "category_code", "mean_gap")


def city_price_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster cities into price segments across countries, and store each segment's mean profile."""
    output_dir = output_dir or generate_folder_path(spark, "city-segments")
    items = materialize(
        compute_median_prices(read_table(spark, data_dir, "price_staging"))
    )
    segmented = assign_segments(
        materialize(build_city_profiles(items)), n_segments, seed
    )
    publish_snapshot(segment_profiles(segmented), f"{output_dir}/segment_profiles")
    return segmented.drop("gaps")
