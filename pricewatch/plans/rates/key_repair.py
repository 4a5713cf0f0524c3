"""Match observations with inconsistently formatted keys to their configured series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    lower,
    size,
    struct,
    when,
)

from pricewatch.functions.text import strip
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.joins import salted_lookup
from pricewatch.schemas import SERIES_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path


def repair_keys(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Match observations to configured series, ignoring case and surrounding whitespace, and deduplicate them.

    The added ``state`` is ``'incomplete'`` (null key column), ``'exact'``, ``'repaired'`` (a single match, whose
    key replaces the original), ``'ambiguous'`` (multiple matches) or ``'unknown'`` (no match).
    """
    series_key = struct(*SERIES_KEY)
    candidate_keys = feeds.groupBy(_normalize_series_key()).agg(
        collect_set(series_key).alias("candidates")
    )
    matched = salted_lookup(
        observations.select("*", _normalize_series_key()),
        candidate_keys,
        ["folded"],
        ["obs_id"],
    )
    state = (
        when(~all_not_null(SERIES_KEY), "incomplete")
        .when(col("candidates").isNull(), "unknown")
        .when(array_contains("candidates", series_key), "exact")
        .when(size("candidates") == 1, "repaired")
        .otherwise("ambiguous")
    )
    repair_exprs = {
        key: expr(f"if(state = 'repaired', candidates[0].{key}, {key})")
        for key in SERIES_KEY
    }
    repaired = (
        matched.withColumn("state", state)
        .withColumns(repair_exprs)
        .select(*observations.columns, "state")
    )
    return repaired.dropDuplicates(["obs_id"])


def _normalize_series_key() -> Column:
    return struct(*(lower(strip(col(key))).alias(key) for key in SERIES_KEY)).alias(
        "folded"
    )


def fx_series_key_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct case and whitespace in series keys, and quarantine rows that match no unique configured series.

    The remaining rows are written to ``observations`` with the ``fx_observations`` schema, ready for the merge.
    """
    output_dir = output_dir or generate_folder_path(spark, "key-repair")
    observations = read_table(spark, data_dir, "fx_observations")
    feeds = read_table(spark, data_dir, "fx_feeds")
    repaired = materialize(repair_keys(observations, feeds))
    is_valid = col("state").isin("exact", "repaired")
    publish_snapshot(repaired.filter(~is_valid), f"{output_dir}/quarantine")
    publish_snapshot(
        repaired.filter(is_valid).drop("state"), f"{output_dir}/observations"
    )
    return repaired
