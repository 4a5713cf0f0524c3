"""Skew-aware exact deduplication using only built-in DataFrame functions.

Misra-Gries summaries identify heavy-hitter digests that could overload a task. The exact id to keep for each is
broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from pricewatch.operators.joins import lookup
from pricewatch.sources.workspace import materialize

NUM_COUNTERS = 512
# Consecutive rows per initial summary, and the maximum number of summaries left after each merge round.
_SUMMARY_ROWS = 4096
_MERGE_ROUNDS = (131_071, 509, 1)


def find_exact_duplicate_groups(
    docs: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row; the largest id per text is kept.

    Texts are compared in full without normalization, and null is treated as empty. Duplicate rows are each counted
    and returned. Null ids rank below all other ids.
    """
    digests_df = materialize(docs.select("doc_id", _text_digest().alias("digest")))
    heavy_hitters_df = broadcast(_aggregate_heavy_hitters(digests_df, counters))
    non_skewed_df = digests_df.join(heavy_hitters_df, "digest", "left_anti")
    joined_df = digests_df.join(heavy_hitters_df, "digest").unionByName(
        lookup(non_skewed_df, _aggregate_by_digest(non_skewed_df), ["digest"], "inner")
    )
    return joined_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return exactly one full row per distinct text, with the id that ``find_exact_duplicate_groups`` keeps."""
    heavy_hitters_df = _aggregate_heavy_hitters(
        materialize(docs.select("doc_id", _text_digest().alias("digest"))), counters
    )
    hashed_df = docs.select(
        "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
    )
    filtered_df = hashed_df.join(broadcast(heavy_hitters_df), "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    # Spark also applies the rank limit before the shuffle, so each text is shuffled at most once per task.
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    )
    return filtered_df.withColumn("rank", rank).filter("rank = 1").select("row.*")


def find_frequent_digests(
    digests_df: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Compute the Misra-Gries summary ``(digest, count)`` of a ``digest`` column, merged as in Agarwal et al., 2012.

    The result has at most ``counters`` rows. For n input rows, counts are underestimated by at most
    n / (counters + 1), so every digest more frequent than that is included.
    """
    bucketed_df = digests_df.withColumn(
        "summary", expr(f"monotonically_increasing_id() DIV {_SUMMARY_ROWS}")
    )
    summaries_df = _decrement_counters(
        bucketed_df.groupBy("summary", "digest").count(), counters
    )
    for num_summaries in _MERGE_ROUNDS:
        grouped = summaries_df.groupBy(
            (col("summary") % num_summaries).alias("summary"), "digest"
        )
        summaries_df = _decrement_counters(
            grouped.agg(F.sum("count").alias("count")), counters
        )
    return summaries_df.drop("summary")


def _decrement_counters(counts_df: DataFrame, counters: int) -> DataFrame:
    """Subtract each summary's largest count outside the top ``counters`` from all its counts; keep positive ones."""
    window = Window.partitionBy("summary")
    ranked_df = counts_df.withColumn(
        "rank", row_number().over(window.orderBy(desc("count")))
    )
    decrement = F.max(when(col("rank") > counters, col("count")).otherwise(0)).over(
        window
    )
    decremented_df = ranked_df.filter(col("rank") <= counters + 1).withColumn(
        "count", col("count") - decrement
    )
    return decremented_df.filter("count > 0").drop("rank")


def _aggregate_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Compute the exact ``keep_id`` and ``group_size`` of up to ``counters`` frequent digests that have duplicates."""
    candidates_df = digests_df.join(
        broadcast(find_frequent_digests(digests_df, counters)), "digest", "left_semi"
    )
    return materialize(_aggregate_by_digest(candidates_df).filter("group_size > 1"))


def _aggregate_by_digest(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))
