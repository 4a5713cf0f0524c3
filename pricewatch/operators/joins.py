"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

_MAX_IN_LIST_VALUES = 1000


def lookup(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a summary that has at most one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come straight from a
    shuffle, and a plain join would reuse the partitioning of the aggregate behind ``summary``. Null-safe
    equality is hashed differently, so the summary is shuffled again and the skewed key can be split.
    Whether to broadcast instead is left to Spark, which checks the size first.
    """
    aliases = {key: f"_their_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``others`` (null-safe left semi join)."""
    return lookup(rows, others.select(*keys).distinct(), keys, "left_semi")


def lacking_key(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``others`` (null-safe left anti join)."""
    return lookup(rows, others.select(*keys).distinct(), keys, "left_anti")


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join rows to a lookup table with at most one row per key, avoiding skew regardless of session settings.

    The lookup table is broadcast if Spark estimates it to be small. Otherwise rows are salted with a hash of
    ``salt_cols``, and each lookup row is replicated only for the salts that its key has. ``rows`` is then read twice,
    so it should be a scan or a materialized table. Null keys never match.
    """
    if _is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(n_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def semi_join_with_pushdown(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``semi_join`` with a predicate on the first key pushed down to the scan to skip unrelated files.

    The predicate is an IN list of the values in ``keys_df``, or a range if there are many. They must not be null.
    """
    column = col(keys[0])
    values = [
        value
        for (value,) in keys_df.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .collect()
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return semi_join(table.filter(column.isin(values)), keys_df, keys)
    return semi_join(
        table.filter(
            column.between(*keys_df.agg(F.min(column), F.max(column)).first())
        ),
        keys_df,
        keys,
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate (the file size for a stored table) is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
