"""Sync the transfer order table with the latest full snapshot using soft deletes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pricewatch.defaults import AUDIT_TIME, HOME_COUNTRY
from pricewatch.operators.joins import lookup
from pricewatch.operators.sync import (
    SyncRules,
    is_live,
    filter_live_in_scope,
    find_new_rows,
    find_stale_rows,
    compute_sync_changes,
)
from pricewatch.schemas import STORED_TRANSFER_SCHEMA, TRANSFER_ROW_SCHEMA, column_types
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import LedgerTable
from pricewatch.sources.workspace import materialize, generate_folder_path

ORDER = ("no", "country")

# Sentinel values that the ordering system writes for unset fields; these are equivalent to null.
_NULL_DEFAULTS_BY_TYPE = {"string": "", "date": date(2000, 1, 1), "boolean": True}
_ATTRIBUTE_TYPES = {
    column: dtype
    for column, dtype in column_types(TRANSFER_ROW_SCHEMA).items()
    if column not in ORDER
}

TRANSFER_RULES = SyncRules(
    key=ORDER,
    compared=tuple(_ATTRIBUTE_TYPES),
    insert_key=(*ORDER, "shipment_date"),
    null_defaults={
        column: _NULL_DEFAULTS_BY_TYPE[dtype]
        for column, dtype in _ATTRIBUTE_TYPES.items()
    },
)


def transfer_table(
    spark: SparkSession, output_dir: str, rules: SyncRules = TRANSFER_RULES
) -> LedgerTable:
    """Return the transfer order table under ``output_dir``, keyed by ``rules.key``."""
    return LedgerTable(
        spark, f"{output_dir}/transfers", STORED_TRANSFER_SCHEMA, rules.key, is_live()
    )


def transfer_snapshot_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SyncRules = TRANSFER_RULES,
    country: str = HOME_COUNTRY,
    now: datetime = AUDIT_TIME,
    allow_empty: bool = False,
    run_tag: str = "",
) -> DataFrame:
    """Soft-delete all rows of stale orders in one country, then insert new rows for all countries.

    Rows with a null key are reinserted on every sync, so pass a ``run_tag`` to make retries idempotent.
    """
    table = transfer_table(
        spark, output_dir or generate_folder_path(spark, "transfer-sync"), rules
    )
    table.seed(read_table(spark, data_dir, "transfer_table"))
    snapshot = read_table(spark, data_dir, "transfer_staging")
    scope = col("country") == country
    table.apply(
        compute_sync_changes(
            table.open_rows(), snapshot, rules, scope, now, allow_empty
        ),
        run_tag,
    )
    return table.read()


def transfer_insert_new(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Insert and return the snapshot rows that have no matching live row. No rows are deleted."""
    table = transfer_table(
        spark, output_dir or generate_folder_path(spark, "transfer-insert")
    )
    table.seed(read_table(spark, data_dir, "transfer_table"))
    snapshot = read_table(spark, data_dir, "transfer_staging")
    new_rows = materialize(
        find_new_rows(table.open_rows(), snapshot, TRANSFER_RULES, now)
    )
    table.apply(new_rows)
    return new_rows


def explain_stale_rows(
    table: DataFrame, snapshot: DataFrame, country: str
) -> DataFrame:
    """Return the country's live rows that are stale or belong to a stale order, each with a ``reason``."""
    live_rows = filter_live_in_scope(table, col("country") == country)
    stale_rows = materialize(
        find_stale_rows(live_rows, snapshot, TRANSFER_RULES).select(
            "transfer_id", *ORDER
        )
    )
    snapshot_orders = (
        snapshot.select(*ORDER).distinct().withColumn("is_listed", lit(True))
    )
    stale_orders = (
        stale_rows.select(*ORDER).distinct().join(snapshot_orders, list(ORDER), "left")
    )
    affected = lookup(live_rows, stale_orders, ORDER, "inner")
    reason = (
        when(col("no").isNull(), "no_key")
        .when(col("is_listed").isNull(), "missing")
        .when(col("is_stale"), "changed")
        .otherwise("same_order")
    )
    flagged = affected.join(
        stale_rows.selectExpr("transfer_id", "true AS is_stale"), "transfer_id", "left"
    )
    return flagged.select("transfer_id", "no", reason.alias("reason"))


def transfer_stale_rows(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Preview the soft delete as a dry run, without writing anything."""
    table = read_table(spark, data_dir, "transfer_table")
    snapshot = read_table(spark, data_dir, "transfer_staging")
    return explain_stale_rows(table, snapshot, country)


def find_duplicate_rows(table: DataFrame) -> DataFrame:
    """Return live rows that duplicate an earlier live row (``original_id``) in all snapshot columns."""
    live_rows = table.filter(is_live())
    columns = list(column_types(TRANSFER_ROW_SCHEMA))
    counts = live_rows.groupBy(columns).agg(
        F.min("transfer_id").alias("original_id"), count("*").alias("n_copies")
    )
    duplicates = lookup(
        live_rows, counts.filter("n_copies > 1"), columns, "inner"
    ).filter("transfer_id > original_id")
    return duplicates.select("transfer_id", *ORDER, "original_id", "n_copies")


def transfer_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate live rows, such as shipments with a null date that are reinserted on every sync."""
    return find_duplicate_rows(read_table(spark, data_dir, "transfer_table"))
