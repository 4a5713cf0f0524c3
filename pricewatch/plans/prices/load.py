"""Load prices from CSV snapshots into staging, and from staging into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from pricewatch.defaults import HOME_COUNTRY
from pricewatch.functions.numeric import is_finite, parse_number
from pricewatch.operators.conform import (
    filter_valid_rows,
    nullify_on_error,
    conform_to_schema,
    rejected,
    too_wide,
)
from pricewatch.schemas import PRICE_ROW_SCHEMA, PRICE_WIDTHS, column_types
from pricewatch.sources.csv_records import read_csv_records
from pricewatch.sources.loose_files import FileTree
from pricewatch.sources.snapshot_store import CSV_COLUMNS
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import KeyedTable, SnapshotTable, publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path

PRICE_COLUMNS = tuple(column_types(PRICE_ROW_SCHEMA))


def parse_snapshot_files(files: DataFrame, country: str) -> DataFrame:
    """Parse each file's ``content`` into typed staging rows, preserving the other input columns.

    ``error`` is ``'header'``, ``'fields'``, ``'price'`` (neither empty nor a number), ``'width'`` or null.
    """
    passthrough_columns = [column for column in files.columns if column != "content"]
    records = read_csv_records(files, CSV_COLUMNS).withColumnRenamed(
        "price", "price_text"
    )
    typed = records.withColumns(
        {"country": lit(country), "price": parse_number(col("price_text"))}
    )
    row_error = when(expr("price_text IS NOT NULL AND price IS NULL"), "price").when(
        too_wide(PRICE_WIDTHS), "width"
    )
    validated = nullify_on_error(
        typed.withColumn("error", coalesce("error", row_error)), PRICE_COLUMNS
    )
    return validated.select(*passthrough_columns, "record_no", *PRICE_COLUMNS, "error")


def snapshot_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = HOME_COUNTRY,
    loose_files: bool = False,
) -> DataFrame:
    """Overwrite the price staging table with CSV snapshot records, quarantining invalid ones.

    Snapshots are read from ``price_files`` or, with ``loose_files``, from the CSV files under ``data_dir``.
    """
    output_dir = output_dir or generate_folder_path(spark, "snapshot-load")
    if loose_files:
        tree = FileTree(spark, data_dir)
        files = materialize(tree.with_content(tree.files(".csv")))
    else:
        files = read_table(spark, data_dir, "price_files")
    records = materialize(
        parse_snapshot_files(files.select("path", "content"), country)
    )
    publish_snapshot(
        rejected(records).select("path", "record_no", "error"),
        f"{output_dir}/quarantine",
    )
    SnapshotTable(spark, f"{output_dir}/staging", PRICE_ROW_SCHEMA).replace(
        filter_valid_rows(records)
    )
    return records


def price_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid staged prices into the warehouse table and reconcile row counts per run and country.

    The load is idempotent: reloading a run replaces its existing rows.
    """
    output_dir = output_dir or generate_folder_path(spark, "price-warehouse")
    load_key = ["run_date", "country"]
    schema = f"run_date date, {PRICE_ROW_SCHEMA}"
    warehouse = KeyedTable(spark, f"{output_dir}/warehouse", load_key, schema)
    quarantine = KeyedTable(spark, f"{output_dir}/quarantine", load_key)

    staging = read_table(spark, data_dir, "price_staging")
    loads = materialize(staging.select(load_key).distinct())
    conformed = conform_to_schema(staging, f"row_id bigint, {schema}", PRICE_WIDTHS)
    validated = conformed.withColumn(
        "error", coalesce("error", when(~is_finite(col("price")), "price"))
    )
    quarantine.upsert(rejected(validated), delete=loads)
    warehouse.upsert(filter_valid_rows(validated), delete=loads)
    return _reconcile_row_counts(loads, warehouse.read(), quarantine.read())


def _reconcile_row_counts(
    loads: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count the rows actually stored in the warehouse and quarantine tables for each load."""
    load_key = loads.columns
    loaded_counts = stored.groupBy(load_key).agg(
        count("*").alias("n_loaded"), count_distinct("city_code").alias("n_cities")
    )
    rejected_counts = quarantined.groupBy(load_key).agg(
        expr("count_if(error = 'width') AS n_too_wide"),
        expr("count_if(error = 'price') AS n_bad_price"),
    )
    return (
        loads.join(loaded_counts, load_key, "left")
        .join(rejected_counts, load_key, "left")
        .fillna(0)
    )
