"""Tests for versioned tables, staging, the snapshot store and temporary folders."""

import csv
from glob import glob
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error

from pricewatch.operators.conform import conform_to_schema
from pricewatch.sources.snapshot_store import CSV_COLUMNS, SnapshotStore
from pricewatch.sources.staging import STAGED_RATE_SCHEMA, CountryStaging
from pricewatch.sources.versioned import (
    KeyedTable,
    LedgerTable,
    AppendOnlyTable,
    SnapshotTable,
)
from pricewatch.sources.warehouse import insert_over_jdbc
from pricewatch.sources.workspace import (
    materialize,
    self_cleaning,
    settings,
    get_shared_folder,
    temporary_folder,
)
from tests.support import assert_rows_equal

ENTRY_SCHEMA = "key string, n int"


@pytest.fixture
def entries(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ENTRY_SCHEMA)


def test_append_resolves_columns_by_name_and_is_idempotent_per_tag(
    spark, entries, output
):
    table = AppendOnlyTable(spark, output, ENTRY_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(entries(("a", 1)).select("n", "key"), "first")
    assert_rows_equal(table.append(entries(("again", 1)), "first"), [("a", 1)])
    table.append(entries(("b", 2)))
    assert_rows_equal(AppendOnlyTable(spark, output).read(), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="tag"):
        table.append(entries(), "../elsewhere")


def test_read_rejects_mismatched_table_type(spark, entries, output):
    AppendOnlyTable(spark, output).append(entries(("a", 1)))
    with pytest.raises(TypeError, match="holds a log table"):
        SnapshotTable(spark, output).read()


def test_failed_write_preserves_existing_rows(spark, entries, output):
    table = SnapshotTable(spark, output, ENTRY_SCHEMA)
    original_df = table.replace(entries(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(original_df.withColumn("n", raise_error("lost").cast("int")))
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(original_df.withColumn("n", lit(2)))
    assert_rows_equal(table.read().union(original_df), [("a", 2), ("a", 1)])


@pytest.mark.parametrize("full_every", [2, 64])
def test_ledger_stores_only_changes_and_closes_all_open_rows_for_key(
    spark, entries, output, full_every
):
    ledger = LedgerTable(spark, output, ENTRY_SCHEMA, ["key"], col("n") > 0)
    ledger.full_every = full_every
    ledger.seed(entries(("a", -1), ("a", 2), ("b", 1), ("b", 1), ("c", 1)))
    ledger.seed(entries(("ignored", 1)))
    changes = [[("b", -1), ("b", -1), ("b", 2), (None, 1)], [], [("b", -2), ("c", 2)]]
    for run_index, rows in enumerate(changes):
        ledger.apply(entries(*rows), f"run-{run_index}")
    ledger.apply(entries(("retried", 1)), "run-0")
    assert_rows_equal(ledger.open_rows(), [("a", 2), ("c", 1), ("c", 2), (None, 1)])
    assert_rows_equal(
        ledger.read().filter("n < 0"), [("a", -1), ("b", -1), ("b", -1), ("b", -2)]
    )
    assert_rows_equal(ledger.changes(), [row for rows in changes for row in rows])


def test_keyed_table_upserts_and_deletes_keys_across_full_commit(
    spark, entries, output
):
    table = KeyedTable(spark, output, ["key"], ENTRY_SCHEMA, full_every=3)
    table.upsert(
        entries(("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 1), ("kept", 1))
    )
    table.upsert(entries(("a", 9), (None, 3)))
    table.upsert(entries(("a", 3)), delete=entries(("a", 0), ("b", 0)))
    assert_rows_equal(table.read(), [("a", 3), (None, 3), ("c", 1), ("kept", 1)])
    table.delete(entries(("c", 0)))
    table.upsert(entries(("b", 5)))
    assert_rows_equal(table.read(), [("a", 3), (None, 3), ("b", 5), ("kept", 1)])


def test_superseded_files_match_unreferenced_data_files(spark, entries, tmp_path):
    snapshot = SnapshotTable(spark, f"{tmp_path}/snapshot", ENTRY_SCHEMA)
    ledger = LedgerTable(
        spark, f"{tmp_path}/ledger", ENTRY_SCHEMA, ["key"], col("n") > 0
    )
    keyed = KeyedTable(spark, f"{tmp_path}/keyed", ["key"], ENTRY_SCHEMA)
    keyed.full_every = ledger.full_every = 2
    for table, write in [
        (snapshot, snapshot.replace),
        (ledger, ledger.apply),
        (keyed, keyed.upsert),
    ]:
        for key in "abc":
            write(entries((key, 0), (key, 1)))
        superseded = {
            file for pattern in table.superseded_files() for file in glob(pattern)
        }
        referenced = {url.removeprefix("file://") for url in table.read().inputFiles()}
        assert (
            superseded
            and superseded
            == set(map(str, Path(table.path).rglob("part-*"))) - referenced
        )


def test_staging_replaces_and_drops_countries_independently(spark, output):
    def load(*rows):
        staging.load(
            spark.createDataFrame(
                [{"obs_id": n, "country": code} for code, n in rows], STAGED_RATE_SCHEMA
            )
        )

    staging = CountryStaging(spark, output)
    staging.drop("never loaded")
    load(("MEX", 1), ("MEX", 2), ("mex", 3), ("COL", 4))
    load(("MEX", 5))
    staging.drop("COL")
    assert_rows_equal(
        staging.read().select("country", "obs_id"), [("MEX", 5), ("mex", 3)]
    )
    assert_rows_equal(staging.read("mex").select("obs_id"), [(3,)])


def test_conform_resolves_columns_by_name_and_measures_width_in_bytes(spark):
    df = spark.createDataFrame(
        [("1", "abc"), ("x", "a"), ("2", "éé"), (None, None)], "n string, key string"
    )
    expected = [
        ("abc", 1, None),
        ("a", None, "type"),
        ("éé", 2, "width"),
        (None, None, None),
    ]
    assert_rows_equal(conform_to_schema(df, ENTRY_SCHEMA, {"key": 3}), expected)


def test_jdbc_insert_sets_column_widths_and_limits_connections(entries):
    with mock.patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        insert_over_jdbc(
            entries(),
            "jdbc:made-up",
            "staging",
            ENTRY_SCHEMA,
            {"key": 3},
            connections=4,
        )
    options = mock_jdbc.call_args.kwargs["properties"]
    assert (options["createTableColumnTypes"], options["numPartitions"]) == (
        "`key` VARCHAR(3)",
        "4",
    )


@pytest.fixture
def one_city(spark):
    city_exprs = ["'r' AS run_id", "'01' AS city_code", "'Sur' AS city"]
    outcome_df = spark.range(1).selectExpr(
        *city_exprs, "100L AS n_rows", "100D AS price_sum", "string(NULL) AS error"
    )
    outcome_df = outcome_df.withColumn("n_pages", lit(2).cast("bigint"))
    listing_exprs = [
        "string(id) AS name",
        "1D AS price",
        "'007' AS category_code",
        "'A' AS category",
        "id AS line",
    ]
    return outcome_df, spark.range(100).selectExpr(*city_exprs, *listing_exprs)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_writes_one_sorted_file_per_city_for_any_partition_count(
    spark, one_city, output, partitions
):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.files.maxRecordsPerFile": "10",
        },
    ):
        SnapshotStore(spark, output).write(*one_city)
    ((header, *records),) = (
        csv.reader(path.read_text().splitlines())
        for path in Path(output).rglob("*.csv")
    )
    assert tuple(header) == CSV_COLUMNS and [
        int(record[2]) for record in records
    ] == list(range(100))


def test_files_missing_from_manifest_are_visible_only_after_recovery(
    spark, one_city, output
):
    store = SnapshotStore(spark, output)
    with mock.patch.object(SnapshotStore, "recover"):
        store.write(*one_city)
    assert store.read_files(store.manifest()).count() == 0
    store.recover()
    store.recover()
    assert_rows_equal(
        store.read_files(store.manifest()).select("run_id", "city_code"), [("r", "01")]
    )


def test_temporary_folder_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with temporary_folder(spark) as temp_dir:
        materialize(spark.range(2))
        assert temp_dir.startswith(spark.conf.get("spark.checkpoint.dir")) and any(
            Path(temp_dir).iterdir()
        )
    assert not Path(temp_dir).exists()
    assert outer_df.count() == 3


def test_self_cleaning_operator_deletes_intermediate_tables(spark):
    @self_cleaning
    def duplicate_rows_and_double_ids(df):
        return materialize(materialize(df.union(df)).withColumn("id", col("id") * 2))

    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.glob("pricewatch/*"))
    assert_rows_equal(duplicate_rows_and_double_ids(spark.range(1, 2)), [(2,), (2,)])
    assert len(set(shared_dir.glob("pricewatch/*")) - paths_before) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
