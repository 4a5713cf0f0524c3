"""Helpers for reading and building test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from pricewatch.plans.prices.sql import CLEAN_PRICES_SQL
from pricewatch.schemas import INPUT_TABLES, column_types
from pricewatch.sources.versioned import Commit, CommitLog

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class InputTables:
    """A directory of Parquet input tables, accessed without Spark."""

    def __init__(self, directory: Path | str):
        self.path = str(directory)

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def add(self, name: str, rows: Iterable[dict]) -> None:
        """Append rows to a table as a new Parquet file, filling missing columns with nulls."""
        table_dir = Path(self.path, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in column_types(INPUT_TABLES[name]).items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect(config={"threads": 2}) as connection:
            for table in Path(self.path).glob("*.parquet"):
                if table.stem in query:
                    files = f"{table}/*.parquet" if table.is_dir() else table
                    connection.execute(
                        f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'"
                    )
            result = connection.execute(query)
            columns = [column[0] for column in result.description]
            return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[dict | tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order. Dict keys that are not columns of ``actual`` are ignored."""
    columns = actual.columns

    def to_sorted_tuples(rows: Iterable[dict | tuple]) -> list[tuple]:
        tuples = [
            (
                tuple(row[column] for column in columns)
                if isinstance(row, dict)
                else tuple(row)
            )
            for row in rows
        ]
        return sorted(tuples, key=_sort_key)

    actual_rows = to_sorted_tuples(collect_rows(actual))
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            is_match
        ), f"{columns}: found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{columns}: unmatched {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:3]}"


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors do not reorder rows."""
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return ["" if isinstance(value, float) else repr(value) for value in row], floats


def _close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


@contextmanager
def tables_opened() -> Iterator[set[str]]:
    """Capture the Parquet paths that are opened for reading within the block."""
    paths = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader: DataFrameReader, *input_paths: str) -> DataFrame:
        paths.update(input_paths)
        return original_parquet(reader, *input_paths)

    with mock.patch.object(DataFrameReader, "parquet", parquet_spy):
        yield paths


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the query plans of the DataFrames that are written within the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(
            df.sparkSession._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", init_spy):
        yield plans


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_at_commit(
    table: str, tag: str = "", after: bool = False
) -> AbstractContextManager:
    """Within the block, raise ``Stopped`` just before or after a commit to ``table`` with the tag prefix ``tag``."""
    original_write = CommitLog.write

    def write_or_fail(
        commit_log: CommitLog, writer: DataFrameWriter, commit_tag: str = ""
    ) -> Commit:
        if not (commit_log.path.endswith(f"/{table}") and commit_tag.startswith(tag)):
            return original_write(commit_log, writer, commit_tag)
        if after:
            original_write(commit_log, writer, commit_tag)
        raise Stopped(commit_log.path)

    return mock.patch.object(CommitLog, "write", write_or_fail)


def read_csv_snapshots(directory: str) -> list[list[dict]]:
    """Return the records of each CSV file under a directory, parsed with the standard library."""
    files = []
    for path in Path(directory).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert (
                file.readline() == "city_code,city,name,price,category_code,category\n"
            )
            file.seek(0)
            files.append(
                [
                    {**record, "price": float(record["price"])}
                    for record in csv.DictReader(file)
                ]
            )
    return sorted(files, key=repr)


def median_prices(tables: InputTables) -> list[dict]:
    key_columns = "country, city_code, category_code, name"
    return tables.sql(
        f"SELECT {key_columns}, median(price) AS price FROM ({CLEAN_PRICES_SQL}) GROUP BY ALL"
    )
