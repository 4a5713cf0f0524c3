"""Tests for parsing whole CSV files into records. The malformed files are synthetic."""

import csv
import io
import random

from pricewatch.sources.csv_records import read_csv_records
from tests.support import assert_rows_equal


def parse_records(spark, *contents):
    return read_csv_records(
        spark.createDataFrame(list(enumerate(contents)), "file int, content string"),
        ["a", "b"],
    )


def test_round_trips_stdlib_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('ab ,"\r\n\\é$', k=rng.randrange(6))) for _ in "ba"]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "x,\n" * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["b", "a"], *records])
    expected = [
        (0, record_no, a or None, b or None, None)
        for record_no, (b, a) in enumerate(records, 1)
    ]
    assert_rows_equal(parse_records(spark, buffer.getvalue()), expected)


def test_single_large_file_is_partitioned_across_all_cores(spark):
    records_df = parse_records(spark, "a,b\n" + "1,2\n" * 1000)
    assert (
        records_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_flags_malformed_records_and_headers(spark):
    records_df = parse_records(
        spark,
        'a,b\n1\n\n1,2,3\n""\n1,2\n1,"never ""closed""\n1,2\n',
        "a,B\n1,2",
        "",
        "a,b\r\n",
    )
    errors = [
        (0, 1, "fields"),
        (0, 2, "fields"),
        (0, 3, "fields"),
        (0, 4, None),
        (0, 5, "fields"),
    ]
    assert_rows_equal(
        records_df.select("file", "record_no", "error"),
        [*errors, (1, 0, "header"), (2, 0, "header")],
    )
