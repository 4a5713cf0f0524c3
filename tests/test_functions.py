"""Unit tests for column functions using hand-picked inputs."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, explode, lit

from pricewatch.functions import arrays, dates, numeric, products, text
from pricewatch.functions.json_fields import first_record
from tests.samples import NBSP

MARCH_FIRST = date(2024, 3, 1)
CASES = {
    "strip": (
        text.strip,
        {f"{NBSP}\t a b\r\n\N{IDEOGRAPHIC SPACE}": "a b", " ": "", None: None},
    ),
    "unwrap": (text.unwrap, {" \r\n1/\r\n3 \n": "1/3"}),
    "token_after": (
        lambda column: text.token_after(column, "="),
        {
            f"1 USD ={NBSP}3,7{NBSP}PEN": "3,7",
            "a=b=c": "b",
            "a= =c": None,
            "none": None,
        },
    ),
    "digits_after": (
        lambda column: text.digits_after(column, "id.="),
        {"?id.=007&x=1": "007", "?id.=x&id.=12": "12", "?idx=1": None},
    ),
    "parse_number": (
        numeric.parse_number,
        {
            **{"1": 1.0, f"{NBSP}-1.5e2\n": -150.0, "+.5": 0.5, "7.": 7.0},
            **dict.fromkeys(
                [
                    "",
                    ".",
                    "NaN",
                    "inf",
                    "Infinity",
                    "1_0",
                    "7d",
                    "1,5",
                    "1e999",
                    "0x10",
                    "1 2",
                    "٣",
                    None,
                ]
            ),
        },
    ),
    "parse_money": (
        numeric.parse_money,
        {" $1,234.50 ": 1234.5, "-$3": -3.0, "$": None},
    ),
    "parse_localized_number": (
        numeric.parse_localized_number,
        {"3.812,40": 3812.4, "3.5": 35.0, "1,2,3": None},
    ),
    "date_of_iso_timestamp": (
        dates.date_of_iso_timestamp,
        {
            "2024-03-01T23:30:00-03:00": MARCH_FIRST,
            "2024-3-1": None,
            "2023-02-29": None,
            "0000-01-01": None,
        },
    ),
    "parse_dmy_date": (
        dates.parse_dmy_date,
        {
            "01/03/2024": MARCH_FIRST,
            "1/3/2024": MARCH_FIRST,
            "31/02/2024": None,
            "1/3/24": None,
            "": None,
        },
    ),
    "find_spelled_date": (
        dates.find_spelled_date,
        {
            "el 1 MAR 2024, 22:20": MARCH_FIRST,
            "5 ago 2024": date(2024, 8, 5),
            "1 marzo 2024": None,
            "": None,
        },
    ),
    "first_record": (
        lambda column: first_record(column, ["a"])["a"],
        {
            '[{"a": "x"}, 1]': "x",
            '[{"a": "x"}] 1': None,
            '{"a": "x"}': None,
            "[]": None,
        },
    ),
    "fold_name": (
        products.fold_name,
        {f" CAFÉ{NBSP}\n Añejo ": "cafe anejo", "Øl": "øl", None: None},
    ),
    "pack_size": (
        products.pack_size,
        {
            "Agua 6 x 355 ml": ("l", 2.13),
            "Sal 1.5KG": ("kg", 1.5),
            "Pan 0 g": None,
            "5 g": None,
            "Té 1 l\n": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", function(col("text"))).collect()) == expected


def test_array_access_handles_negative_and_out_of_bounds_indices(spark):
    values = lit([1, 2, 3])
    result_df = spark.range(1).select(
        *(arrays.get_element(values, i) for i in (0, 3, -1, -4)),
        arrays.drop_first(values),
    )
    assert tuple(result_df.first()) == (1, None, 3, None, [2, 3])


def test_deduplicate_keeps_last_entry_at_first_position(spark):
    entries = [("b", 1), ("a", 2), ("b", 0), ("", 4), ("a", 5), ("c", 6)]
    pages_df = spark.createDataFrame(
        [(entries,), ([],), (None,)], "entries array<struct<name: string, price: int>>"
    )
    deduplicated = [
        row[0]
        for row in pages_df.select(
            arrays.deduplicate_keep_last(col("entries"), "name")
        ).collect()
    ]
    assert deduplicated == [list(dict(entries).items()), [], None]


def test_timestamp_is_converted_to_utc(spark):
    local_time = datetime(2024, 4, 7, 21, tzinfo=timezone(timedelta(hours=-3)))
    assert spark.range(1).select(dates.utc_time(local_time)).first()[0] == datetime(
        2024, 4, 8
    )
