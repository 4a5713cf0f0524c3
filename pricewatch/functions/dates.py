"""Date parsing expressions. All parsers return null for missing or invalid dates."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract,
    sequence,
    split,
    str_to_map,
    substring,
    try_element_at,
    try_to_date,
    when,
)

# Maps English and Spanish month abbreviations to month numbers.
_MONTHS = (
    "jan:1,ene:1,feb:2,mar:3,apr:4,abr:4,may:5,jun:6,jul:7,aug:8,ago:8,sep:9,sept:9,"
    "oct:10,nov:11,dec:12,dic:12"
)
_YEAR = "(?!0000)[0-9]{4}"
_DAY_MONTH_YEAR = r"(?U)(?<![0-9])[0-9]++ \w++ [0-9]{4}"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return regexp_extract(text, rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z", 0).try_cast(
        "date"
    )


def date_of_iso_timestamp(text: Column) -> Column:
    """Extract the date as published; casting through a timestamp would apply a time zone conversion."""
    return parse_iso_date(substring(text, 1, len("yyyy-MM-dd")))


def parse_dmy_date(text: Column) -> Column:
    """Parse ``day/month/year`` with a four-digit year and optional zero padding."""
    return try_to_date(
        regexp_extract(text, rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}\z", 0), "d/M/yyyy"
    )


def find_spelled_date(text: Column) -> Column:
    """Extract the first date like ``'5 abr 2024'`` from free text, with an English or Spanish month."""
    parts = split(lower(regexp_extract(text, _DAY_MONTH_YEAR, 0)), " ")
    month = try_element_at(str_to_map(lit(_MONTHS)), get(parts, 1))
    return parse_dmy_date(concat_ws("/", get(parts, 0), month, get(parts, 2)))


def utc_time(moment: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, independent of the session time zone. Naive input is treated as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null where ``sequence`` would count backwards."""
    return when(start <= end, sequence(start, end))
