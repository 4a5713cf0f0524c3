"""Numeric parsing expressions. All parsers return null unless the input is a finite decimal number."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    greatest,
    least,
    lit,
    regexp_extract,
    translate,
    when,
)

# A plain cast would also accept 'NaN', 'Infinity' and '7d'.
_DECIMAL_NUMBER = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(number: Column) -> Column:
    """Check finiteness using comparisons that push down to the Parquet scan. Spark sorts NaN above infinity."""
    return (number > -math.inf) & (number < math.inf)


def is_finite_positive(number: Column) -> Column:
    return (number > 0) & (number < math.inf)


def parse_number(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point, exponent and surrounding whitespace."""
    number = regexp_extract(text, _DECIMAL_NUMBER, 1).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_money(text: Column) -> Column:
    """Parse a monetary amount such as ``'$1,234.50'``."""
    return parse_number(translate(text, "$,", ""))


def parse_localized_number(
    text: Column, decimal_mark: str = ",", group_mark: str = "."
) -> Column:
    """Parse a number with locale-specific separators, by default in the format ``'3.812,40'``."""
    return parse_number(translate(text, decimal_mark + group_mark, "."))


def bounded_exp(exponent: Column) -> Column:
    """Compute ``exp`` with the exponent clamped so that the result stays finite and positive."""
    return exp(greatest(lit(-700.0), least(exponent, lit(700.0))))
