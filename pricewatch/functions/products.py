"""Product name normalization and pack size extraction."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from pricewatch.functions.arrays import evaluate_once
from pricewatch.functions.text import normalize_whitespace

# An optional count, an amount and a unit at the end of a name, as in ' 6 x 355 ml'.
PACK_SIZE = r"(?i) (?:([0-9]++) x )?([0-9]++(?:\.[0-9]++)?) ?(g|kg|ml|l|pzas)\z"
_COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def fold_name(name: Column) -> Column:
    """Normalize a name by stripping accents, lowercasing and collapsing whitespace."""

    # Spark has no Unicode normalization, so use Arrow's vectorized kernel.
    @arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    return normalize_whitespace(
        lower(regexp_replace(decompose(name), _COMBINING_MARKS, ""))
    )


def pack_size(name: Column) -> Column:
    """Extract the pack size as ``struct<base_unit, quantity>`` in kg, l or pieces; null if missing or zero."""
    return evaluate_once(regexp_extract(name, PACK_SIZE, 0), _parse_size)


def _parse_size(size: Column) -> Column:
    count = coalesce(regexp_extract(size, PACK_SIZE, 1).try_cast("double"), lit(1.0))
    amount = regexp_extract(size, PACK_SIZE, 2).try_cast("double")
    unit = lower(regexp_extract(size, PACK_SIZE, 3))
    base_unit = (
        when(unit.isin("g", "kg"), "kg")
        .when(unit.isin("ml", "l"), "l")
        .otherwise("piece")
    )
    quantity = count * amount / when(unit.isin("g", "ml"), 1000).otherwise(1)
    return when(
        quantity > 0, struct(base_unit.alias("base_unit"), quantity.alias("quantity"))
    )
