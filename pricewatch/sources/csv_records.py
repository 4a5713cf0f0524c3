"""Parse a column of CSV file contents into records.

Spark's CSV source maps columns by position, cannot number records and requires files on storage. Snapshot
files vary in column order, can arrive as table rows, and their malformed records must be traceable, so they
are parsed with regular expressions in the JVM. Splitting records is cheap but parsing fields is expensive,
so records are repartitioned between the two steps to keep one large file from causing a straggler task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from pricewatch.functions.arrays import drop_first, get_element
from pricewatch.functions.text import empty_to_null
from pricewatch.sources.tables import ensure_min_partitions, get_target_parallelism

# Possessive quantifiers keep matching linear and avoid stack growth, regardless of field length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
# An unclosed quote consumes the rest of the file.
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_FIELD_PATTERN = rf'\A"{_QUOTED_TEXT_PATTERN}\z'
_BOM_PATTERN = r"\A\x{FEFF}"


def read_csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``content`` into one row per data record, reading ``columns`` as strings by header name.

    Other columns of ``files`` are preserved. ``record_no`` is 1-based and skips empty lines, and empty fields
    become null. ``error`` is ``'fields'`` if a record has an unclosed quote or its field count differs from the
    header's. A file that is empty or missing a column yields one row, record 0 with error ``'header'``.
    """
    metadata_columns = [column for column in files.columns if column != "content"]
    content = regexp_replace("content", _BOM_PATTERN, "")
    with_records = ensure_min_partitions(files).select(
        *metadata_columns,
        regexp_extract_all(content, lit(_RECORD_PATTERN), 0).alias("_records"),
    )
    with_header = with_records.withColumn(
        "_header", transform(_fields(get("_records", 0)), _unquote)
    )
    positions = array(
        *(array_position("_header", column).cast("int") - 1 for column in columns)
    )
    with_positions = with_header.select(
        *metadata_columns,
        "_records",
        positions.alias("_places"),
        size("_header").alias("_n_fields"),
    )

    has_valid_header = array_min("_places") >= 0
    data_records = when(has_valid_header, drop_first(col("_records"))).otherwise(
        array(lit(None))
    )
    records = with_positions.select(
        *metadata_columns,
        "_places",
        "_n_fields",
        posexplode(data_records).alias("_index", "_record"),
    )
    records = records.repartition(get_target_parallelism(files)).withColumn(
        "_fields", _fields(col("_record"))
    )
    is_malformed = (size("_fields") != col("_n_fields")) | get_element(
        col("_fields"), -1
    ).rlike(_UNCLOSED_FIELD_PATTERN)
    return records.select(
        *metadata_columns,
        when(has_valid_header, col("_index") + 1)
        .otherwise(0)
        .cast("bigint")
        .alias("record_no"),
        *(
            empty_to_null(_unquote(get("_fields", col("_places")[index]))).alias(column)
            for index, column in enumerate(columns)
        ),
        when(has_valid_header, when(is_malformed, "fields"))
        .otherwise("header")
        .alias("error"),
    )


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
