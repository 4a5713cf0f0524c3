"""Row validation against the column types and widths of a warehouse table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from pricewatch.schemas import column_types


class RejectedRowsError(ValueError):
    """Raised when a job in strict mode encounters rows that it would otherwise quarantine."""


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def too_wide(widths: Mapping[str, int]) -> Column:
    """Return a predicate that is true if any column exceeds its maximum width in UTF-8 bytes.

    The result is never null. An explicit check is needed because casting to ``varchar`` does not enforce length.
    """
    checks = [f"octet_length(`{column}`) > {width}" for column, width in widths.items()]
    return expr(" OR ".join(checks) or "false").eqNullSafe(True)


def conform_to_schema(
    rows: DataFrame, schema: str, widths: Mapping[str, int]
) -> DataFrame:
    """Cast columns to a schema by name and add ``error``: ``'type'``, ``'width'`` or null.

    Values are never truncated or trimmed to fit.
    """
    casts = {
        name: f"try_cast(`{name}` AS {data_type})"
        for name, data_type in column_types(schema).items()
    }
    cast_failed = " OR ".join(
        f"(`{name}` IS NOT NULL AND {cast} IS NULL)" for name, cast in casts.items()
    )
    typed_rows = rows.selectExpr(
        *(f"{cast} AS `{name}`" for name, cast in casts.items()),
        f"{cast_failed} AS _mistyped",
    )
    error = when(col("_mistyped"), "type").when(too_wide(widths), "width")
    return typed_rows.withColumn("error", error).drop("_mistyped")


def insert_by_name(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append ``source`` to ``target`` by column name, dropping extra columns and filling missing ones with null."""
    common_columns = [column for column in target.columns if column in source.columns]
    return target.unionByName(source.select(common_columns), allowMissingColumns=True)


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("error IS NULL").drop("error")


def rejected(rows: DataFrame) -> DataFrame:
    return rows.filter("error IS NOT NULL")


def nullify_on_error(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set the columns to null in rows with an error, so that partially parsed values are not used by mistake."""
    return rows.withColumns(
        {column: expr(f"if(error IS NULL, `{column}`, NULL)") for column in columns}
    )


def require_empty(rows: DataFrame, message: str) -> None:
    """Raise ``RejectedRowsError`` with an example row if ``rows`` is not empty."""
    example = rows.first()
    if example is not None:
        raise RejectedRowsError(f"{message}, for example {example.asDict()}")
