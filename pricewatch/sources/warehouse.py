"""Bulk inserts into a SQL warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pricewatch.schemas import column_types


def insert_over_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    schema: str,
    varchar_lengths: Mapping[str, int],
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append conformed rows by column name, creating the table with the given VARCHAR lengths if it is missing.

    Up to ``connections`` tasks each insert in their own transaction, so a task retry may insert
    duplicates. Write to a staging table and then merge it in the warehouse.
    """
    columns = list(column_types(schema))
    column_ddl = ", ".join(
        f"`{name}` VARCHAR({varchar_lengths[name]})"
        for name in columns
        if name in varchar_lengths
    )
    options = {"numPartitions": str(connections), "batchsize": "10000"}
    if column_ddl:
        options["createTableColumnTypes"] = column_ddl
    df.select(columns).write.jdbc(
        url, table, mode="append", properties={**options, **(properties or {})}
    )
