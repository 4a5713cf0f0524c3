"""Strict parsing of JSON responses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, get_json_object, lit, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def first_record(
    body: Column, fields: Sequence[str], envelope: str | None = None
) -> Column:
    """Return ``fields`` of the first object in a JSON array as a struct of strings, or null if the body is invalid.

    The array is either the whole body or the top-level field named by ``envelope``.

    Spark's JSON parsers stop after the first value and ignore trailing content. The body is
    therefore embedded in a larger document, once as an object field and once as an array element: only a
    single complete value is valid in both positions.
    """
    body_schema = (
        "array<string>" if envelope is None else f"struct<`{envelope}`: array<string>>"
    )
    wrapped_in_object = concat(lit('{"body":'), body, lit("}"))
    records = from_json(wrapped_in_object, f"body {body_schema}", _STRICT_JSON_OPTIONS)[
        "body"
    ]
    path = "$[0]"
    if envelope is not None:
        records = records[envelope]
        path = f"{path}['{envelope}']"

    wrapped_in_array = concat(lit("["), body, lit("]"))
    starts_with_record = get_json_object(
        wrapped_in_array, f"{path}[0]['{fields[0]}']"
    ).isNotNull()
    record_schema = ", ".join(f"`{field}` string" for field in fields)
    return when(
        starts_with_record,
        from_json(get(records, 0), record_schema, _STRICT_JSON_OPTIONS),
    )
