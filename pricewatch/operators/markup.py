"""Select elements from a column of HTML pages.

Spark's XML functions reject ordinary HTML, so finding elements is the only extraction step that runs in
Python. It returns arrays of plain structs; filtering, cleaning and casting them is left to Spark.
"""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from pricewatch.operators import markup_scan
from pricewatch.operators.markup_scan import Page

cloudpickle.register_pickle_by_value(markup_scan)

_SELECTOR = re.compile(r"""(\w+)(?:\.(\S+)|#(\S+)|\[([\w-]+)="(.*)"\])?""")


class Select(NamedTuple):
    """An element selector and the fields to extract from each match.

    ``selector`` is ``tag``, ``tag.class`` (one of the classes), ``tag#id`` or ``tag[name="exact value"]``.
    ``fields`` are ``text`` (all descendant text, decoded and untrimmed) and attribute names.
    With ``inner``, each match is replaced by the array of its descendants with that tag.
    """

    selector: str
    fields: tuple[str, ...] = ("text",)
    inner: str | None = None


def select_html(body: Column, **selections: Select) -> Column:
    """Parse each page once and return a struct with one array of matches per selection, in document order.

    The contents of comments, scripts and styles are ignored, and the end tags of ``td``, ``tr``,
    ``option``, ``li`` and ``p`` are optional. Returns null for a null body.
    """
    queries = [
        (*_parse_selector(spec.selector), spec.fields, spec.inner)
        for spec in selections.values()
    ]
    result_type = pa.struct(
        [(name, _result_type(spec)) for name, spec in selections.items()]
    )

    def extract_fields(page: Page, element: int, fields: tuple[str, ...]) -> tuple:
        if fields == ("text",):
            return (page.text(element),)
        attributes = page.attributes(element)
        return tuple(
            page.text(element) if field == "text" else attributes.get(field)
            for field in fields
        )

    def search(
        page: Page,
        tag: str,
        class_name: str,
        attribute: str,
        value: str,
        fields: tuple,
        inner: str,
    ) -> list:
        matches = page.elements(tag)
        if class_name:
            matches = [
                match
                for match in matches
                if class_name in page.attributes(match).get("class", "").split()
            ]
        if attribute:
            matches = [
                match
                for match in matches
                if page.attributes(match).get(attribute) == value
            ]
        if inner:
            return [
                [
                    extract_fields(page, child, fields)
                    for child in page.elements(inner, match)
                ]
                for match in matches
            ]
        return [extract_fields(page, match, fields) for match in matches]

    @arrow_udf(from_arrow_type(result_type))
    def find_elements(bodies: pa.Array) -> pa.Array:
        pages = (Page(text.as_py()) if text.is_valid else None for text in bodies)
        return pa.array(
            [
                page and tuple(search(page, *query) for query in queries)
                for page in pages
            ],
            result_type,
        )

    return find_elements(body)


def _parse_selector(selector: str) -> tuple[str, str | None, str | None, str | None]:
    """Parse a selector into its tag, class name, attribute name and attribute value."""
    match = _SELECTOR.fullmatch(selector)
    if match is None:
        raise ValueError(f"Unsupported selector: {selector!r}")
    tag, class_name, element_id, attribute, value = match.groups()
    if element_id:
        attribute, value = "id", element_id
    return tag.lower(), class_name, attribute and attribute.lower(), value


def _result_type(selection: Select) -> pa.DataType:
    list_type = pa.list_(
        pa.struct([(field, pa.string()) for field in selection.fields])
    )
    return pa.list_(list_type) if selection.inner else list_type
