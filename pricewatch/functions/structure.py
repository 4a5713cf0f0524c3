"""Fingerprint the structure of a response as a set of markers, ignoring text and numeric content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    concat,
    flatten,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    when,
)

from pricewatch.functions.arrays import evaluate_once

_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_TAG = r"<([A-Za-z][\w-]*+)"
_TAG_WITH_CLASS = rf"""(?i){_TAG}[^<>]*?\sclass\s*=\s*("[^"]*+|'[^']*+|[^\s>]++)"""
_TAG_WITH_ID = rf"""(?i){_TAG}[^<>]*?\sid\s*=\s*["']?([^\s"'>]++)"""
_ROW = r"(?i)<tr\b(?:[^<]++|<(?!/?(?:tr|table)\b))*+"
_CELL = r"(?i)<t[dh]\b"
_JSON_MEMBER = r'("[^"\\]*+")\s*+:'
_LINE_KEY = r"(?m)^[ \t]*+([\w.-]++)[ \t]*+="
ROW_WIDTH_PREFIX = "tr/"


def extract_structure_markers(body: Column) -> Column:
    """Return the sorted, distinct structure markers of a response body.

    Markup yields its tags, ``tag.class``, ``tag#id`` and row widths (``tr/3`` for three cells). JSON yields
    its field names and outer brackets. Plain text yields the keys of its ``key=value`` lines.
    """
    brackets = concat(
        _extract_distinct_matches(body, r"\A\s*+([\[{])", 1),
        _extract_distinct_matches(body, r"([\]}])\s*+\z", 1),
    )
    markers = (
        when(
            body.rlike(r"\A\s*+[\[{]"),
            concat(brackets, _extract_distinct_matches(body, _JSON_MEMBER, 1)),
        )
        .when(
            body.rlike(_TAG),
            evaluate_once(regexp_replace(body, _HIDDEN, ""), _extract_markup_markers),
        )
        .otherwise(
            transform(
                _extract_distinct_matches(body, _LINE_KEY, 1),
                lambda key: concat(key, lit("=")),
            )
        )
    )
    return sort_array(array_distinct(markers))


def _extract_markup_markers(markup: Column) -> Column:
    def extract_selectors(pattern: str, separator: str) -> Column:
        def build_tag_selectors(tag: Column) -> Column:
            name = lower(regexp_extract(tag, pattern, 1))
            values = _extract_distinct_matches(
                regexp_extract(tag, pattern, 2), r"""[^\s"']+""", 0
            )
            # Some selectors match the whole class attribute, so class order matters too.
            with_full_value = array_append(values, array_join(values, separator))
            return transform(
                with_full_value, lambda value: concat(name, lit(separator), value)
            )

        return flatten(
            transform(
                _extract_distinct_matches(markup, pattern, 0), build_tag_selectors
            )
        )

    # Include the final closing tag as a marker to detect truncated responses.
    tags = transform(
        concat(
            _extract_distinct_matches(markup, _TAG, 1),
            _extract_distinct_matches(markup, r"(</[A-Za-z]\w*+>)\s*+\z", 1),
        ),
        lower,
    )
    rows = regexp_extract_all(markup, lit(_ROW), 0)
    widths = transform(
        rows, lambda row: concat(lit(ROW_WIDTH_PREFIX), regexp_count(row, lit(_CELL)))
    )
    return concat(
        tags,
        extract_selectors(_TAG_WITH_CLASS, "."),
        extract_selectors(_TAG_WITH_ID, "#"),
        widths,
    )


def _extract_distinct_matches(text: Column, pattern: str, group: int) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), group))
