"""Parsers for each rate response layout.

A layout is a function from the body column to a ``Quote`` of two columns, either of which is null if it
cannot be parsed. To support a new publisher, write such a function and pass it to ``extract_rates``
along with ``BUILT_IN_LAYOUTS``; see ``text_lines.py`` for an example.
"""

from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace

from pricewatch.functions.arrays import get_element
from pricewatch.functions.dates import (
    date_of_iso_timestamp,
    find_spelled_date,
    parse_dmy_date,
)
from pricewatch.functions.json_fields import first_record
from pricewatch.functions.numeric import parse_localized_number, parse_number
from pricewatch.functions.text import token_after, unwrap
from pricewatch.operators.markup import Select, select_html

# CSS selectors for the rate and its date on the publishers' pages.
CONVERTER_RATE = Select('div[class="sc-ac62c6d1-0 GwlFu"]')
CONVERTER_DATE = Select('div[class="sc-1c293993-2 cYzQtJ"]')
TABLE_DATE = Select("div.renglonPar")
TABLE_CELLS = Select("td.renglonPar", inner="div")
TABLE_RATE_CELL_INDEX = 4


class Quote(NamedTuple):
    source_date: Column
    value: Column


Layout = Callable[[Column], Quote]


def json_array(body: Column) -> Quote:
    """Parse the first quote in a JSON array, even if another is more recent."""
    quote = first_record(body, ["valor", "vigenciadesde"])
    return Quote(
        date_of_iso_timestamp(quote["vigenciadesde"]), parse_number(quote["valor"])
    )


def json_envelope(body: Column) -> Quote:
    """Parse the date and buying rate of the first quote in a JSON envelope."""
    quote = first_record(body, ["valorCompra", "dataIndicador"], envelope="conteudo")
    return Quote(
        date_of_iso_timestamp(quote["dataIndicador"]),
        parse_number(quote["valorCompra"]),
    )


def html_quote(body: Column) -> Quote:
    """Parse converter page text such as ``1,00 USD = 3,6120 PEN`` and ``1 abr 2024``; the rate is never inverted."""
    page = select_html(body, rate=CONVERTER_RATE, date=CONVERTER_DATE)
    rate_text = token_after(get_element(page["rate"], 0)["text"], "=")
    return Quote(
        find_spelled_date(get_element(page["date"], 0)["text"]),
        parse_localized_number(rate_text),
    )


def html_table(body: Column) -> Quote:
    """Parse a page with a ``day/month/year`` date and a row of rate cells, ignoring spaces between rate digits."""
    page = select_html(body, date=TABLE_DATE, cells=TABLE_CELLS)
    rate_text = unwrap(
        get_element(get_element(page["cells"], TABLE_RATE_CELL_INDEX), 0)["text"]
    )
    date_text = unwrap(get_element(page["date"], 0)["text"])
    return Quote(parse_dmy_date(date_text), parse_number(replace(rate_text, lit(" "))))


BUILT_IN_LAYOUTS: Mapping[str, Layout] = MappingProxyType(
    {
        "json_array": json_array,
        "json_envelope": json_envelope,
        "html_quote": html_quote,
        "html_table": html_table,
    }
)
