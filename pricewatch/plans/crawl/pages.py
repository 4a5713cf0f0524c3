"""Parsers for the four kinds of portal page.

Each ``parse_*`` function converts pages of its kind into compact rows: the page identifiers, an array of
entries, and ``error`` (``'status'``, ``'content'`` or null). A failed page has no entries. Parsing runs in
the scan stage, so bodies are never shuffled; duplicates and retries are resolved afterwards.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size, struct, transform, trim, when

from pricewatch.functions.arrays import drop_first, deduplicate_keep_last, get_element
from pricewatch.functions.numeric import parse_money
from pricewatch.functions.status import fetch_succeeded
from pricewatch.functions.text import digits_after, strip
from pricewatch.operators.conform import all_not_null, nullify_on_error
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.markup import Select, select_html
from pricewatch.schemas import FETCH_ORDER

# Portal page layout: the IDs of the hidden inputs that each POST must send back, the selectors
# for cities, categories and prices, and the prefix of the category code in a category link.
FORM_FIELDS = {
    "viewstate": "__VIEWSTATE",
    "viewstate_generator": "__VIEWSTATEGENERATOR",
    "event_validation": "__EVENTVALIDATION",
}
CITY_OPTIONS = Select("option", ("value", "text"))
CATEGORY_LINKS = Select("td.textos_nodos", ("href", "text"), inner="a")
PRICE_CELLS = Select("tr.textos_tablas", inner="td")
CATEGORY_PARAMETER = "codigo="

_FORM_INPUTS = {
    name: Select(f"input#{input_id}", ("value",))
    for name, input_id in FORM_FIELDS.items()
}


def parse_forms(pages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse the hidden form fields from pages of the given kinds, using the first input with each ID."""
    forms = _select_html_elements(pages, kinds, **_FORM_INPUTS).withColumns(
        _extract_form_values()
    )
    return _with_error(forms, list(FORM_FIELDS), all_not_null(FORM_FIELDS))


def parse_home_pages(pages: DataFrame) -> DataFrame:
    """Parse the form fields and ``cities`` from home pages, skipping the first option, which is a placeholder."""
    cities = transform(
        drop_first(col("found.options")),
        lambda option: struct(
            option["value"].alias("city_code"), option["text"].alias("city")
        ),
    )
    home_pages = _select_html_elements(
        pages, ["home"], options=CITY_OPTIONS, **_FORM_INPUTS
    )
    home_pages = home_pages.withColumns({**_extract_form_values(), "cities": cities})
    validated = _with_error(
        home_pages,
        [*FORM_FIELDS, "cities"],
        all_not_null(FORM_FIELDS) & _all_have_field("cities", "city_code"),
    )
    return validated.withColumn(
        "cities", deduplicate_keep_last(col("cities"), "city_code")
    )


def parse_trees(pages: DataFrame) -> DataFrame:
    """Parse ``categories`` from tree pages using each node's first link. Nodes without a link are headings and are skipped."""
    categories = transform(
        F.filter("found.nodes", lambda links: size(links) > 0),
        lambda links: struct(
            digits_after(links[0]["href"], CATEGORY_PARAMETER).alias("category_code"),
            trim(links[0]["text"]).alias("category"),
        ),
    )
    trees = _select_html_elements(pages, ["tree"], nodes=CATEGORY_LINKS).withColumn(
        "categories", categories
    )
    validated = _with_error(
        trees, ["categories"], _all_have_field("categories", "category_code")
    )
    return validated.withColumn(
        "categories", deduplicate_keep_last(col("categories"), "category_code")
    )


def parse_price_lists(pages: DataFrame) -> DataFrame:
    """Parse ``prices`` from price lists, reading the name and price from each row's last two cells."""
    prices = transform(
        "found.rows",
        lambda cells: struct(
            strip(get_element(cells, -2)["text"]).alias("name"),
            parse_money(get_element(cells, -1)["text"]).alias("price"),
        ),
    )
    price_lists = _select_html_elements(pages, ["prices"], rows=PRICE_CELLS).withColumn(
        "prices", prices
    )
    validated = _with_error(
        price_lists,
        ["prices"],
        _all_have_field("prices", "name") & _all_have_field("prices", "price"),
    )
    return validated.withColumn("prices", deduplicate_keep_last(col("prices"), "name"))


def get_page_errors(pages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key columns and ``error`` for pages of all four kinds."""
    parsed_dfs = [
        parse_home_pages(pages),
        parse_forms(pages, ["city_form"]),
        parse_trees(pages),
        parse_price_lists(pages),
    ]
    return reduce(DataFrame.union, (df.select(*key_cols, "error") for df in parsed_dfs))


def deduplicate_fetches(parsed: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same ``payload_id``."""
    return parsed.dropDuplicates(["payload_id"])


def get_latest_fetches(
    parsed: DataFrame, key_cols: Sequence[str], *content_cols: str
) -> DataFrame:
    """Return the content and ``error`` of each page's latest attempt, even if it failed and an earlier one succeeded."""
    return get_latest_by_key(
        parsed.select(*key_cols, *FETCH_ORDER, *content_cols, "error"),
        key_cols,
        FETCH_ORDER,
    ).drop(*FETCH_ORDER)


def _select_html_elements(
    pages: DataFrame, kinds: Sequence[str], **selections: Select
) -> DataFrame:
    matches = select_html(when(fetch_succeeded(), col("body")), **selections)
    return (
        pages.filter(col("kind").isin(*kinds)).withColumn("found", matches).drop("body")
    )


def _extract_form_values() -> dict[str, Column]:
    return {name: get_element(col("found")[name], 0)["value"] for name in FORM_FIELDS}


def _all_have_field(array_col: str, field: str) -> Column:
    return forall(array_col, lambda entry: entry[field].isNotNull())


def _with_error(
    parsed: DataFrame, content_cols: Sequence[str], is_valid: Column
) -> DataFrame:
    error = when(~fetch_succeeded(), "status").when(
        ~is_valid.eqNullSafe(True), "content"
    )
    return nullify_on_error(parsed.withColumn("error", error), content_cols).drop(
        "found"
    )
