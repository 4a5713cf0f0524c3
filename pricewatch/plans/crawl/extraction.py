"""Extract the content of every fetched page, including retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
)

from pricewatch.functions.arrays import drop_first, get_element
from pricewatch.functions.status import fetch_succeeded
from pricewatch.operators.markup import Select, select_html
from pricewatch.plans.crawl.pages import (
    FORM_FIELDS,
    deduplicate_fetches,
    parse_forms,
    parse_price_lists,
    parse_trees,
)
from pricewatch.sources.tables import read_documents

INSPECTION_SELECTORS = ("a", "option", "td.textos_nodos", "input#__VIEWSTATE")


def explode_entries(parsed: DataFrame, array_col: str) -> DataFrame:
    """Explode an array into one row per entry with its ``pos``. Failed pages keep one error row; empty pages are dropped."""
    exploded = parsed.select("*", posexplode_outer(array_col).alias("pos", "entry"))
    return (
        exploded.filter("pos IS NOT NULL OR error IS NOT NULL")
        .select("*", "entry.*")
        .drop(array_col, "entry")
    )


def extract_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hidden form state that the next request must send back, from home and city form pages."""
    forms = parse_forms(
        read_documents(spark, data_dir, "price_pages"), ["home", "city_form"]
    )
    return deduplicate_fetches(forms.select("payload_id", *FORM_FIELDS, "error"))


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category codes and labels of every fetched category tree."""
    trees = parse_trees(read_documents(spark, data_dir, "price_pages")).select(
        "payload_id", "categories", "error"
    )
    categories = explode_entries(deduplicate_fetches(trees), "categories")
    return categories.select("payload_id", "category_code", "category", "pos", "error")


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product names and prices of every fetched price list."""
    price_lists = parse_price_lists(
        read_documents(spark, data_dir, "price_pages")
    ).select("payload_id", "prices", "error")
    return explode_entries(deduplicate_fetches(price_lists), "prices").select(
        "payload_id", "name", "price", "pos", "error"
    )


def extract_matching_elements(
    pages: DataFrame, selectors: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per successfully fetched page, selector and matching element, numbered in document order."""
    selections = {
        f"matches_{index}": Select(selector, tuple(fields))
        for index, selector in enumerate(selectors)
    }
    successful_fetches = pages.filter(fetch_succeeded() & col("body").isNotNull())
    parsed = deduplicate_fetches(
        successful_fetches.select(
            "payload_id", select_html(col("body"), **selections).alias("found")
        )
    )
    match_structs = [
        struct(
            lit(selection.selector).alias("selector"),
            col("found")[name].alias("matches"),
        )
        for name, selection in selections.items()
    ]
    by_selector = parsed.select("payload_id", inline(array(match_structs)))
    elements = by_selector.select(
        "payload_id", "selector", posexplode("matches").alias("pos", "element")
    )
    return elements.select("payload_id", "selector", "pos", "element.*")


def html_select(
    spark: SparkSession,
    data_dir: str,
    selectors: Sequence[str] = INSPECTION_SELECTORS,
    fields: Sequence[str] = ("text", "href", "value"),
) -> DataFrame:
    """Apply tag, class and ID selectors to every fetched page, for example to test a selector fix."""
    return extract_matching_elements(
        read_documents(spark, data_dir, "price_pages"), selectors, fields
    )


def positional_link_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first, fifth and last two links from arbitrary web pages."""
    matches = select_html(col("html"), links=Select("a", ("href",)))
    pages = read_documents(spark, data_dir, "pages").select(
        "page_id", matches.alias("found")
    )
    hrefs = coalesce("found.links.href", array())
    return pages.select(
        "page_id",
        size(hrefs).alias("n_links"),
        size(drop_first(hrefs)).alias("n_after_first"),
        get_element(hrefs, 0).alias("first_href"),
        get_element(hrefs, 4).alias("fifth_href"),
        get_element(hrefs, -2).alias("second_last_href"),
        get_element(hrefs, -1).alias("last_href"),
    )
