"""Discover the cities a crawl covers and build the requests to fetch their pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, lit, map_from_arrays

from pricewatch.operators.conform import filter_valid_rows
from pricewatch.plans.crawl.extraction import explode_entries
from pricewatch.plans.crawl.pages import (
    CATEGORY_PARAMETER,
    FORM_FIELDS,
    get_latest_fetches,
    parse_forms,
    parse_home_pages,
    parse_trees,
)
from pricewatch.schemas import CITY_RUN_KEY
from pricewatch.sources.tables import read_documents
from pricewatch.sources.versioned import KeyedTable, publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path

PORTAL_URL = "https://precios.example/"

# Portal form fields: the city and municipality selectors, and the fixed values that simulate clicking the
# confirmation button.
CITY_FIELD = "cmbCiudad"
MUNICIPALITY_FIELD = "listaMunicipios"
CONFIRMATION_FIELDS = {
    "ImageButton1.x": "37",
    "ImageButton1.y": "14",
    "__EVENTTARGET": "",
    "__EVENTARGUMENT": "",
    "__LASTFOCUS": "",
}


def extract_cities(pages: DataFrame) -> DataFrame:
    """Extract the cities and form fields from each run's latest home page. A failed page yields one error row."""
    home_pages = get_latest_fetches(
        parse_home_pages(pages), ["run_id"], "cities", *FORM_FIELDS
    )
    return explode_entries(home_pages, "cities").select(
        *CITY_RUN_KEY, "city", "pos", *FORM_FIELDS, "error"
    )


def get_listed_cities(cities: DataFrame) -> DataFrame:
    """Return the valid ``(run_id, city_code, city)`` rows from fresh or stored results of ``extract_cities``."""
    return filter_valid_rows(cities).select(*CITY_RUN_KEY, "city")


def open_city_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of ``extract_cities`` results, in which each run replaces only its own rows."""
    return KeyedTable(spark, f"{output_dir}/cities", ["run_id"])


def city_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each crawl's home page and upsert its cities with the form fields needed to select them."""
    pages = read_documents(spark, data_dir, "price_pages")
    city_table = open_city_table(
        spark, output_dir or generate_folder_path(spark, "city-discovery")
    )
    city_table.upsert(extract_cities(pages), delete=pages.filter("kind = 'home'"))
    return city_table.read()


def plan_requests(pages: DataFrame, portal_url: str) -> DataFrame:
    """Build each city's requests from the pages fetched so far, with one row per form field or GET request.

    The portal stores the city in the session, so a fetcher must send each city's steps in order on one session:
    select the city, confirm it with the form state from that response, fetch the tree, then fetch each category.
    """
    cities = materialize(filter_valid_rows(extract_cities(pages)))
    forms = filter_valid_rows(
        get_latest_fetches(
            parse_forms(pages, ["city_form"]), CITY_RUN_KEY, *FORM_FIELDS
        )
    )
    city_forms = materialize(forms.join(cities, list(CITY_RUN_KEY), "left_semi"))
    trees = get_latest_fetches(parse_trees(pages), CITY_RUN_KEY, "categories").join(
        city_forms, list(CITY_RUN_KEY), "left_semi"
    )

    selection_form = {
        CITY_FIELD: col("city_code"),
        **{field: col(name) for name, field in FORM_FIELDS.items()},
    }
    confirmation_form = {
        **selection_form,
        MUNICIPALITY_FIELD: concat("city_code", lit("0")),
        **{field: lit(value) for field, value in CONFIRMATION_FIELDS.items()},
    }
    category_url = concat(
        lit(f"{portal_url}list?{CATEGORY_PARAMETER}"), "category_code"
    )
    categories = trees.withColumn("category_code", explode("categories.category_code"))
    steps = [
        _build_request_rows(
            cities,
            1,
            "POST",
            lit(f"{portal_url}home"),
            _explode_form_fields(selection_form),
        ),
        _build_request_rows(
            city_forms,
            2,
            "POST",
            lit(f"{portal_url}home"),
            _explode_form_fields(confirmation_form),
        ),
        _build_request_rows(city_forms, 3, "GET", lit(f"{portal_url}tree")),
        _build_request_rows(categories, 4, "GET", category_url, col("category_code")),
    ]
    requests = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), steps
    )
    return requests.select(
        *CITY_RUN_KEY, "step", "category_code", "method", "url", "field", "field_value"
    )


def _build_request_rows(
    df: DataFrame, step: int, method: str, url: Column, *extra_cols: Column
) -> DataFrame:
    return df.select(
        *CITY_RUN_KEY,
        lit(step).alias("step"),
        lit(method).alias("method"),
        url.alias("url"),
        *extra_cols,
    )


def _explode_form_fields(form: dict[str, Column]) -> Column:
    return explode(map_from_arrays(lit(list(form)), array(*form.values()))).alias(
        "field", "field_value"
    )


def build_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portal_url: str = PORTAL_URL,
) -> DataFrame:
    """Write the crawl requests to a table for an external fetcher. This job does not send any requests."""
    output_dir = output_dir or generate_folder_path(spark, "crawl-requests")
    requests = plan_requests(read_documents(spark, data_dir, "price_pages"), portal_url)
    return publish_snapshot(requests, f"{output_dir}/requests")
