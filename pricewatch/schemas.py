"""The data model: keys, declared table schemas and warehouse column widths."""

# A pair is one currency quoted against another in a country; a series is a pair from one publisher.
PAIR_KEY = ("country", "unit", "reference_currency")
SERIES_KEY = (*PAIR_KEY, "source")

# City codes are not unique across countries. An item is one product in one city.
CITY_KEY = ("country", "city_code")
CATEGORY_KEY = ("country", "category_code")
PRODUCT_KEY = ("category_code", "name")
COUNTRY_PRODUCT_KEY = ("country", *PRODUCT_KEY)
ITEM_KEY = (*CITY_KEY, *PRODUCT_KEY)

# Keys for a city, and for a category in that city, within a single portal crawl.
CITY_RUN_KEY = ("run_id", "city_code")
CATEGORY_RUN_KEY = (*CITY_RUN_KEY, "category_code")

# Sort keys that define a total order: responses by fetch time, observations by arrival time.
FETCH_ORDER = ("fetched_at", "payload_id")
ARRIVAL_ORDER = ("staged_at", "obs_id")

# Warehouse column widths in UTF-8 bytes.
RATE_WIDTHS = {"country": 5, "unit": 5, "reference_currency": 5}
PRICE_WIDTHS = {
    "country": 10,
    "city_code": 15,
    "city": 50,
    "category_code": 15,
    "category": 100,
    "name": 500,
}

RATE_ROW_SCHEMA = "source_date date, value double, unit string, reference_currency string, source string, country string"
RATE_VERSION_SCHEMA = (
    "value double, unit string, reference_currency string, country string, since date, until date, "
    "source string, updated_at timestamp_ntz, deleted_at timestamp_ntz"
)
PRICE_ROW_SCHEMA = (
    "country string, city_code string, city string, category_code string, category string, "
    "name string, price double"
)
TRANSFER_ROW_SCHEMA = (
    "no string, country string, transfer_from_code string, transfer_to_code string, receipt_date date, "
    "shipment_date date, completely_received boolean, shortcut_dimension string, status string, "
    "shipping_advice string"
)
AUDIT_COLUMNS_SCHEMA = (
    "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
)
STORED_PRICE_SCHEMA = f"{PRICE_ROW_SCHEMA}, {AUDIT_COLUMNS_SCHEMA}"
STORED_TRANSFER_SCHEMA = f"{TRANSFER_ROW_SCHEMA}, {AUDIT_COLUMNS_SCHEMA}"
PORTAL_PAGE_SCHEMA = (
    "payload_id bigint, run_id string, kind string, url string, status int, body string, "
    "fetched_at timestamp_ntz, city_code string, category_code string"
)

INPUT_TABLES = {
    "fx_feeds": (
        "feed_id bigint, layout string, country string, unit string, reference_currency string, "
        "source string, url string"
    ),
    "fx_payloads": (
        "payload_id bigint, run_date date, feed_id bigint, url string, status int, body string, "
        "fetched_at timestamp_ntz"
    ),
    "fx_observations": f"obs_id bigint, run_date date, staged_at timestamp_ntz, {RATE_ROW_SCHEMA}",
    "fx_history": f"version_id bigint, {RATE_VERSION_SCHEMA}",
    "price_pages": PORTAL_PAGE_SCHEMA,
    "probe_pages": PORTAL_PAGE_SCHEMA,
    "crawl_log": "run_id string, city_code string, state string, logged_at timestamp_ntz",
    "price_files": "path string, run_id string, written_at timestamp_ntz, content string",
    "price_staging": f"row_id bigint, run_date date, loaded_at timestamp_ntz, {PRICE_ROW_SCHEMA}",
    "price_table": f"price_id bigint, {STORED_PRICE_SCHEMA}",
    "transfer_staging": TRANSFER_ROW_SCHEMA,
    "transfer_table": f"transfer_id bigint, {STORED_TRANSFER_SCHEMA}",
    "shop_listings": (
        "listing_id bigint, country string, shop string, category_code string, name string, barcode string"
    ),
    "pages": "page_id bigint, url string, html string",
}


def column_types(schema: str) -> dict[str, str]:
    """Map the column names of a flat DDL schema to their types, in declaration order."""
    return dict(column.split() for column in schema.split(","))
