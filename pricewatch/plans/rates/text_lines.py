"""Example of how an application can register a custom layout alongside the built-in ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split, transform

from pricewatch.functions.arrays import get_element
from pricewatch.functions.dates import parse_iso_date
from pricewatch.functions.numeric import parse_number
from pricewatch.functions.text import strip
from pricewatch.plans.rates.extraction import extract_rates
from pricewatch.plans.rates.layouts import BUILT_IN_LAYOUTS, Quote
from pricewatch.sources.tables import read_documents, read_table


def text_lines(body: Column) -> Quote:
    """Parse ``date`` and ``rate`` from ``key=value`` lines, using the last occurrence of each key."""
    lines = transform(split(body, "\n"), lambda line: split(line, "=", 2))

    def get_value(key: str) -> Column:
        matches = F.filter(
            lines, lambda parts: (size(parts) == 2) & (strip(parts[0]) == key)
        )
        return strip(get_element(matches, -1)[1])

    return Quote(parse_iso_date(get_value("date")), parse_number(get_value("rate")))


def fx_extract_added_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rates from all responses using the built-in layouts and the custom ``text_lines`` layout."""
    payloads = read_documents(spark, data_dir, "fx_payloads")
    layouts = {**BUILT_IN_LAYOUTS, "text_lines": text_lines}
    return extract_rates(
        payloads, read_table(spark, data_dir, "fx_feeds"), layouts
    ).drop("feed_id")
