"""HTTP status checks applied to every fetched response."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def fetch_succeeded() -> Column:
    """Check for HTTP 200; 204, redirects and missing responses count as failures. Never returns null."""
    return col("status").eqNullSafe(200)


def fetch_throttled() -> Column:
    return col("status").eqNullSafe(429)
