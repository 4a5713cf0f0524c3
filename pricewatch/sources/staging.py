"""Staging table for rate observations, keyed by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pricewatch.operators.conform import conform_to_schema
from pricewatch.schemas import RATE_ROW_SCHEMA, RATE_WIDTHS
from pricewatch.sources.versioned import KeyedTable

STAGED_RATE_SCHEMA = f"obs_id bigint, {RATE_ROW_SCHEMA}"


def check_for_staging(observations: DataFrame) -> DataFrame:
    """Conform observations to the staging schema by column name, recording validation failures in ``error``."""
    conformed = conform_to_schema(
        observations, f"run_date date, {STAGED_RATE_SCHEMA}", RATE_WIDTHS
    )
    return conformed.withColumn("error", expr("if(country IS NULL, 'country', error)"))


class CountryStaging:
    """Staging table holding each country's latest load, which can be overwritten or deleted independently.

    Countries are keys in a single table rather than separate folders. This avoids small files and keeps codes
    that differ only in case or padding distinct on every filesystem.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, ["country"], STAGED_RATE_SCHEMA)

    def load(self, observations: DataFrame) -> None:
        """Atomically overwrite the staged rows of every country present in ``observations``."""
        self._table.upsert(observations)

    def drop(self, country: str) -> None:
        """Delete a country's staged rows, if any."""
        self._table.delete(self._spark.range(1).select(lit(country).alias("country")))

    def read(self, country: str | None = None) -> DataFrame:
        staged = self._table.read()
        return staged if country is None else staged.filter(col("country") == country)
