"""Load rate observations into per-country staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators.conform import filter_valid_rows, rejected
from pricewatch.operators.joins import lookup
from pricewatch.sources.staging import CountryStaging, check_for_staging
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path


def fx_stage_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the latest run of observations for each country and quarantine invalid rows.

    Each run overwrites a country's staged data, so earlier runs do not need to be written.
    """
    output_dir = output_dir or generate_folder_path(spark, "rate-staging")
    validated = check_for_staging(read_table(spark, data_dir, "fx_observations"))
    publish_snapshot(
        rejected(validated).dropDuplicates(["obs_id"]), f"{output_dir}/quarantine"
    )

    valid_rows = filter_valid_rows(validated)
    latest_runs = materialize(
        valid_rows.groupBy("country").agg(F.max("run_date").alias("run_date"))
    )
    staging = CountryStaging(spark, f"{output_dir}/staging")
    staging.load(
        lookup(
            valid_rows, latest_runs, ["country", "run_date"], "left_semi"
        ).dropDuplicates(["obs_id"])
    )
    return staging.read()
