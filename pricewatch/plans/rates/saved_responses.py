"""Ingest responses that a fetcher saved as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, regexp_extract

from pricewatch.operators.joins import lacking_key
from pricewatch.sources.loose_files import FileTree
from pricewatch.sources.versioned import KeyedTable
from pricewatch.sources.workspace import (
    materialize,
    generate_folder_path,
    temporary_folder,
)

SAVED_PAYLOAD_SCHEMA = (
    "payload_id bigint, run_date date, feed_id bigint, body string, n_bytes bigint"
)

_FILE_NAME_PATTERN = r"/([^/]+)/(-?[0-9]+)_(-?[0-9]+)\.txt\z"


def list_saved_responses(tree: FileTree) -> DataFrame:
    """Return one row per ``<run_date>/<feed_id>_<payload_id>.txt`` file; any other ``.txt`` name fails the job."""
    invalid_name_error = raise_error(
        concat(lit("Not the name of a saved response: "), "path")
    )
    path_fields = [
        coalesce(
            regexp_extract("path", _FILE_NAME_PATTERN, group).try_cast(data_type),
            invalid_name_error,
        ).alias(name)
        for name, data_type, group in [
            ("payload_id", "bigint", 3),
            ("run_date", "date", 1),
            ("feed_id", "bigint", 2),
        ]
    ]
    return tree.files(".txt").select(*path_fields, "path", "n_bytes")


def ingest_saved_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the responses saved under ``data_dir`` into the payload table; an empty file yields an empty body.

    Only files that are new, or whose size has changed, are read.
    """
    output_dir = output_dir or generate_folder_path(spark, "saved-responses")
    table = KeyedTable(
        spark,
        f"{output_dir}/payloads",
        ["payload_id"],
        SAVED_PAYLOAD_SCHEMA,
        full_every=1024,
    )
    tree = FileTree(spark, data_dir)
    with temporary_folder(spark):
        pending_files = materialize(
            lacking_key(
                list_saved_responses(tree), table.read(), ["payload_id", "n_bytes"]
            )
        )
        if not pending_files.isEmpty():
            table.upsert(
                tree.with_content(pending_files).withColumnRenamed("content", "body")
            )
    return table.read()
