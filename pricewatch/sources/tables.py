"""Read input tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.schemas import INPUT_TABLES
from pricewatch.sources.workspace import is_file


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of response bodies or file contents, repartitioning if needed for parallel parsing."""
    return ensure_min_partitions(read_table(spark, data_dir, table_name))


def get_target_parallelism(df: DataFrame) -> int:
    """Return the target task count: one per input partition, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to use every core, skipping the shuffle if there are already enough partitions.

    Text compresses so well that a single small file can take minutes to process.
    """
    n_partitions = get_target_parallelism(df)
    return (
        df.repartition(n_partitions) if df.rdd.getNumPartitions() < n_partitions else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{table_name}.parquet"
    # The streaming file source rejects a single file path, but accepts a glob that matches it.
    return reader.parquet(
        f"{data_dir}/{{{table_name}.parquet}}" if is_file(spark, path) else path
    )


def read_whole_files(
    spark: SparkSession, folders: str | list[str], glob_pattern: str
) -> DataFrame:
    """Recursively read a job's UTF-8 output files as ``(path, content)`` rows, preserving line endings.

    Spark skips zero-byte files; use ``loose_files`` for folders that may contain them.
    """
    files = spark.read.format("binaryFile").load(
        folders, recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return files.selectExpr(
        "url_decode(replace(input_file_name(), '+', '%2B')) AS path",
        "string(content) AS content",
    )
