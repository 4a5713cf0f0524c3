"""File system and materialization helpers for the cluster's shared storage.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
The temporary directories created here are the only ones the library ever deletes.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
# For plans that run only once: delete shuffle files on completion instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricewatch-"))
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs called without an output directory."""
    return f"{get_shared_folder(spark)}/pricewatch/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory that is deleted on exit, along with everything materialized inside the block."""
    temp_dir = generate_folder_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield temp_dir
    finally:
        _temporary_folder.reset(token)
        file_system, path = _resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a temporary table and read it back, using ``spark`` if given or else its own session.

    This truncates the lineage like a checkpoint, but also gives Spark accurate size statistics, so downstream
    joins broadcast the result only when it is small, and downstream scans can prune columns.
    Outside a ``temporary_folder`` block the table is kept until the application exits.
    """
    return _write_and_reload(df, spark or df.sparkSession, _temporary_folder.get())


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``df`` partitioned by ``partition_col``, so that filters on that column can prune partitions."""
    return _write_and_reload(
        df.hint("rebalance", partition_col),
        df.sparkSession,
        _temporary_folder.get(),
        partition_col,
    )


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        outer_temp_dir = _temporary_folder.get()
        with temporary_folder(spark):
            return _write_and_reload(
                operator(df, *args, **kwargs), spark, outer_temp_dir
            )

    return wrapper


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, with the scheme and authority that Spark resolves it to."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def _write_and_reload(
    df: DataFrame,
    spark: SparkSession,
    parent_dir: str | None,
    partition_col: str | None = None,
) -> DataFrame:
    table_dir = (
        f"{parent_dir}/{uuid4().hex}"
        if parent_dir
        else generate_folder_path(spark, "temporary")
    )
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(table_dir, partitionBy=partition_col)
    if parent_dir is None:
        file_system, path = _resolve_hadoop_path(spark, table_dir)
        file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(table_dir)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, to support any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
