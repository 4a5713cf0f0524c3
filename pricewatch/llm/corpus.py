"""Document semantics shared by all operators, and helpers for processing text in size-bounded batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, shiftrightunsigned, xxhash64

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table with all its columns, so that filters can pass them through."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per document.

    Null texts become empty strings and rows with a null id are dropped. Rows that share an id are deduplicated
    to the maximum text. Ids are checked first, so texts are only shuffled if duplicates exist.
    """
    df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).filter("doc_id IS NOT NULL")
    if df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return df
    return df.groupBy("doc_id").agg(F.max("text").alias("text"))


def only(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows whose ``doc_id`` is in ``selected_df``, preserving all columns."""
    ids_df = selected_df.selectExpr("doc_id AS chosen_id")
    return docs.join(ids_df, docs["doc_id"] == ids_df["chosen_id"], "left_semi")


def uniform_by_id(salt: str) -> Column:
    """Hash ``doc_id`` and ``salt`` to a uniform value strictly between 0 and 1, deterministic across task retries."""
    return (shiftrightunsigned(xxhash64("doc_id", lit(salt)), 12) + 0.5) / 2.0**52


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_text_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    portion_bytes: int = 1 << 19,
) -> DataFrame:
    """Run ``mapInArrow`` over batches of about ``portion_bytes`` of ``text``. Longer texts are never split.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless already configured, because Spark buffers
    each batch several times off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in split_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), portion_bytes
            ):
                yield batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        yield from func(split_batches(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across operators and would otherwise retain peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. A group is held in memory, so the caller must bound its size."""
    return repartition_and_group(df, *keys).applyInArrow(
        lambda group: func(group), schema
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into contiguous ``(start, end)`` ranges, each weighing under ``limit`` excluding its last item."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    return pairwise(
        [
            *np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist(),
            len(weights),
        ]
    )


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()
