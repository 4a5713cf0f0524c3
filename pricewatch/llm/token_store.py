"""ORC storage for token ids, sorted by document id.

ORC stores the token ids, list lengths and document ids as run-length encoded integer streams. Each stripe can be
read by a separate task. Because documents are sorted, min/max statistics prune nearly all files, stripes and row
groups during a lookup, and a Bloom filter on ``doc_id`` rules out ids that are in range but absent.
"""

from collections.abc import Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import orc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewatch.llm.corpus import Batches, get_shuffle_partitions, texts
from pricewatch.llm.ordering import with_exclusive_prefix_sum
from pricewatch.llm.tokens import END_ID, map_encoded, with_id_bytes
from pricewatch.sources.loose_files import FileTree, resolve_arrow_filesystem
from pricewatch.sources.workspace import exists, qualify_path

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    stripe_bytes: int = 16 << 20,
    index_rows: int = 1000,
) -> None:
    """Tokenize all documents and write them to a new directory, sorted by ``doc_id`` within and across files.

    Each text produces one row regardless of length; an empty text encodes to just ``end_id``. See ``corpus.texts``
    for null and duplicate handling. Texts are sorted before encoding because they are smaller than their token ids.
    """
    if exists(docs.sparkSession, store_dir):
        raise FileExistsError(store_dir)
    uri = qualify_path(docs.sparkSession, store_dir)
    options = {
        # This version uses RLE v1. Token ids rarely form the patterns that RLE v2 targets, so v1 writes them
        # twice as fast, and its byte-aligned output compresses better.
        "file_version": "0.11",
        "compression": "zstd",
        "stripe_size": stripe_bytes,
        # Arrow's conversion time for a batch of lists is quadratic in the row count.
        "batch_size": 25,
        "row_index_stride": index_rows,
        # ORC column 0 is the root struct, so the first data column is 1.
        "bloom_filter_columns": [1],
        "bloom_filter_fpp": 0.01,
    }

    def write_partition(batches: Batches) -> Batches:
        """Write to a hidden temporary file and then rename it, so that task retries are idempotent."""
        if (first_batch := next(batches, None)) is None:
            return
        (fs, root), task = resolve_arrow_filesystem(uri), TaskContext.get()
        temp_path = f"{root}/.attempt-{task.taskAttemptId()}"
        path = f"{root}/part-{task.partitionId():08d}.orc"
        with fs.open_output_stream(temp_path) as file, orc.ORCWriter(
            file, **options
        ) as writer:
            for batch in chain([first_batch], batches):
                token_counts = pc.list_value_length(batch["ids"]).cast(pa.int64())
                writer.write(
                    pa.Table.from_batches(
                        [batch.add_column(1, "n_tokens", token_counts)]
                    )
                )
        fs.move(temp_path, path)
        yield pa.record_batch({"path": [path]})

    fs, root = resolve_arrow_filesystem(uri)
    fs.create_dir(root)
    sorted_docs = (
        texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    map_encoded(
        sorted_docs, write_partition, "path string", tokenizer_file, end_id
    ).count()
    fs.open_output_stream(f"{root}/_SUCCESS").close()


def read_tokens(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``(doc_id, n_tokens, ids)`` rows. The optional ``doc_ids`` filter is pushed down to the ORC reader."""
    _require_complete(spark, store_dir)
    tokens = spark.read.schema(SCHEMA).orc(store_dir)
    return (
        tokens if doc_ids is None else tokens.filter(col("doc_id").isin(list(doc_ids)))
    )


def scan_stripes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all documents with ``ids`` packed as little-endian int32, distributing stripes across all tasks."""
    _require_complete(spark, store_dir)
    uri = qualify_path(spark, store_dir)

    def list_stripes(batches: Batches) -> Batches:
        fs, _ = resolve_arrow_filesystem(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open_input_file(path) as file:
                n_stripes = orc.ORCFile(file).nstripes
            yield pa.record_batch(
                {"path": [path] * n_stripes, "stripe": range(n_stripes)}
            )

    def read_stripes(batches: Batches) -> Batches:
        fs, _ = resolve_arrow_filesystem(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(row["path"]) as file:
                yield orc.ORCFile(file).read_stripe(row["stripe"])

    n_partitions = get_shuffle_partitions(
        files := FileTree(spark, store_dir).files(".orc")
    )
    stripes = (
        files.repartition(n_partitions)
        .mapInArrow(list_stripes, "path string, stripe bigint")
        .repartition(n_partitions)
    )
    schema = "doc_id bigint, n_tokens bigint, ids binary"
    return stripes.mapInArrow(
        lambda batches: with_id_bytes(read_stripes(batches)), schema
    )


def with_start_offsets(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens before each document. This triggers a shuffle, so drop ``ids`` first."""
    return with_exclusive_prefix_sum(tokens, "start", col("n_tokens"), ["doc_id"])


def _require_complete(spark: SparkSession, store_dir: str) -> None:
    if not exists(spark, f"{store_dir}/_SUCCESS"):
        raise FileNotFoundError(f"No finished token files in {store_dir}")
