"""List, read and write directory trees of small files on the executors.

Spark's built-in readers hold the full file listing in one process and skip zero-byte files. Here the listing is a
DataFrame, built breadth-first, so a job can join it with already loaded files and read only the new ones. Spark's
built-in writer commits output files from a single process; here each task commits its own.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from pricewatch.sources.workspace import materialize, qualify_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 16 << 20


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_arrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can access the folder's filesystem, which ``FileTree`` requires."""
    try:
        filesystem, path = resolve_arrow_filesystem(qualify_path(spark, folder))
        filesystem.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


class FileTree:
    """Distributed file access under a root folder. As in Spark, names starting with ``_`` or ``.`` are hidden."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._uri = qualify_path(spark, folder)
        self._tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def files(self, suffix: str, subfolders: DataFrame | None = None) -> DataFrame:
        """Recursively list files ending in ``suffix`` as ``(path, n_bytes)`` rows.

        To restrict the listing, pass ``subfolders`` as a single column of distinct paths relative to the root.
        """
        uri = self._uri

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_filesystem(uri)
            for folder in (
                folder for batch in batches for folder in batch["path"].to_pylist()
            ):
                entries = filesystem.get_file_info(fs.FileSelector(folder or root))
                visible_entries = [
                    entry
                    for entry in entries
                    if not entry.base_name.startswith(("_", "."))
                ]
                paths = [entry.path for entry in visible_entries]
                sizes = [entry.size for entry in visible_entries]
                yield pa.record_batch(
                    {
                        "path": pa.array(paths, pa.string()),
                        "n_bytes": pa.array(sizes, pa.int64()),
                    }
                )

        levels = []
        folders = self._spark.sql("SELECT string(NULL) AS path")
        if subfolders is not None:
            path = concat(lit(f"{resolve_arrow_filesystem(uri)[1]}/"), subfolders[0])
            folders = subfolders.select(path.alias("path")).repartition(self._tasks)
        while not (levels and folders.isEmpty()):
            levels.append(
                materialize(
                    folders.mapInArrow(list_folders, "path string, n_bytes bigint")
                )
            )
            folders = levels[-1].filter("n_bytes IS NULL").repartition(self._tasks)
        return reduce(DataFrame.union, levels).filter(
            col("n_bytes").isNotNull() & col("path").endswith(suffix)
        )

    def with_content(self, files: DataFrame) -> DataFrame:
        """Add a ``content`` column with the full UTF-8 text of each ``path``, preserving line endings."""
        uri = self._uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, _ = resolve_arrow_filesystem(uri)
            for batch in batches:
                contents, n_bytes = [], 0
                for end, path in enumerate(batch["path"].to_pylist(), 1):
                    with filesystem.open_input_stream(path, compression=None) as file:
                        contents.append(file.read())
                    n_bytes += len(contents[-1])
                    if n_bytes >= _BATCH_BYTES or end == len(batch):
                        yield batch[end - len(contents) : end].append_column(
                            "content", pa.array(contents)
                        )
                        contents, n_bytes = [], 0

        schema = files.withColumn("content", lit(None).cast("binary")).schema
        return (
            files.repartition(self._tasks)
            .mapInArrow(read_files, schema)
            .withColumn("content", expr("string(content)"))
        )

    def write(self, lines: DataFrame, filename: str) -> None:
        """Write ``(folder, text)`` rows to ``filename`` in each folder, then add a ``_SUCCESS`` marker at the root.

        Rows for a folder must be contiguous within a single partition. Each file is written under a temporary name
        and renamed once complete, so task retries are idempotent.
        """
        uri = self._uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_filesystem(uri)
            temp_filename = f".{uuid4().hex}"
            chunks = (
                chunk for batch in batches for chunk in _concat_text_by_folder(batch)
            )
            for folder, group in groupby(chunks, itemgetter(0)):
                filesystem.create_dir(f"{root}/{folder}")
                with filesystem.open_output_stream(
                    f"{root}/{folder}/{temp_filename}", compression=None
                ) as file:
                    file.writelines(map(itemgetter(1), group))
                filesystem.move(
                    f"{root}/{folder}/{temp_filename}", f"{root}/{folder}/{filename}"
                )
            yield from ()

        filesystem, root = resolve_arrow_filesystem(uri)
        filesystem.create_dir(root)
        lines.selectExpr("folder", "binary(text) AS text").mapInArrow(
            write_files, "folder string"
        ).collect()
        filesystem.open_output_stream(f"{root}/_SUCCESS").close()


def _concat_text_by_folder(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate the text of consecutive rows with the same folder, returning ``(folder, text)`` pairs."""
    runs = pc.run_end_encode(batch["folder"])
    texts = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
    return zip(
        runs.values.to_pylist(),
        pc.binary_join(texts, pa.scalar(b"", batch["text"].type)).to_pylist(),
    )
