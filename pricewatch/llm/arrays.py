"""NumPy helpers for serializing arrays into compressed payloads and summing them across Spark tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pricewatch.llm.corpus import Batches, map_text_batches

_NUM_SLICES = 64


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its component. Edges connect ``edges[0]`` to ``edges[1]``."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def group_indices_by_destination(
    destinations: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct destination with the indices at which it occurs."""
    order = np.argsort(destinations, kind="stable")
    starts = find_run_starts(destinations[order])
    return zip(destinations[order[starts]].tolist(), np.split(order, starts[1:]))


def compress_records(records: np.ndarray) -> bytes:
    """Compress records after transposing them into byte planes, so that unused high bytes compress away."""
    return zstandard.compress(
        records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1
    )


def decompress_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.frombuffer(planes.T.tobytes(), dtype)


def sum_text_batch_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum the arrays that ``aggregate_partition`` computes from each partition's text batches.

    Executors reduce them incrementally by slice, so the driver collects only one array regardless of the task count.
    """
    schema = "slice bigint, part binary"

    def to_batch(slice_id: int, part: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"slice": [slice_id], "part": [part.tobytes()]})

    def emit_slices(batches: Batches) -> Batches:
        parts = np.array_split(aggregate_partition(batches).ravel(), _NUM_SLICES)
        return (
            to_batch(slice_id, part)
            for slice_id, part in enumerate(parts)
            if part.any()
        )

    def sum_slices(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["slice"]] += np.frombuffer(row["part"], dtype)
        return (to_batch(slice_id, part) for slice_id, part in sums.items())

    total = np.zeros(shape, dtype)
    slices = np.array_split(total.ravel(), _NUM_SLICES)
    for slice_id, part in (
        map_text_batches(df, emit_slices, schema)
        .repartition("slice")
        .mapInArrow(sum_slices, schema)
        .collect()
    ):
        slices[slice_id] += np.frombuffer(part, dtype)
    return total
