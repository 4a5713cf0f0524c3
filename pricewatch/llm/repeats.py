"""Exact substring deduplication across documents, using distributed suffix arrays.

Texts are shuffled once, into blocks. Suffixes are sharded by anchor, so those starting with the same substring land
on the same shard, and each shard builds its suffix array blockwise. Blocks and shards exchange messages in two rounds:

1. Each block sends its anchors to the shards, which reply with the repeated ones. Only their suffixes can match.
2. Each block sends the text fragments for those anchors, and the shard sorts their suffixes. Adjacent suffixes with a
   long enough common prefix are duplicates, which are marked for removal in all but the earliest document.

Blocks deduplicate anchors and fragments before sending, so even a ubiquitous substring costs a shard one entry per
block. To avoid skew, suffixes of hot anchors are sharded by a hash of the full match window instead.
"""

from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.llm.anchors import find_anchor_runs
from pricewatch.llm.arrays import (
    group_indices_by_destination,
    compress_records,
    concat_ranges,
    find_run_starts,
    decompress_records,
)
from pricewatch.llm.corpus import (
    repartition_and_group,
    map_groups,
    get_shuffle_partitions,
    total_text_bytes,
    texts,
    to_utf8_bytes,
)
from pricewatch.llm.suffix_sort import shares_prefix_with_previous, iter_sorted_buckets

_ANCHOR_DTYPE = np.dtype([("key", "<i8"), ("count", "<u4")])
# ``start`` is an offset in the source block, and ``count`` is the number of consecutive suffixes from that offset.
# A fragment's bytes are sent only if ``is_new`` is set; otherwise it reuses the previous fragment's bytes.
_FRAGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("count", "<i4"), ("is_new", "?")]
)
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("length", "<i4")])
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "records": pa.binary(),
        "bytes": pa.binary(),
    }
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": _SPAN_LIST_TYPE,
        "kept": pa.binary(),
    }
)


class _Layout(NamedTuple):
    length: int
    shards: int
    hot_count: int


class _Block(NamedTuple):
    """A block of documents sorted by id, with their texts concatenated in ``data``."""

    number: int
    doc_ids: np.ndarray
    bounds: np.ndarray
    data: bytes

    def documents_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    hot_count: int = 4096,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns ``(doc_id, n_bytes, spans, kept)`` per document. ``spans`` holds the maximal removed UTF-8 byte ranges
    ``[start, end)``, and ``kept`` holds the remaining bytes, which may end mid-character. Matches are exact, never
    cross document boundaries and are evaluated on the original input. Texts shorter than ``min_length`` and repeats
    within a single text are left unchanged. See ``corpus.texts`` for how nulls and duplicate rows are handled.

    Each task holds about ``block_bytes`` of text, or one longer text. Anchors with at least ``hot_count`` occurrences
    are treated as hot keys. Neither setting affects the result.
    """
    if min_length < 8 or hot_count < 2:
        raise ValueError(
            "A passage must have at least 8 bytes, and a frequent anchor at least 2 occurrences."
        )
    text_df = texts(docs)
    num_blocks = max(
        -(-total_text_bytes(text_df) // block_bytes), get_shuffle_partitions(text_df)
    )
    layout = _Layout(min_length, 2 * num_blocks, hot_count)
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    blocks = repartition_and_group(
        text_df.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks))), "block"
    )

    anchors = blocks.applyInArrow(
        lambda block: _emit_anchor_counts(layout, _read_block(block)), message_schema
    )
    repeated_anchors = map_groups(
        anchors, ["shard"], partial(_find_repeated_anchors, layout), message_schema
    )
    fragments = blocks.cogroup(
        repartition_and_group(repeated_anchors, "block")
    ).applyInArrow(
        lambda block, replies: _emit_fragments(layout, _read_block(block), replies),
        message_schema,
    )
    spans = map_groups(
        fragments, ["shard"], partial(_find_repeated_spans, layout), message_schema
    )
    return blocks.cogroup(repartition_and_group(spans, "block")).applyInArrow(
        lambda block, replies: _remove_spans(_read_block(block), replies),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _emit_anchor_counts(layout: _Layout, block: _Block) -> pa.Table:
    """Emit each anchor with its occurrence count. Long runs in periodic text count as multiple occurrences."""
    runs = find_anchor_runs(block.data, block.bounds, layout.length)
    keys, key_indices = np.unique(runs.keys, return_inverse=True)
    anchors = _records(
        _ANCHOR_DTYPE, keys, np.bincount(key_indices, runs.counts // layout.length + 1)
    )
    shard_groups = group_indices_by_destination(keys % layout.shards)
    return _to_message_table(
        (block.number, shard, compress_records(anchors.take(indices)), None)
        for shard, indices in shard_groups
    )


def _find_repeated_anchors(layout: _Layout, parcels: pa.Table) -> pa.Table:
    """Reply to each block with its repeated anchors and their global counts, capped at ``hot_count``."""
    anchors, source_blocks = _open(parcels, _ANCHOR_DTYPE)
    _, key_indices = np.unique(anchors["key"], return_inverse=True)
    anchors["count"] = np.minimum(
        np.bincount(key_indices, anchors["count"]), layout.hot_count
    )[key_indices]
    repeated = np.flatnonzero(anchors["count"] > 1)
    shard = parcels["shard"][0].as_py()
    return _to_message_table(
        (block, shard, compress_records(anchors[repeated[indices]]), None)
        for block, indices in group_indices_by_destination(source_blocks[repeated])
    )


def _emit_fragments(layout: _Layout, block: _Block, replies: pa.Table) -> pa.Table:
    """Emit the text fragments for repeated anchors, splitting those of hot anchors into individual windows."""
    if not len(replies):
        return _MESSAGE_SCHEMA.empty_table()
    anchors = _open(replies, _ANCHOR_DTYPE)[0]
    starts, counts, keys = find_anchor_runs(block.data, block.bounds, layout.length)
    anchor_indices = (
        pc.index_in(pa.array(keys), pa.array(anchors["key"].copy()))
        .fill_null(-1)
        .to_numpy()
    )
    repeated = np.flatnonzero(anchor_indices >= 0)
    starts = starts[repeated]
    counts = counts[repeated]
    matched_anchors = anchors.take(anchor_indices[repeated])

    tail_length = layout.length - 1
    is_hot = matched_anchors["count"] >= layout.hot_count
    first_offsets = _first_occurrences(block.data, starts, counts + tail_length)
    should_split = is_hot & (
        block.documents_at(first_offsets) == block.documents_at(starts)
    )
    window_starts = concat_ranges(starts[should_split], counts[should_split])
    window_first_offsets = _first_occurrences(block.data, window_starts, layout.length)
    distinct_offsets, window_indices = np.unique(
        window_first_offsets, return_inverse=True
    )
    digests = np.fromiter(
        map(
            xxhash.xxh32_intdigest,
            _iter_slices(block.data, distinct_offsets, layout.length),
        ),
        np.int64,
    )

    unsplit_fragments = np.stack(
        [starts, counts, first_offsets, matched_anchors["key"]]
    )[:, ~should_split]
    windows = np.stack(
        [
            window_starts,
            np.ones_like(window_starts),
            window_first_offsets,
            digests[window_indices],
        ]
    )
    return _route_fragments(
        layout, block, *np.concatenate([unsplit_fragments, windows], axis=1)
    )


def _route_fragments(
    layout: _Layout,
    block: _Block,
    starts: np.ndarray,
    counts: np.ndarray,
    first_offsets: np.ndarray,
    keys: np.ndarray,
) -> pa.Table:
    """Route fragments to shards. Those seen in an earlier document of the same block pass through as removal spans."""
    sizes = counts + layout.length - 1
    doc_indices = block.documents_at(starts)
    is_resolved = first_offsets < block.bounds[doc_indices]
    messages = [
        (
            block.number,
            block.number,
            compress_records(
                _records(_SPAN_DTYPE, starts[is_resolved], sizes[is_resolved])
            ),
            None,
        )
    ]
    pending = np.flatnonzero(~is_resolved)
    pending = pending[np.argsort(first_offsets[pending], kind="stable")]
    records = _records(
        _FRAGMENT_DTYPE,
        block.doc_ids[doc_indices[pending]],
        starts[pending],
        counts[pending],
        (first_offsets == starts)[pending],
    )
    for shard, indices in group_indices_by_destination(keys[pending] % layout.shards):
        new_indices = pending[indices[records["is_new"][indices]]]
        payload = zstandard.compress(
            b"".join(_iter_slices(block.data, starts[new_indices], sizes[new_indices])),
            1,
        )
        messages.append(
            (block.number, shard, compress_records(records.take(indices)), payload)
        )
    return _to_message_table(messages)


def _first_occurrences(
    data: bytes, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """For each slice, return the first offset in ``starts`` whose slice has identical bytes."""
    return np.fromiter(
        map({}.setdefault, _iter_slices(data, starts, sizes), memoryview(starts)),
        np.int64,
        len(starts),
    )


def _find_repeated_spans(layout: _Layout, parcels: pa.Table) -> pa.Table:
    """Sort the suffixes of a shard's distinct fragments and reply to each block with the duplicate spans to remove."""
    resolved = parcels.filter(parcels["bytes"].is_null())
    parcels = parcels.drop_null()
    if not len(parcels):
        return resolved
    fragments, source_blocks = _open(parcels, _FRAGMENT_DTYPE)
    tail_length = layout.length - 1
    sizes = fragments["count"][fragments["is_new"]].astype(np.int64) + tail_length
    fragment_bytes = _iter_slices(
        b"".join(map(zstandard.decompress, to_utf8_bytes(parcels["bytes"]))),
        np.cumsum(sizes) - sizes,
        sizes,
    )
    encoded = pa.array(fragment_bytes, pa.binary()).dictionary_encode()
    dictionary = encoded.dictionary
    codes = encoded.indices.to_numpy()[np.cumsum(fragments["is_new"]) - 1]
    bounds = np.frombuffer(
        dictionary.buffers()[1], np.int32, len(dictionary) + 1
    ).astype(np.int64)
    min_doc_ids = np.full(len(dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, fragments["doc_id"])
    counts = np.diff(bounds) - tail_length
    is_duplicate = _mark_duplicate_suffixes(
        dictionary.buffers()[2].to_pybytes(), bounds, counts, min_doc_ids, layout.length
    )

    # Remove the whole fragment from later documents. In its earliest document, remove only windows seen in a prior one.
    fragment_indices = np.repeat(np.arange(len(fragments)), fragments["count"])
    offsets = concat_ranges(np.zeros(len(fragments), np.int64), fragments["count"])
    duplicates = np.flatnonzero(
        (fragments["doc_id"] > min_doc_ids[codes])[fragment_indices]
        | is_duplicate[bounds[codes][fragment_indices] + offsets]
    )
    run_starts = find_run_starts(
        duplicates + fragment_indices[duplicates] - np.arange(len(duplicates))
    )
    fragment_indices, offsets = (
        fragment_indices[duplicates[run_starts]],
        offsets[duplicates[run_starts]],
    )
    spans = _records(
        _SPAN_DTYPE,
        fragments["start"][fragment_indices] + offsets,
        np.diff(run_starts, append=len(duplicates)) + tail_length,
    )
    shard = parcels["shard"][0].as_py()
    replies = _to_message_table(
        (block, shard, compress_records(spans[indices]), None)
        for block, indices in group_indices_by_destination(
            source_blocks[fragment_indices]
        )
    )
    return pa.concat_tables([replies, resolved.cast(_MESSAGE_SCHEMA)])


def _mark_duplicate_suffixes(
    text: bytes,
    bounds: np.ndarray,
    counts: np.ndarray,
    min_doc_ids: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Flag each offset in the concatenated fragments whose window also occurs in a document with a smaller id."""
    is_duplicate = np.zeros(len(text), bool)
    fragment_indices = np.repeat(
        np.arange(len(min_doc_ids), dtype=np.int32), np.diff(bounds)
    )
    for suffixes in iter_sorted_buckets(text, concat_ranges(bounds[:-1], counts)):
        is_new = ~shares_prefix_with_previous(text, suffixes, min_length)
        doc_ids = min_doc_ids[fragment_indices[suffixes]]
        is_duplicate[suffixes] = (
            np.minimum.reduceat(doc_ids, np.flatnonzero(is_new))[np.cumsum(is_new) - 1]
            < doc_ids
        )
    return is_duplicate


def _remove_spans(block: _Block, replies: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each document and remove them from its text."""
    spans = _open(replies, _SPAN_DTYPE)[0]
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"]
    doc_indices = block.documents_at(spans["start"])
    running_max_end = np.maximum.accumulate(starts + spans["length"])
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = (starts[1:] > running_max_end[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    starts = starts[is_new_span].tolist()
    ends = running_max_end[np.roll(is_new_span, -1)].tolist()

    removed_spans, remaining_texts = [], []
    span_bounds = np.searchsorted(starts, block.bounds)
    for (doc_start, doc_end), (lo, hi) in zip(
        pairwise(block.bounds.tolist()), pairwise(span_bounds)
    ):
        span_starts, span_ends = starts[lo:hi], ends[lo:hi]
        removed_spans.append(
            [
                (start - doc_start, stop - doc_start)
                for start, stop in zip(span_starts, span_ends)
            ]
        )
        remaining_texts.append(
            b"".join(
                block.data[left:right]
                for left, right in zip([doc_start, *span_ends], [*span_starts, doc_end])
            )
        )
    return pa.table(
        [block.doc_ids, np.diff(block.bounds), removed_spans, remaining_texts],
        schema=_RESULT_SCHEMA,
    )


def _read_block(table: pa.Table) -> _Block:
    table = table.sort_by("doc_id")
    utf8_texts = to_utf8_bytes(table["text"])
    bounds = np.cumsum([0, *map(len, utf8_texts)])
    return _Block(
        table["block"][0].as_py(),
        table["doc_id"].to_numpy(),
        bounds,
        b"".join(utf8_texts),
    )


def _iter_slices(
    data: bytes, starts: np.ndarray, sizes: np.ndarray | int
) -> Iterable[bytes]:
    return (
        data[start:end]
        for start, end in zip(memoryview(starts), memoryview(starts + sizes))
    )


def _records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype)).view(dtype)


def _to_message_table(rows: Iterable[tuple[int, int, bytes, bytes | None]]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(_MESSAGE_SCHEMA)))


def _open(parcels: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decompress all messages and return the concatenated records along with each record's block id."""
    arrays = [
        decompress_records(payload, dtype)
        for payload in to_utf8_bytes(parcels["records"])
    ]
    records = np.frombuffer(
        bytearray().join(array.tobytes() for array in arrays), dtype
    )
    return records, np.repeat(
        parcels["block"].to_numpy(), [len(array) for array in arrays]
    )
