"""Similarity matching of texts within edit distance 2, without pairwise comparison.

Two texts at most two edits apart can be written as ``X a Y b Z`` and ``X c Y d Z``, where each of a, b, c and d
is one character or empty. They therefore share the pattern ``(X, Y, Z)``, and all texts that share a pattern are
within two edits of one another. Grouping by pattern finds every match, and a group of any size can be connected
by linking its members to one representative.

Enumerating all positions of the two gaps would generate quadratically many patterns per text. However, X can be
chosen as the longest common prefix, so the first gap is at a branch point, where the text diverges from another
text in its block; the same holds for the suffix Z. A text has few branch points regardless of its length.

This still yields hundreds of patterns per text, nearly all unique to it. The texts of a block are therefore
colocated in one task, which emits only the shared patterns. All patterns are shuffled only for blocks that are
too large for a single task.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise, product
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from pricewatch.operators.joins import lookup
from pricewatch.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small blocks are bundled into groups of about _BUNDLE_CHARS characters. Larger blocks, up to _MAX_BLOCK_CHARS,
# are processed individually.
_BUNDLE_CHARS = 1 << 20
_MAX_BLOCK_CHARS = 16 << 20
_TEXTS_AT_ONCE = 4096
_MEMBER_TYPE = pa.struct(dict.fromkeys(("id", "low", "high", "first_id"), pa.int64()))


class _Text(NamedTuple):
    """A text with bitmasks of its branch points.

    Bit i of ``heads`` (``tails``) is set if another text in the block diverges after the first (last) i characters.
    """

    id: int
    block: int
    text: str
    heads: int
    tails: int


def find_shared_patterns(texts: DataFrame) -> DataFrame:
    """Return the patterns that each text shares with another, given ``(id, block, text)`` rows with unique ids.

    Two texts share a pattern if and only if they are in the same block and at most two edits apart. An edit
    inserts, deletes or replaces one code point. Output rows are ``(id, pattern, first_id)``, where ``first_id`` is
    the smallest id with that pattern. Patterns with identical id sets may be deduplicated.
    """
    texts = texts.filter("text IS NOT NULL")
    block_sizes = texts.groupBy("block").agg(
        F.min("id").alias("block_id"),
        count("*").alias("n_texts"),
        F.sum(F.length("text") + 1).alias("n_chars"),
    )
    block_sizes = materialize(block_sizes.filter("n_texts > 1"))
    fits_in_task = col("n_chars") <= _MAX_BLOCK_CHARS
    n_chars, n_oversized = block_sizes.agg(
        F.sum(when(fits_in_task, col("n_chars"))), count_if(~fits_in_task)
    ).first()
    sized_texts = lookup(texts, block_sizes, ["block"], "inner")

    n_partitions = max(
        (n_chars or 0) // _BUNDLE_CHARS,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    bundle = f"if(n_chars > {_BUNDLE_CHARS}, block_id, pmod(xxhash64(block_id), {4 * n_partitions})) AS bundle"
    bundles = (
        sized_texts.filter(fits_in_task)
        .selectExpr("id", "block_id", "text", bundle)
        .repartition(n_partitions, "bundle")
    )
    members = bundles.groupBy("bundle").applyInArrow(
        _search_bundle, "id long, low long, high long, first_id long"
    )
    if n_oversized:
        members = members.unionByName(
            _search_by_shuffle(
                sized_texts.filter(~fits_in_task).select("id", "block", "text")
            )
        )
    return members.selectExpr("id", "struct(low, high) AS pattern", "first_id")


def find_edit_distance_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as linking all same-block pairs within two edits."""
    return (
        find_shared_patterns(texts)
        .selectExpr("first_id AS a", "id AS b")
        .filter("a != b")
        .distinct()
    )


def _search_bundle(bundle: pa.Table) -> pa.Table:
    """Return the distinct groups of ids that share a pattern, each keyed by its smallest id and a group index."""
    texts = bundle["text"].to_pylist()
    blocks = np.unique(bundle["block_id"].to_numpy(), return_inverse=True)[1].tolist()
    branch_masks = _compute_branch_masks(blocks, texts), _compute_branch_masks(
        blocks, [text[::-1] for text in texts]
    )
    by_length = defaultdict(list)
    for record in map(_Text, bundle["id"].to_pylist(), blocks, texts, *branch_masks):
        by_length[len(record.text)].append(record)

    groups = set()
    for length in {
        length - gaps for length in by_length for gaps in range(min(length, 2) + 1)
    }:
        candidates = [
            record for gaps in range(3) for record in by_length.get(length + gaps, ())
        ]
        if len({record.block for record in candidates}) < len(candidates):
            groups.update(_find_pattern_groups(candidates, length))
    rows = [
        (text_id, ids[0], group_idx, ids[0])
        for group_idx, ids in enumerate(sorted(groups))
        for text_id in ids
    ]
    return pa.table(pa.RecordBatch.from_struct_array(pa.array(rows, _MEMBER_TYPE)))


def _compute_branch_masks(blocks: list[int], texts: list[str]) -> list[int]:
    """Return a bitmask of branch points for each text.

    In sorted order, a text branches where it diverges from a neighbour, and at that neighbour's earlier branch points.
    """
    neighbours = [
        (a, b, len(commonprefix((text, other_text))), text != other_text)
        for (block, text, a), (other_block, other_text, b) in pairwise(
            sorted(zip(blocks, texts, range(len(texts))))
        )
        if block == other_block
    ]
    masks = [0] * len(texts)
    for a, b, prefix_len, differs in neighbours:
        masks[b] = masks[a] & (2 << prefix_len) - 1 | differs << prefix_len
    for a, b, prefix_len, _ in reversed(neighbours):
        masks[a] |= masks[b] & (2 << prefix_len) - 1
    return masks


def _find_pattern_groups(
    candidates: list[_Text], length: int
) -> Iterable[tuple[int, ...]]:
    """Yield the sorted ids for each shared pattern of ``length`` characters.

    Hashes are only a prefilter; patterns with matching hashes are then compared exactly.
    """
    _, blocks, texts, head_bits, tail_bits = zip(*candidates)
    blocks = np.array(blocks)
    text_lengths = np.array([len(text) for text in texts])
    width = length + 3
    is_head = _to_bit_matrix(head_bits, width)
    is_tail = _to_bit_matrix(tail_bits, width)
    # See ``_hash_patterns`` for why some head and tail lengths that are not branch points are included.
    is_head[np.arange(len(candidates)), text_lengths] = True

    # Characters are weighted by their position in the pattern; sums[n] holds prefix sums for characters after n gaps.
    weights = np.random.default_rng(0).integers(-(2**63), 2**63, width + 5)
    code_points = np.array(texts, f"U{width}").view(np.int32).reshape(-1, width)
    sums = np.zeros((3, len(candidates), width + 1), np.int64)
    for gaps in range(3):
        np.cumsum(
            code_points * weights[5 - gaps :][:width], axis=1, out=sums[gaps, :, 1:]
        )

    n_passes = min(-(-len(candidates) // _TEXTS_AT_ONCE), length + 1)
    for offset in range(n_passes):
        row, head = np.nonzero(is_head[:, offset : length + 1 : n_passes])
        gaps = text_lengths[row] - length
        first_gap, idx = np.nonzero([gaps < 2, gaps > 0])
        row, head, gaps = row[idx], head[idx] * n_passes + offset, gaps[idx]
        base_hashes = (
            sums[0, row, head]
            - sums[first_gap, row, head + first_gap]
            + sums[gaps, row, length + gaps]
        )
        base_hashes += blocks[row] * weights[0] + head * weights[1]

        depths = np.arange(width)
        max_tail = (length - head)[:, None]
        idx, tail = np.nonzero(
            (is_tail[row] | (depths >= max_tail + gaps[:, None] - 2))
            & (depths <= max_tail)
        )
        row, head, first_gap, gaps = row[idx], head[idx], first_gap[idx], gaps[idx]
        end = length - tail
        hashes = (
            base_hashes[idx]
            + sums[first_gap, row, end + first_gap]
            - sums[gaps, row, end + gaps]
            + tail * weights[2]
        )
        order = np.argsort(hashes)
        duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
        matches = order[np.union1d(duplicates, duplicates + 1)]
        yield from _group_equal_patterns(
            candidates,
            length,
            zip(*(arr[matches].tolist() for arr in (row, head, first_gap, tail))),
        )


def _group_equal_patterns(
    candidates: list[_Text], length: int, splits: Iterable[tuple[int, ...]]
) -> Iterable[tuple[int, ...]]:
    ids_by_pattern = defaultdict(set)
    for row, head, gap, tail in splits:
        text_id, block, text, _, _ = candidates[row]
        ids_by_pattern[
            block,
            text[:head],
            text[head + gap : length - tail + gap],
            text[len(text) - tail :],
        ].add(text_id)
    return (tuple(sorted(ids)) for ids in ids_by_pattern.values() if len(ids) > 1)


def _to_bit_matrix(masks: Iterable[int], width: int) -> np.ndarray:
    n_bytes = width // 8 + 1
    packed = np.frombuffer(
        b"".join(mask.to_bytes(n_bytes, "little") for mask in masks), np.uint8
    )
    return np.unpackbits(
        packed.reshape(-1, n_bytes), axis=1, count=width, bitorder="little"
    ).view(bool)


def _search_by_shuffle(texts: DataFrame) -> DataFrame:
    """Return ``(id, low, high, first_id)`` for shared patterns, using a shuffle to handle blocks of any size."""
    patterns = materialize(_hash_patterns(texts))
    id_ranges = patterns.groupBy("low", "high").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return lookup(
        patterns,
        materialize(id_ranges.filter("first_id < last_id").drop("last_id")),
        ["low", "high"],
        "inner",
    )


def _hash_patterns(texts: DataFrame) -> DataFrame:
    """Return each text's patterns as pairs of 64-bit hashes, since a single hash would collide at a billion texts."""
    text_length = F.length("text")
    splits = lookup(texts, _find_branch_points(texts), ["id"])
    # Include the full-length prefix so that identical texts share a pattern even though they never diverge.
    heads = array_union(coalesce("heads", array()), array(text_length))
    splits = splits.withColumn("head", explode(heads))
    # If two texts differ only by deletions from one of them, their common prefix and suffix may overlap. The
    # suffix then stops at the gap instead of at a branch point.
    remaining = text_length - col("head")
    tails = array_union(
        coalesce("tails", array()), array(remaining, remaining - 1, remaining - 2)
    )
    splits = splits.withColumn("tail", explode(tails)).filter(
        col("tail").between(0, remaining)
    )
    splits = splits.selectExpr(
        "*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (first_gap, second_gap)"
    )
    splits = splits.withColumn(
        "middle", remaining - expr("tail + first_gap + second_gap")
    ).filter("middle >= 0")

    hash_inputs = [
        col("block"),
        col("head"),
        col("tail"),
        expr("left(text, head)"),
        expr("substring(text, head + first_gap + 1, middle)"),
        expr("right(text, tail)"),
    ]
    return splits.select(
        "id",
        *(xxhash64(lit(name), *hash_inputs).alias(name) for name in ("low", "high")),
    )


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return, per id, the prefix (``heads``) and suffix (``tails``) lengths at which texts in its block diverge.

    A prefix hash collision can only add a branch point, which costs a few extra patterns but never drops a match.
    """
    bidirectional = texts.selectExpr(
        "id", "block", "stack(2, true, text, false, reverse(text)) AS (forward, text)"
    )
    prefixes = bidirectional.selectExpr(
        "*", "explode(sequence(0, length(text))) AS depth"
    ).selectExpr(
        "id",
        "forward",
        "depth",
        "xxhash64(block, forward, left(text, depth)) AS stem",
        "xxhash64(substring(text, depth + 1, 1)) AS next",
    )
    branch_points = (
        prefixes.groupBy("stem")
        .agg(expr("min(next) != max(next) AS is_fork"))
        .filter("is_fork")
    )
    return (
        lookup(
            prefixes, materialize(branch_points.select("stem")), ["stem"], "left_semi"
        )
        .groupBy("id")
        .agg(
            expr("collect_list(depth) FILTER (WHERE forward) AS heads"),
            expr("collect_list(depth) FILTER (WHERE NOT forward) AS tails"),
        )
    )
