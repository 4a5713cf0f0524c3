"""Near-duplicate clustering with b-bit MinHash, verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH banding assigns representatives to buckets, which are split into candidate groups by comparing packed
   signatures. Only group memberships are materialized, never candidate pairs.
3. Each group is partitioned into blocks. A task takes a tile (a pair of blocks), verifies its candidate pairs and
   emits a spanning forest. The first pass pairs adjacent blocks in a ring, connecting true duplicates in linear time.
4. If the ring did not cover all block pairs, documents outside their group's largest component are compared with all
   the others, so no edge is missed. Documents with too many unique shingles to match anything are pruned first.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricewatch.llm.arrays import group_indices_by_destination, connected_components
from pricewatch.llm.corpus import (
    Batches,
    split_by_weight,
    map_groups,
    map_text_batches,
    only,
    get_shuffle_partitions,
    total_text_bytes,
    texts,
    to_utf8_bytes,
)
from pricewatch.llm.minhash import (
    MinHashConfig,
    verify_candidates,
    find_candidate_leaders,
    unpack_signatures,
    build_shingle_sets,
    compute_sketches,
)
from pricewatch.operators.components import with_components
from pricewatch.operators.joins import salted_lookup
from pricewatch.sources.tables import ensure_min_partitions
from pricewatch.sources.workspace import materialize, self_cleaning

# Fixed overhead added to each document's text size, which bounds the number of documents per block.
_ROW_BYTES = 2048
_PAIR_BATCH_SIZE = 1 << 20
_SKETCH_SCHEMA = "doc_id bigint, weight bigint, n_shingles bigint, digest binary, buckets array<bigint>, signature binary"


@self_cleaning
def near_copy_classes(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_bytes: int = 2 << 20,
    bucket_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest document id in the connected component. Texts of any length are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle; a text with no words
    yields none and forms a singleton cluster. See ``corpus.texts`` for how nulls and duplicate rows are handled.

    Each task holds two blocks of ``block_bytes``. A bucket larger than ``bucket_size`` becomes a single candidate
    group, and its signature comparisons are deferred to the tiles. Neither setting affects the result.
    """
    text_df = texts(docs)
    sketches = materialize(
        map_text_batches(
            ensure_min_partitions(text_df),
            partial(_sketch_batches, similarity),
            _SKETCH_SCHEMA,
        )
    )
    digest_nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    docs_with_node = salted_lookup(
        sketches.select("doc_id", "n_shingles", "digest"),
        digest_nodes,
        ["digest"],
        ["doc_id"],
    )
    nodes = materialize(
        docs_with_node.select(
            "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
        )
    )
    representatives = only(sketches, nodes.filter("doc_id = node AND n_shingles > 0"))

    members = materialize(
        _find_candidate_groups(representatives, sketches, similarity, bucket_size)
    )
    candidate_docs = materialize(
        only(text_df, members).join(sketches.select("doc_id", "signature"), "doc_id")
    )
    block_members = _with_blocks(members, block_bytes)
    edges = materialize(
        _find_verified_edges(
            _adjacent_block_tiles(block_members), candidate_docs, similarity
        )
    )
    if not _block_counts(members, block_bytes).filter("n_blocks > 3").isEmpty():
        pending = materialize(
            block_members.filter("n_blocks > 3").select(*members.columns)
        )
        eligible = only(
            pending,
            _filter_by_shared_shingles(only(candidate_docs, pending), similarity),
        )
        labelled = materialize(
            with_components(
                eligible.withColumn("node", col("doc_id")), _contract_edges(edges)
            )
        )
        edges = edges.union(
            materialize(
                _find_verified_edges(
                    _unmatched_block_tiles(labelled, block_bytes),
                    candidate_docs,
                    similarity,
                )
            )
        )

    components = with_components(
        nodes.filter("doc_id = node").select("node"), _contract_edges(edges)
    )
    return salted_lookup(nodes, components, ["node"], ["doc_id"]).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    return only(docs, near_copy_classes(docs, similarity).filter("kept"))


def _sketch_batches(similarity: MinHashConfig, portions: Batches) -> Batches:
    for batch in portions:
        utf8_texts = to_utf8_bytes(batch["text"])
        shingle_sets = build_shingle_sets(utf8_texts, similarity.shingle_words)
        buckets, signatures = compute_sketches(shingle_sets, similarity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "weight": [len(text) + _ROW_BYTES for text in utf8_texts],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": list(buckets),
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _find_candidate_groups(
    representatives: DataFrame,
    sketches: DataFrame,
    similarity: MinHashConfig,
    bucket_size: int,
) -> DataFrame:
    """Return ``(leader, doc_id, weight)`` memberships in which every candidate pair shares at least one leader."""
    num_partitions = get_shuffle_partitions(sketches)
    salt = pmod(xxhash64("doc_id"), lit(num_partitions)).alias("salt")
    entries = representatives.select(
        "doc_id", salt, explode("buckets").alias("bucket")
    ).repartition("bucket", "salt")
    partial_stats = entries.groupBy("bucket", "salt").agg(
        count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    bucket_window = Window.partitionBy("bucket")
    bucket_stats = partial_stats.withColumns(
        {
            "size": F.sum("size").over(bucket_window),
            "leader": F.min("leader").over(bucket_window),
        }
    )
    collisions = materialize(
        entries.join(bucket_stats.filter("size > 1"), ["bucket", "salt"])
    )

    small_bucket_entries = collisions.filter(col("size") <= bucket_size).join(
        sketches.select("doc_id", "signature"), "doc_id"
    )
    sorted_entries = sort_array(collect_list(struct("doc_id", "signature")))
    buckets = small_bucket_entries.groupBy("bucket").agg(
        sorted_entries.alias("entries")
    )
    small_bucket_members = buckets.select("entries").mapInArrow(
        partial(_cluster_buckets, similarity), "leader bigint, doc_id bigint"
    )
    large_bucket_members = collisions.filter(col("size") > bucket_size).select(
        "leader", "doc_id"
    )
    return (
        small_bucket_members.unionByName(large_bucket_members)
        .distinct()
        .join(sketches.select("doc_id", "weight"), "doc_id")
    )


def _cluster_buckets(similarity: MinHashConfig, batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.list_value_length(batch["entries"]).to_numpy().astype(np.int64)
        for start, end in split_by_weight(sizes**2, _PAIR_BATCH_SIZE):
            doc_ids, packed = batch["entries"][start:end].flatten().flatten()
            bucket_ends = np.repeat(np.cumsum(sizes[start:end]), sizes[start:end])
            leaders = find_candidate_leaders(
                unpack_signatures(packed.to_pylist(), similarity),
                bucket_ends,
                similarity,
            )
            non_singletons = np.flatnonzero(np.bincount(leaders)[leaders] > 1)
            yield pa.record_batch(
                {
                    "leader": doc_ids.take(leaders[non_singletons]),
                    "doc_id": doc_ids.take(non_singletons),
                }
            )


def _num_blocks(weight: Column, block_bytes: int) -> Column:
    return ceil(weight / block_bytes)


def _hash_to_block(block_count_col: str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), col(block_count_col))


def _block_counts(members: DataFrame, block_bytes: int) -> DataFrame:
    return members.groupBy("leader").agg(
        _num_blocks(F.sum("weight"), block_bytes).alias("n_blocks")
    )


def _with_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    members_with_counts = salted_lookup(
        members, _block_counts(members, block_bytes), ["leader"], ["doc_id"]
    )
    return members_with_counts.withColumn("block", _hash_to_block("n_blocks"))


def _adjacent_block_tiles(block_members: DataFrame) -> DataFrame:
    """Pair each block with the next one in a ring. This covers all pairs for groups of up to three blocks."""
    tile_expr = "explode(if(n_blocks > 2, array(block, (block + 1) % n_blocks), array(0L))) AS tile"
    return block_members.selectExpr(
        "leader", tile_expr, "doc_id", "doc_id AS component"
    )


def _unmatched_block_tiles(labelled: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block of documents outside the group's largest component (by weight) with every other block."""
    component_weights = labelled.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        _num_blocks(F.max("weight"), block_bytes).alias("n_core"),
        _num_blocks(F.sum("weight") - F.max("weight"), block_bytes).alias("n_stray"),
    )
    members = salted_lookup(
        labelled, group_stats.filter("n_stray > 0"), ["leader"], ["doc_id"], "inner"
    )
    in_core = col("component") == col("core")
    block = when(in_core, col("n_stray") + _hash_to_block("n_core")).otherwise(
        _hash_to_block("n_stray")
    )
    other_blocks = sequence(
        lit(0), col("n_stray") + when(in_core, 0).otherwise(col("n_core")) - 1
    )
    paired = (
        members.withColumn("block", block)
        .withColumn("other", explode(other_blocks))
        .filter("other != block")
    )
    tile_expr = (
        "least(block, other) * (n_stray + n_core) + greatest(block, other) AS tile"
    )
    return paired.selectExpr("leader", tile_expr, "doc_id", "component")


def _find_verified_edges(
    tiles: DataFrame, candidate_docs: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between components that match within ``(leader, tile, doc_id, component)`` tiles."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        signatures = unpack_signatures(tile["signature"].to_pylist(), similarity)
        old_labels = tile["component"].to_numpy()
        new_labels = verify_candidates(
            to_utf8_bytes(tile["text"]), signatures, old_labels, similarity
        )
        return pa.table(
            {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }
        )

    return map_groups(
        tiles.join(candidate_docs, "doc_id"),
        ["leader", "tile"],
        verify_tile,
        "a bigint, b bigint",
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Rewrite materialized edges as star graphs with the same connectivity.

    This saves most connected-components iterations. Each task processes a bounded number of edges at a time.
    """

    def contract_partition(batches: Batches) -> Batches:
        edge_buffer = []
        for batch in chain(batches, [None]):
            if batch is not None:
                edge_buffer.append(np.stack([batch["a"], batch["b"]]))
            if edge_buffer and (
                batch is None
                or sum(endpoints.shape[1] for endpoints in edge_buffer)
                >= _PAIR_BATCH_SIZE
            ):
                nodes, endpoints = np.unique(
                    np.concatenate(edge_buffer, axis=1), return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "a": nodes,
                        "b": nodes[
                            connected_components(len(nodes), endpoints.reshape(2, -1))
                        ],
                    }
                )
                edge_buffer = []

    return edges.coalesce(edges.count() // _PAIR_BATCH_SIZE + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _filter_by_shared_shingles(
    candidate_docs: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the ids of documents that share enough shingles with all other documents combined to meet the threshold."""
    candidate_docs = materialize(candidate_docs.select("doc_id", "text"))
    num_shards = max(
        total_text_bytes(candidate_docs) >> 22, get_shuffle_partitions(candidate_docs)
    )

    def emit_shingle_counts(portions: Batches) -> Batches:
        """Emit each shingle once per batch, with its document count and the id and set size of its first document."""
        for batch in portions:
            shingle_sets = build_shingle_sets(
                to_utf8_bytes(batch["text"]), similarity.shingle_words
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            keys, first_indices, counts = np.unique(
                np.concatenate(shingle_sets).view(np.int64),
                return_index=True,
                return_counts=True,
            )
            doc_indices = np.searchsorted(np.cumsum(sizes), first_indices, "right")
            records = np.stack(
                [
                    keys,
                    counts,
                    batch["doc_id"].to_numpy()[doc_indices],
                    sizes[doc_indices],
                ],
                axis=1,
            )
            shard_ids, payloads = zip(
                *(
                    (shard, records[indices].tobytes())
                    for shard, indices in group_indices_by_destination(
                        keys % num_shards
                    )
                )
            )
            yield pa.record_batch({"shard": shard_ids, "records": payloads})

    def compute_unique_fractions(shard_messages: pa.Table) -> pa.Table:
        keys, counts, doc_ids, sizes = (
            np.frombuffer(b"".join(to_utf8_bytes(shard_messages["records"])), np.int64)
            .reshape(-1, 4)
            .T
        )
        _, key_indices = np.unique(keys, return_inverse=True)
        is_unique = np.bincount(key_indices, counts)[key_indices] == 1
        fractions = pa.table(
            {"doc_id": doc_ids[is_unique], "share": 1 / sizes[is_unique]}
        )
        return fractions.group_by("doc_id", use_threads=False).aggregate(
            [("share", "sum")]
        )

    messages = map_text_batches(
        candidate_docs, emit_shingle_counts, "shard bigint, records binary", 1 << 22
    )
    partial_fractions = map_groups(
        messages, ["shard"], compute_unique_fractions, "doc_id bigint, share_sum double"
    )
    unique_fractions = partial_fractions.groupBy("doc_id").agg(
        F.sum("share_sum").alias("share")
    )
    unmatchable_docs = unique_fractions.filter(
        col("share") > 1 - similarity.threshold + 1e-9
    )
    return candidate_docs.select("doc_id").join(unmatchable_docs, "doc_id", "left_anti")
