"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into shards of a few thousand, each with a representative length distribution. Every shard
evolves on several islands, which run as separate tasks. After each epoch, a shuffle migrates every island's best
packing to the next island. All randomness is seeded, so a retried task produces the same packing.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pricewatch.llm.corpus import map_groups, texts
from pricewatch.llm.genetic import Island
from pricewatch.llm.tokens import END_ID, map_encoded, with_id_bytes
from pricewatch.sources.tables import ensure_min_partitions
from pricewatch.sources.workspace import materialize

SEQUENCE_LENGTH = 2048

_ISLAND_SCHEMA = (
    "shard bigint, island bigint, sizes array<bigint>, population array<array<bigint>>"
)


class EvolutionConfig(NamedTuple):
    """Genetic algorithm settings. Each island produces ``children`` offspring per epoch.

    Each shard wastes about one sequence of capacity, so larger shards pack more efficiently.
    """

    shard_pieces: int = 16384
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 25
    seed: int = 0


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces ``(doc_id, piece, start, length, ids)``.

    Token ids are little-endian 32-bit integers. Only documents longer than ``capacity`` are split, and only the first
    piece may be shorter than ``capacity``. An empty text yields just ``end_id``. See ``corpus.texts`` for how nulls
    and duplicate rows are handled.
    """
    encoded = map_encoded(
        ensure_min_partitions(texts(docs)),
        with_id_bytes,
        "doc_id bigint, ids binary",
        tokenizer_file,
        end_id,
    )
    num_tokens = expr("octet_length(ids) DIV 4")
    end_offsets = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    pieces = encoded.select("*", posexplode(end_offsets).alias("piece", "end"))
    return pieces.withColumn(
        "start", greatest(col("end") - capacity, lit(0))
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "end - start AS length",
        "substring(ids, 4 * start + 1, 4 * (end - start)) AS ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece from ``chunk_documents`` a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Other columns are preserved. Ties in length are broken by ``(doc_id, piece)``, so the result does not depend on
    input partitioning.
    """
    materialized = materialize(pieces)
    num_shards = max(-(-materialized.count() // evolution.shard_pieces), 1)
    sharded = materialized.withColumn(
        "_shard", pmod(xxhash64("doc_id", "piece"), lit(num_shards))
    )
    sorted_pieces = sort_array(collect_list(struct("doc_id", "piece", "length")))
    best_packings = _find_best_packings(
        sharded.groupBy("_shard").agg(sorted_pieces["length"]).toDF("shard", "sizes"),
        capacity,
        evolution,
    )

    bins = best_packings.select(
        col("shard").alias("_shard"), posexplode("packing").alias("_item", "_bin")
    )
    item_index = (
        row_number().over(Window.partitionBy("_shard").orderBy("doc_id", "piece")) - 1
    )
    binned = sharded.withColumn("_item", item_index).join(bins, ["_shard", "_item"])
    end_offset = F.sum("length").over(
        Window.partitionBy("_shard", "_bin").orderBy("_item")
    )
    columns = {
        "sequence_id": col("_bin") * num_shards + col("_shard"),
        "offset": end_offset - col("length"),
    }
    return binned.withColumns(columns).drop("_shard", "_item", "_bin")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one ``(sequence_id, doc_ids, lengths, ids)`` row per sequence. The packed pieces must include ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        concat_ids_expr,
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Map ``(shard, sizes)`` to ``(shard, packing)``, choosing the packing with the fewest bins across all islands."""
    island_id = explode(lit(list(range(evolution.islands))).cast("array<bigint>"))
    islands = shards.withColumn("island", island_id)
    for epoch in range(evolution.epochs):
        islands = map_groups(
            islands,
            ["shard", "island"],
            partial(_run_epoch, capacity, evolution, epoch),
            _ISLAND_SCHEMA,
        )
    elite_expr = "struct(array_max(population[0]) AS last_bin, population[0] AS packing) AS elite"
    elites = islands.selectExpr("shard", elite_expr)
    return elites.groupBy("shard").agg(F.min("elite")["packing"].alias("packing"))


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, arrivals: pa.Table
) -> pa.Table:
    """Evolve an island's population, including any incoming migrant, and send its best packing to the next island."""
    shard = arrivals["shard"][0].as_py()
    island_id = arrivals["island"][0].as_py()
    sizes = arrivals["sizes"][0].values.to_numpy()
    island = Island(
        sizes,
        capacity,
        np.random.default_rng([evolution.seed, shard, island_id, epoch]),
    )
    if epoch == 0:
        population = island.founders(evolution.population)
    else:
        population = sorted(
            (
                packing.values.to_numpy()
                for row in arrivals["population"]
                for packing in row
            ),
            key=bytes,
        )
    fittest = island.evolve(population, evolution.population, evolution.children)
    destinations = [island_id, (island_id + 1) % evolution.islands]
    return pa.table(
        {
            "shard": [shard] * 2,
            "island": destinations,
            "sizes": [sizes] * 2,
            "population": [fittest, fittest[:1]],
        }
    )
