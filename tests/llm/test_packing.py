"""Tests for sequence packing: the single-island genetic algorithm and end-to-end packing across all islands."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa

from pricewatch.llm import packing
from pricewatch.llm.genetic import Island
from pricewatch.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from pricewatch.llm.queries import packed_pieces
from pricewatch.llm.tokens import default_tokenizer_path
from pricewatch.sources.workspace import materialize
from tests.brute_force.common import group_by
from tests.llm.samples import by_id, documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal, collect_rows


def generate_triplet_sizes(n_bins):
    """Generate size triplets that exactly fill ``n_bins`` bins of 1,000 but that greedy packing solves suboptimally."""
    rng = random.Random(9)
    pairs = [(rng.randint(380, 490), rng.randint(250, 260)) for _ in range(n_bins)]
    return np.array([size for a, b in pairs for size in (a, b, 1000 - a - b)])


def test_evolution_beats_best_fit_and_keeps_every_packing_valid():
    sizes = generate_triplet_sizes(40)
    island = Island(sizes, 1000, np.random.default_rng(0))
    initial_population = island.founders(4)
    evolved = island.evolve(initial_population, size=4, children=300)
    assert (
        island.lower_bound
        == 40
        <= island.cost(evolved[0])[0]
        < min(island.cost(solution)[0] for solution in initial_population)
    )
    for solution in evolved:
        loads = np.bincount(solution, sizes)
        assert len(solution) == len(sizes) and 0 < loads.min() and loads.max() <= 1000


def test_island_accepts_and_forwards_fitter_migrant():
    sizes = generate_triplet_sizes(10)
    optimal = np.arange(30) // 3
    suboptimal = np.arange(30)
    populations = [[suboptimal] * 4, [optimal]]
    epoch_input = pa.table(
        {
            "shard": [5, 5],
            "island": [2, 2],
            "sizes": [sizes] * 2,
            "population": populations,
        }
    )
    island_row, migrant_row = packing._run_epoch(
        1000, EvolutionConfig(children=0), 1, epoch_input
    ).to_pylist()
    assert (island_row["island"], migrant_row["island"]) == (2, 0)
    assert (
        migrant_row["population"] == island_row["population"][:1] == [optimal.tolist()]
    )


def test_sequences_contain_each_token_once_regardless_of_partitioning(spark, plain_ids):
    rng = random.Random(10)
    texts = [
        *(generate_text(rng, rng.randrange(40)) for _ in range(300)),
        generate_text(rng, 5000),
        *(" a" * n for n in (63, 64, 127)),
    ]
    rows = with_edge_case_rows(texts)
    config = EvolutionConfig(shard_pieces=200)
    pieces = materialize(
        chunk_documents(documents(spark, rows), default_tokenizer_path(), capacity=64)
    )
    packed = materialize(pack_pieces(pieces, 64, config))
    packed_rows = sorted(collect_rows(packed), key=lambda row: row["piece"])
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_rows(assemble_sequences(packed))
    }

    by_document = {
        doc_id: doc_pieces
        for (doc_id,), doc_pieces in group_by(packed_rows, ["doc_id"]).items()
    }
    assert by_document.keys() == by_id(rows).keys()
    for doc_id, text in by_id(rows).items():
        doc_pieces = by_document[doc_id]
        parts = [
            sequences[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
            for row in doc_pieces
        ]
        assert np.concatenate(parts).tolist() == plain_ids(text)
        assert all(len(part) == 64 for part in parts[1:])
        starts = accumulate(map(len, parts[:-1]), initial=0)
        assert [(row["piece"], row["start"]) for row in doc_pieces] == list(
            enumerate(starts)
        )
    total_tokens = sum(row["length"] for row in packed_rows)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.03 * total_tokens / 64
    assert_rows_equal(pack_pieces(pieces.repartition(5), 64, config), packed_rows)


def test_sample_documents_pack_into_near_minimum_sequence_count(spark, data_root):
    pieces = collect_rows(packed_pieces(spark, str(data_root / "sf0.01")))
    assert (
        len({row["sequence_id"] for row in pieces})
        < sum(row["length"] for row in pieces) / 2048 + 2
    )


def test_empty_table(spark):
    assert_rows_equal(
        pack_pieces(chunk_documents(documents(spark, []), default_tokenizer_path())), []
    )
