"""Tests for tokenization and the round trip through ORC files."""

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyarrow import orc
from pyspark.sql.functions import crc32, spark_partition_id
from tokenizers import Tokenizer

from pricewatch.llm import tokens
from pricewatch.llm.token_store import (
    read_tokens,
    scan_stripes,
    with_start_offsets,
    write_tokens,
)
from pricewatch.llm.tokens import Encoder, default_tokenizer_path
from pricewatch.sources.workspace import settings
from tests.llm.samples import by_id, documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal, get_executed_plan

EDGE_CASE_FRAGMENTS = [
    "a",
    "Zz",
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    ".",
    "!",
    "'s",
    "'",
    "1",
    "é",
    "×",
    "中",
    "😀",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["\0", "\x1c", "\x85", "\xa0", " ", "　"]


@pytest.mark.parametrize("memo_bytes", [0, 5_000, 1 << 20])
@pytest.mark.parametrize("change", [{}, {"normalizer": {"type": "Lowercase"}}])
def test_encoder_matches_whole_text_tokenization(monkeypatch, memo_bytes, change):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", memo_bytes)
    rng = random.Random(7)
    tokenizer_json = json.dumps(
        json.loads(Path(default_tokenizer_path()).read_bytes()) | change
    )
    encoder = Encoder(tokenizer_json, end_id=9)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    batches = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(15)))
            for _ in range(400)
        ]
        for _ in range(4)
    ]
    for texts in [[""], *batches, batches[0]]:
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


def test_round_trip_preserves_token_ids_in_document_order(spark, output, plain_ids):
    rng = random.Random(8)
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(50)) for _ in range(200)),
            generate_text(rng, 100_000),
        ]
    )
    rng.shuffle(rows)
    expected = {doc_id: plain_ids(text) for doc_id, text in by_id(rows).items()}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(documents(spark, rows), output, default_tokenizer_path())
        summary = with_start_offsets(
            scan_stripes(spark, output).withColumn("ids", crc32("ids"))
        )

    files = sorted(Path(output).glob("*.orc"))
    stored = [
        (row["doc_id"], row["ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and stored == list(expected.items())
    starts = accumulate(map(len, expected.values()), initial=0)
    checksums = [
        (i, len(ids), zlib.crc32(np.array(ids, "<u4")), start)
        for (i, ids), start in zip(stored, starts)
    ]
    assert_rows_equal(summary, checksums)


def test_stripes_are_read_in_parallel_and_lookups_prune_by_index_and_bloom_filter(
    spark, output
):
    def count_scanned_rows(doc_ids):
        df = read_tokens(spark, output, doc_ids)
        df.collect()
        assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id" in get_executed_plan(
            df
        )
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    even_id_docs = spark.range(0, 20_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            even_id_docs,
            output,
            default_tokenizer_path(),
            stripe_bytes=50_000,
            index_rows=1000,
        )
    (file,) = map(orc.ORCFile, Path(output).glob("*.orc"))
    assert file.nstripes > 3 and (file.row_index_stride, file.file_version) == (
        1000,
        "0.11",
    )
    stripes = [file.read_stripe(i)["doc_id"].to_pylist() for i in range(file.nstripes)]
    row_groups = [
        doc_ids[start : start + 1000]
        for doc_ids in stripes
        for start in range(0, len(doc_ids), 1000)
    ]
    (matching_group,) = (group for group in row_groups if 5000 in group)
    assert (
        count_scanned_rows([500]),
        count_scanned_rows([5000]),
        count_scanned_rows([5001]),
    ) == (1000, len(matching_group), 0)
    partition_sizes = [
        size
        for _, size in scan_stripes(spark, output)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) > 3 and sum(partition_sizes) == 10_000


def test_empty_table(spark, output):
    write_tokens(documents(spark, []), output, default_tokenizer_path())
    assert_rows_equal(with_start_offsets(scan_stripes(spark, output).drop("ids")), [])
    assert_rows_equal(read_tokens(spark, output), [])


def test_write_rejects_existing_directory_and_read_rejects_incomplete_output(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(tmp_path), default_tokenizer_path())
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
