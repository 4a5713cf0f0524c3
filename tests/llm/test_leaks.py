"""Tests for decontamination using injected leaks. The benchmark items and their answers are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pricewatch.llm import latent
from pricewatch.llm.leaks import (
    RetrievalConfig,
    lcs_length,
    find_leaks,
    flag_contaminated,
)
from pricewatch.llm.queries import benchmark_leaks
from tests.llm.samples import (
    by_id,
    documents,
    make_dataframe,
    generate_text,
    replace_random_words,
    with_edge_case_rows,
)
from tests.support import InputTables, assert_rows_equal, collect_rows

ITEM_SCHEMA = {"item_id": "int64", "text": "string", "answer": "string"}


def collect_leak_pairs(leaks):
    return {(row["doc_id"], row["item_id"]) for row in collect_rows(leaks)}


@pytest.mark.parametrize(
    "retrieval",
    [RetrievalConfig(), RetrievalConfig(fit_bytes=50_000, block_bytes=30_000)],
)
def test_flags_copies_and_paraphrases_but_not_clean_texts(spark, retrieval):
    rng = random.Random(12)
    items = [generate_text(rng, rng.randrange(16, 70)) for _ in range(200)]
    copies = [item.upper().replace(" ", "”, ") for item in items[:50]]
    paraphrases = [
        replace_random_words(rng, item, len(item.split()) // 4)
        for item in items[50:150]
    ]
    quotations = [" ".join(item.split()[3:9]) for item in items]
    texts = [
        f"{generate_text(rng, rng.randrange(90))} {part} {generate_text(rng, rng.randrange(90))}"
        for part in copies + paraphrases
    ]
    texts += [
        f"{generate_text(rng, 60_000)} {items[150]}",
        items[151],
        *(f"{generate_text(rng, 150)} {part}" for part in quotations),
    ]
    edge_case_items = [
        (0, items[0]),
        (None, texts[-1]),
        (300, None),
        (301, ""),
        (302, "the greater"),
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    benchmark = make_dataframe(
        spark, [*enumerate(items), *edge_case_items], ITEM_SCHEMA
    )

    leaks = find_leaks(docs, benchmark.drop("answer"), retrieval)
    flagged_ids = {doc_id for doc_id, _ in collect_leak_pairs(leaks)}
    assert collect_leak_pairs(leaks) <= {
        (n, n) for n in range(152)
    } and leaks.count() == len(flagged_ids)
    assert flagged_ids >= {*range(50), 150, 151} and len(flagged_ids) >= 150
    flags = flag_contaminated(docs, leaks).select("doc_id", "contaminated", "item_ids")
    assert_rows_equal(
        flags,
        [
            (n, n in flagged_ids, [n] * (n in flagged_ids))
            for n in by_id(with_edge_case_rows(texts))
        ],
    )


def test_partial_match_requires_answer_or_long_quotation(spark):
    rng = random.Random(13)
    question = [f"term{n}" for n in range(24)]
    partial_match = " ".join(
        word if n % 2 == 0 or n == 1 else "other" for n, word in enumerate(question)
    )
    texts = [
        f"{partial_match} it is forty two",
        f"{partial_match} it is forty one",
        "it is forty two",
    ]
    texts += [
        " ".join(question[2:15]),
        " ".join(question[2:14]),
        *(generate_text(rng, 99) for _ in range(9)),
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        make_dataframe(spark, [(7, " ".join(question), "Forty-two.")], ITEM_SCHEMA),
    )
    assert_rows_equal(
        leaks.drop("cosine"), [(0, 7, 13 / 24, True), (3, 7, 13 / 24, False)]
    )


def test_randomised_svd_retains_nearly_as_much_energy_as_exact_svd(spark):
    rng = random.Random(14)
    topics = [generate_text(rng, 32) for _ in range(5)]
    texts = [replace_random_words(rng, rng.choice(topics), 6) for _ in range(100)]
    weighted_df = documents(spark, enumerate(texts)).select(
        "text", lit(1.0).alias("weight")
    )
    idf = latent.compute_idf(weighted_df)
    passages = latent.split_passages(latent.plain_words(pa.array(texts)))
    counts = np.array(
        [
            np.bincount(row, minlength=len(idf))
            for row in passages.strides.reshape(len(texts), -1)
        ]
    )
    matrix = counts * idf / passages.norms(idf)[:, None]
    projected = (
        passages.total(latent.term_vectors(weighted_df, idf, 5, 1, seed=0))
        / passages.norms(idf)[:, None]
    )
    assert (projected**2).sum() == pytest.approx(
        np.linalg.eigvalsh(matrix @ matrix.T)[-5:].sum(), rel=0.01
    )


def test_latent_space_is_fitted_on_all_texts(spark, monkeypatch):
    rng, fitted_texts = random.Random(17), []
    item, *texts = (generate_text(rng, 40) for _ in range(60))

    def term_vectors_spy(weighted_df, *args):
        fitted_texts.extend(row["text"] for row in collect_rows(weighted_df))
        return latent.term_vectors(weighted_df, *args)

    monkeypatch.setattr("pricewatch.llm.leaks.term_vectors", term_vectors_spy)
    find_leaks(
        documents(spark, enumerate(texts)),
        make_dataframe(spark, [(1, item)], ITEM_SCHEMA),
        RetrievalConfig(fit_bytes=4000),
    )
    assert sorted(fitted_texts) == sorted([item, *texts])


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(15)
    for _ in range(300):
        pattern, text = (rng.choices(range(5), k=rng.randrange(30)) for _ in range(2))
        row = [0] * (len(text) + 1)
        for word in pattern:
            prev_row, row = row, [0]
            for i, text_word in enumerate(text):
                row.append(
                    prev_row[i] + 1
                    if word == text_word
                    else max(row[-1], prev_row[i + 1])
                )
        assert lcs_length(pattern, text) == row[-1]


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    row = (1, generate_text(random.Random(16), 30))
    assert_rows_equal(
        find_leaks(
            documents(spark, [row] * n_docs),
            make_dataframe(spark, [row] * n_items, ITEM_SCHEMA),
        ),
        [],
    )


def test_query_matches_brute_force_search(spark, data_root):
    def normalise_text(row):
        return "".join(filter(str.isalnum, row["text"].casefold()))

    tables = InputTables(data_root / "sf0.01")
    items = {item["item_id"]: normalise_text(item) for item in tables["benchmark"]}
    docs = {doc["doc_id"]: normalise_text(doc) for doc in tables["documents"]}
    expected = [
        (doc_id, [n for n, item in items.items() if item in text])
        for doc_id, text in docs.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows_equal(
        benchmark_leaks(spark, tables.path).select("doc_id", "item_ids"), expected
    )
