"""Tests for importance resampling: held-out accuracy and sampling distribution. Junk and toxic texts are synthetic."""

import math
import random
from itertools import accumulate, pairwise
from unittest import mock

import pytest

from pricewatch.llm import importance
from pricewatch.llm.corpus import read
from pricewatch.llm.importance import gumbel_top_k, select_by_quality
from pricewatch.operators.sequences import ROWS_PER_SLICE_SETTING
from pricewatch.sources.workspace import settings
from tests.llm.samples import (
    by_id,
    documents,
    make_dataframe,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, plans_written, collect_rows

LABEL_SCHEMA = {"doc_id": "int64", "quality": "int64"}


def kept_ids(selection):
    return {row["doc_id"] for row in collect_rows(selection) if row["kept"]}


@pytest.fixture(scope="module")
def rows():
    """Return high-quality documents (IDs 0-199), three kinds of junk documents and edge-case rows."""
    rng = random.Random(11)
    good = [
        generate_text(rng, size)
        for size in [3, 60_000, *(rng.randrange(20, 200) for _ in range(198))]
    ]
    corruptions = [
        str.upper,
        lambda word: f"{word}$$$",
        lambda word: " ".join([word] * 5),
    ]
    return with_edge_case_rows(
        [
            *good,
            *(
                " ".join(map(corrupt, generate_text(rng, 300).split()))
                for corrupt in corruptions * 20
            ),
        ]
    )


def test_accuracy_on_held_out_labels(spark, data_root):
    docs, labels = (
        read(spark, str(data_root / "sf0.01"), table).drop("toxic")
        for table in ("documents", "labels")
    )
    test_df = select_by_quality(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        test_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, data_root):
    docs, labels = (
        read(spark, str(data_root / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    test_df = select_by_quality(docs, labels.filter("doc_id % 5 > 0")).join(
        labels.filter("doc_id % 5 = 0"), "doc_id"
    )
    kinds = test_df.selectExpr(
        "if(toxic = 1, 'toxic', if(quality = 1, 'clean', 'junk')) AS kind",
        "int(kept) AS kept",
    )
    keep_rates = dict(kinds.groupBy("kind").avg("kept").collect())
    assert (
        keep_rates["clean"] >= 0.99
        and keep_rates["junk"] <= 0.1
        and keep_rates["toxic"] <= 0.1
    )


def test_detects_toxic_words_regardless_of_suffix_case_and_punctuation(spark):
    def generate_toxic_text(suffix):
        words = [
            *generate_text(rng, 100).split(),
            *(rng.choice(["grumbl", "snarfl"]) + suffix for _ in range(4)),
        ]
        return " ".join(rng.sample(words, len(words)))

    rng = random.Random(12)
    texts = [
        *(generate_text(rng, 100) for _ in range(200)),
        *(generate_toxic_text(rng.choice("aeiouy")) for _ in range(40)),
    ]
    texts += [
        generate_toxic_text("ers!").replace(" grumbl", " Grumbl"),
        generate_text(rng, 60_000),
        generate_text(rng, 100),
    ]
    labels = [
        *((n, 1 if n % 2 else None, int(n >= 200)) for n in range(240)),
        (201, 1, 0),
        (3, 1, None),
        (None, 1, 1),
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    labels = make_dataframe(spark, labels, LABEL_SCHEMA | {"toxic": "int64"})
    selection = select_by_quality(docs, labels, count=1000)
    assert_rows_equal(
        selection.filter("is_toxic").select("doc_id"), [(n,) for n in range(200, 241)]
    )
    assert kept_ids(selection) == {-4, *range(200), 241, 242}


def test_keeps_unlabelled_prose_and_drops_junk_and_empty_texts(spark, rows):
    labels = [
        *((n, int(n < 200)) for n in range(2, 260, 2)),
        (2, 1),
        (None, 1),
        (5, None),
        (200, 1),
        (999, 0),
    ]
    selection = select_by_quality(
        documents(spark, rows), make_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert sorted(row["doc_id"] for row in collect_rows(selection)) == list(by_id(rows))
    assert kept_ids(selection) == {-4, *range(200)}
    assert_rows_equal(
        selection.filter("score IS NULL"),
        [(n, 0, 0.0, None, 0.0, False, False) for n in (-1, -2, -3)],
    )


def test_without_labels_keeps_all_non_empty_texts_unless_count_is_set(spark, rows):
    docs = documents(spark, rows)
    no_labels = make_dataframe(spark, [], LABEL_SCHEMA)
    assert kept_ids(select_by_quality(docs, no_labels)) == {-4, *range(260)}
    assert len(kept_ids(select_by_quality(docs, no_labels, count=17))) == 17


def test_sample_has_exact_size_and_is_weighted_and_deterministic(spark):
    scored = spark.range(40_000).selectExpr(
        "id AS doc_id", f"id % 2 * {math.log(3)}D AS score"
    )
    sampled_ids = kept_ids(gumbel_top_k(scored, 1000))
    assert len(sampled_ids) == 1000 and sum(
        doc_id % 2 for doc_id in sampled_ids
    ) == pytest.approx(750, abs=45)
    assert (
        kept_ids(gumbel_top_k(scored.repartition(3), 1000))
        == sampled_ids
        != kept_ids(gumbel_top_k(scored, 1000, seed=1))
    )


def test_empty_table(spark):
    assert_rows_equal(
        select_by_quality(
            documents(spark, []), make_dataframe(spark, [(1, 1)], LABEL_SCHEMA)
        ),
        [],
    )


def test_large_table_uses_every_label_for_training_or_threshold_tuning(spark):
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 1, 'plain words', '$$$ !!!') AS text"
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality", "0 AS toxic")
    with mock.patch.object(
        importance, "importance_weights", wraps=importance.importance_weights
    ) as weights_spy:
        held_out_counts = []
        original_boundary = importance._boundary
        with mock.patch.object(
            importance,
            "_boundary",
            lambda df: held_out_counts.append(df.count()) or original_boundary(df),
        ):
            selection = select_by_quality(docs, labels)
    assert (
        weights_spy.call_args.args[0].filter("toxic IS NOT NULL").count()
        + held_out_counts[0]
        == 120_000
    )
    assert_rows_equal(
        selection.filter("kept").selectExpr("count(*)", "min(doc_id % 2)"),
        [(60_000, 1)],
    )


def test_labels_over_broadcast_limit_give_same_selection_without_join_in_scoring(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(importance, "_BROADCAST_LABELS", 10)
    labels = make_dataframe(
        spark, [(n, int(n < 200)) for n in range(2, 260, 2)], LABEL_SCHEMA
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), plans_written() as plans:
        selection = select_by_quality(documents(spark, rows), labels)
    assert kept_ids(selection) == {-4, *range(200)}
    assert ["Join" in plan for plan in plans if "MapInArrow" in plan] == [False]


@pytest.mark.parametrize("top", [[(99.0, True)], [(99.0, False)] * 200])
def test_boundary_is_optimal_threshold_across_slices(spark, top):
    rng = random.Random(13)
    scores = [float(rng.randrange(80)) for _ in range(150)]
    held_out = sorted(
        [*((score, rng.random() < score / 80) for score in scores), *top],
        key=lambda row: (row[0], not row[1]),
    )
    gains = accumulate(-1 if is_good else 1 for _, is_good in held_out)
    splits = [
        (gain, high - low, (low + high) / 2)
        for gain, ((low, _), (high, _)) in zip(gains, pairwise(held_out))
    ]
    with settings(spark, {ROWS_PER_SLICE_SETTING: "16"}):
        assert (
            importance._boundary(
                make_dataframe(spark, held_out, {"score": "double", "good": "bool"})
            )
            == max(splits)[2]
        )
