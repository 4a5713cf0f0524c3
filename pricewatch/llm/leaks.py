"""Detect verbatim or paraphrased benchmark contamination in a corpus using latent semantic retrieval.

Benchmark items are split into overlapping excerpts. Every document passage is compared with every excerpt by cosine
similarity, estimated in the latent space. A candidate is a leak if the longest common subsequence (LCS) of words covers
most of the excerpt, or half of it when the item's answer appears nearby. The search runs per partition and does not
shuffle the texts.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.llm.arrays import concat_ranges
from pricewatch.llm.corpus import (
    Batches,
    map_text_batches,
    only,
    total_text_bytes,
    texts,
)
from pricewatch.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    split_passages,
    compute_idf,
    plain_words,
    sum_terms,
    build_term_matrix,
    term_vectors,
)
from pricewatch.sources.tables import ensure_min_partitions
from pricewatch.sources.workspace import materialize, self_cleaning

EXCERPT_WORDS = 24
# Number of trailing words to use as the answer when an item has no explicit one.
_ANSWER_WORDS = 4
_MIN_FIT_BYTES = 4 << 20
_COSINE_BATCH_SIZE = 1 << 21
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "overlap": "double",
        "cosine": "double",
        "has_answer": "bool",
    }
)


class RetrievalConfig(NamedTuple):
    """Settings for candidate retrieval.

    The IDF, the SVD and the search cover all texts. The SVD also includes the benchmark items, which together get the
    same weight as the corpus. Each SVD task aggregates about ``fit_bytes`` of text. Items are searched for in blocks
    of about ``block_bytes``.

    A candidate needs at least ``min_cosine`` times the cosine similarity expected of a verbatim copy of the excerpt.
    """

    rank: int = 128
    power_steps: int = 1
    min_cosine: float = 0.4
    fit_bytes: int = 32 << 20
    block_bytes: int = 4 << 20
    seed: int = 0


class LeakThresholds(NamedTuple):
    """Thresholds for confirming a candidate as a leak.

    ``overlap`` is the minimum fraction of an excerpt's words that must match in order. ``words`` is the minimum number
    of matching words, capped at the excerpt length.

    ``answered_overlap`` is sufficient if the answer appears nearby, or if ``quote_words`` consecutive words match.
    Items shorter than ``min_item_words`` are skipped because they are too generic to attribute.
    """

    overlap: float = 0.6
    answered_overlap: float = 0.5
    words: int = 11
    quote_words: int = 13
    min_item_words: int = 8


class _BenchmarkIndex(NamedTuple):
    """Search index holding the latent space and each excerpt's item, words, query vector and cosine threshold."""

    idf: np.ndarray
    vectors: np.ndarray
    excerpts: list[tuple[int, list[int]]]
    queries: np.ndarray
    bars: np.ndarray
    item_ids: list[int]
    item_lengths: list[int]
    answers: list[bytes]


@self_cleaning
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return the best excerpt match per document and leaked item as ``(doc_id, item_id, overlap, cosine, has_answer)``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation. Items
    without an id or text are skipped, and duplicate items are reported once. Empty documents never match, and long
    ones are not truncated. See ``corpus.texts`` for null and duplicate handling in ``docs``.
    """
    texts_df = ensure_min_partitions(texts(docs))
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text", f"coalesce({answer_expr}, '') AS answer"
    ).dropna()
    items = materialize(items.distinct())
    n_blocks = max(-(-total_text_bytes(items) // retrieval.block_bytes), 1)

    idf = compute_idf(texts_df)
    corpus_bytes = total_text_bytes(texts_df)

    sc, leak_dfs = docs.sparkSession.sparkContext, []
    for block_idx in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        )
        train_df = _build_weighted_texts(
            texts_df, corpus_bytes, block, retrieval.fit_bytes
        )
        vectors = term_vectors(
            train_df, idf, retrieval.rank, retrieval.power_steps, retrieval.seed
        )
        broadcast_index = sc.broadcast(
            tuple(_index(block.toArrow(), idf, vectors, retrieval, evidence))
        )
        search = partial(_search_batches, broadcast_index, evidence)
        leak_dfs.append(
            materialize(
                map_text_batches(
                    texts_df,
                    search,
                    from_arrow_schema(_LEAK_SCHEMA),
                    portion_bytes=1 << 18,
                )
            )
        )
        broadcast_index.destroy()
    best_match = F.max(struct("overlap", "cosine", "has_answer")).alias("best")
    return (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, overlap)`` per document, with its maximum leak overlap or 0 if none."""
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        collect_list("item_id").alias("items"), F.max("overlap").alias("most")
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "sort_array(coalesce(items, array())) AS item_ids",
            "coalesce(most, 0) AS overlap",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Filter ``docs`` to the documents that contain no benchmark item, keeping all columns."""
    return only(
        docs,
        flag_contaminated(docs, find_leaks(docs, benchmark)).where("NOT contaminated"),
    )


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm with one bit per pattern word (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in filter(match_masks.__contains__, text):
        matched = unmatched & match_masks[word]
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(pattern) - unmatched.bit_count()


def _build_weighted_texts(
    texts_df: DataFrame, corpus_bytes: int, items: DataFrame, task_bytes: int
) -> DataFrame:
    """Union the corpus and the benchmark items into ``(text, weight)`` rows.

    The result is coalesced based on its size, because each task adds a full matrix to the shuffle.
    """
    item_bytes = total_text_bytes(items)
    weighted_df = texts_df.select("text", lit(1.0).alias("weight")).union(
        items.select("text", lit(max(corpus_bytes, 1) / max(item_bytes, 1)))
    )
    total_bytes = corpus_bytes + item_bytes
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    return weighted_df.coalesce(
        max(
            total_bytes // task_bytes + 1,
            min(total_bytes // _MIN_FIT_BYTES + 1, parallelism),
        )
    )


def _index(
    items: pa.Table,
    idf: np.ndarray,
    vectors: np.ndarray,
    retrieval: RetrievalConfig,
    evidence: LeakThresholds,
) -> _BenchmarkIndex:
    item_tokens, answer_tokens = (
        np.split(words.hashes, words.bounds[1:])[:-1]
        for words in map(plain_words, (items["text"], items["answer"]))
    )
    excerpts = [
        (item_idx, tokens[start : start + EXCERPT_WORDS].tolist())
        for item_idx, tokens in enumerate(item_tokens)
        if len(tokens) >= evidence.min_item_words
        for start in (
            *range(0, len(tokens) - EXCERPT_WORDS, EXCERPT_WORDS // 2),
            max(len(tokens) - EXCERPT_WORDS, 0),
        )
    ]
    lengths = np.array([len(words) for _, words in excerpts], np.int64)
    hashes = np.array([word for _, words in excerpts for word in words], np.uint64)
    terms = build_term_matrix(
        hashes,
        concat_ranges(np.arange(len(excerpts)) * EXCERPT_WORDS, lengths),
        (len(excerpts), EXCERPT_WORDS),
    )
    embeddings = sum_terms(terms, vectors)
    norms = np.sqrt(sum_terms(terms, idf * idf))
    # Scale queries so that an excerpt's self-similarity is 1, regardless of how much the projection preserves.
    queries = (
        embeddings
        * (norms / np.maximum((embeddings * embeddings).sum(axis=1), 1e-9))[:, None]
    )
    # A verbatim copy fills only part of a passage; assume the remaining words have average weight.
    padding_sq_norms = (PASSAGE_WORDS - lengths) * (
        norms @ norms / max(lengths.sum(), 1)
    )
    thresholds = (
        retrieval.min_cosine * norms / np.sqrt(norms * norms + padding_sq_norms)
    ).astype(np.float32)
    answers = [
        (answer if len(answer) else tokens[-_ANSWER_WORDS:]).tobytes()
        for tokens, answer in zip(item_tokens, answer_tokens)
    ]
    return _BenchmarkIndex(
        idf,
        vectors,
        excerpts,
        queries,
        thresholds,
        items["item_id"].to_pylist(),
        [*map(len, item_tokens)],
        answers,
    )


def _search_batches(
    shared: Broadcast, evidence: LeakThresholds, portions: Batches
) -> Batches:
    index = _BenchmarkIndex(*shared.value)
    for batch in portions:
        words = plain_words(batch["text"])
        passages = split_passages(words)
        best_matches: dict[tuple[int, int], tuple] = {}
        for passage_idx, excerpt_idx, cosine in _find_candidates(index, passages):
            text_idx, (item_idx, excerpt) = (
                passages.owners[passage_idx],
                index.excerpts[excerpt_idx],
            )
            text = words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            start = passages.starts[passage_idx] - words.bounds[text_idx]
            context = _get_context_window(text, start, EXCERPT_WORDS).tolist()
            if overlap := _compute_overlap(excerpt, context, evidence):
                margin = (
                    index.item_lengths[item_idx]
                    + len(index.answers[item_idx]) // text.itemsize
                    + EXCERPT_WORDS
                )
                has_answer = (
                    index.answers[item_idx]
                    in _get_context_window(text, start, margin).tobytes()
                )
                if (
                    has_answer
                    or overlap >= evidence.overlap
                    or _contains_quote(excerpt, context, evidence.quote_words)
                ):
                    key = batch["doc_id"][text_idx].as_py(), index.item_ids[item_idx]
                    best_matches[key] = max(
                        best_matches.get(key, ()),
                        (overlap, min(round(cosine, 3), 1.0), has_answer),
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(
                [key + metrics for key, metrics in best_matches.items()],
                pa.struct(_LEAK_SCHEMA),
            )
        )


def _find_candidates(
    index: _BenchmarkIndex, passages: Passages
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(passage_idx, excerpt_idx, cosine)`` for each pair that meets the excerpt's similarity threshold."""
    embeddings = passages.total(index.vectors)
    embeddings /= passages.norms(index.idf)[:, None]
    chunk_size = max(_COSINE_BATCH_SIZE // max(len(index.bars), 1), 1)
    for offset in range(0, len(embeddings), chunk_size):
        cosines = embeddings[offset : offset + chunk_size] @ index.queries.T
        rows, cols = np.unravel_index(
            np.flatnonzero(cosines >= index.bars), cosines.shape
        )
        yield from zip(
            (rows + offset).tolist(), cols.tolist(), cosines[rows, cols].tolist()
        )


def _get_context_window(text: np.ndarray, start: int, margin: int) -> np.ndarray:
    return text[max(start - margin, 0) : start + PASSAGE_WORDS + margin]


def _compute_overlap(
    excerpt: list[int], context: list[int], evidence: LeakThresholds
) -> float:
    """Return the largest fraction of the excerpt matched in a window 1.5 times its length, or 0 if below threshold."""
    min_lcs = max(
        math.ceil(evidence.answered_overlap * len(excerpt)),
        min(evidence.words, len(excerpt)),
    )
    upper_bound = lcs_length(excerpt, context)
    if upper_bound < min_lcs:
        return 0.0
    window_size, best_lcs = len(excerpt) * 3 // 2, 0
    for start in (start for start, word in enumerate(context) if word in excerpt):
        best_lcs = max(
            best_lcs, lcs_length(excerpt, context[start : start + window_size])
        )
        if best_lcs == upper_bound:
            break
    return best_lcs / len(excerpt) if best_lcs >= min_lcs else 0.0


def _contains_quote(excerpt: list[int], context: list[int], length: int) -> bool:
    return any(
        lcs_length(excerpt, context[i : i + length]) == length
        for i in range(len(context))
    )
