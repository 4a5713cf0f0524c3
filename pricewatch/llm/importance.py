"""Data selection with importance resampling (DSIR; Xie et al., 2023).

Two generative models over hashed n-grams are fitted, one on a target set of high-quality documents and one on the full
raw corpus. A document's importance weight is its likelihood ratio under the two, and Gumbel top-k samples documents by
weight without replacement.

A few insults barely affect the weight of a well-written text, so a second likelihood ratio, of toxic to non-toxic
examples, determines which documents are eligible for sampling.
"""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    log,
    when,
    xxhash64,
)

from pricewatch.llm.arrays import find_run_starts, sum_text_batch_arrays
from pricewatch.llm.corpus import (
    Batches,
    map_text_batches,
    only,
    texts,
    uniform_by_id,
    to_utf8_bytes,
)
from pricewatch.llm.ordering import with_exclusive_prefix_sum
from pricewatch.llm.words import (
    WHITE_SPACE,
    build_byte_table,
    mix64,
    split_words,
    stems,
)
from pricewatch.operators.sequences import GroupOrder, lead_value, sum_before
from pricewatch.sources.tables import ensure_min_partitions
from pricewatch.sources.workspace import materialize, self_cleaning

_WORD_BYTES = build_byte_table(WHITE_SPACE, lower=False)
_TERM_BYTES = build_byte_table(WHITE_SPACE + punctuation.encode(), lower=True)
_STEM_BYTES = 6
# Maximum number of labels to broadcast; larger label sets use a shuffle join.
_BROADCAST_LABELS = 1_000_000
# Word-shape lookup table: lowercase letters map to "a", uppercase to "A" and digits to "0". Non-ASCII bytes map to "a".
_SHAPES = np.frombuffer(
    bytes.maketrans(
        bytes(range(128, 256)) + (ascii_lowercase + ascii_uppercase + digits).encode(),
        b"a" * (128 + 26) + b"A" * 26 + b"0" * 10,
    ),
    np.uint8,
).astype(np.uint64)


class ResamplingConfig(NamedTuple):
    """Settings for importance resampling and toxicity scoring.

    ``smoothing`` shrinks the target model towards the raw model, which limits the influence of rare n-grams.

    The score is the log weight per word, with ``neutral_words`` added to the word count so that a few words cannot get
    a text rejected. Scores are divided by ``temperature`` for sampling.

    Toxicity is the sum of the log ratios of at least ``min_toxic_ratio``, divided by the square root of the length so
    that chance matches do not flag a long text. These ratios use a pseudocount of one plus ``toxic_smoothing`` times
    the number of toxic examples, which suppresses rare words from a heavily duplicated example.
    """

    buckets: int = 1 << 18
    smoothing: float = 5.0
    neutral_words: int = 10
    temperature: float = 0.02
    min_toxic_ratio: float = 1.5
    toxic_smoothing: float = 0.002
    seed: int = 0


@self_cleaning
def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    count: int | None = None,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Score and sample documents, returning ``(doc_id, n_words, log_weight, score, toxicity, is_toxic, kept)`` for each.

    ``labels`` has ``doc_id``, ``quality`` and optionally ``toxic``; both labels are 0 or 1. The models are trained on
    75% of the labels, and the rest are held out to tune the thresholds. A label with only one class in the held-out set
    rejects nothing. ``count`` non-toxic documents are sampled; it defaults to the number scoring above the threshold.
    Null labels are ignored, and conflicting labels resolve to the worse one. A text without words has a null score and
    is never sampled. Texts are never truncated. See ``corpus.texts`` for null and duplicate handling.
    """
    doc_labels = _prepare_labels(labels, resampling.seed)
    if doc_labels.count() <= _BROADCAST_LABELS:
        doc_labels = broadcast(doc_labels)
    train_flags = doc_labels.selectExpr(
        "doc_id", "good AND fitted AS in_target", "if(fitted, toxic, NULL) AS toxic"
    )
    weights = materialize(
        importance_weights(
            ensure_min_partitions(texts(docs)).join(train_flags, "doc_id", "left"),
            resampling,
        )
    )
    labelled = weights.filter("score IS NOT NULL").join(doc_labels, "doc_id")

    toxicity_threshold = -_boundary(
        labelled.filter("NOT fitted").selectExpr("-toxicity", "NOT toxic")
    )
    weights = weights.withColumn("is_toxic", col("toxicity") > toxicity_threshold)
    eligible = ~col("is_toxic")
    if count is None:
        score_threshold = _boundary(
            labelled.filter("NOT (good AND fitted)").select("score", "good")
        )
        count = weights.filter(eligible & (col("score") > score_threshold)).count()
    return gumbel_top_k(
        weights, count, resampling.temperature, resampling.seed, eligible
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Filter ``docs`` to the documents sampled by ``select_by_quality``, keeping all columns."""
    return only(
        docs, select_by_quality(docs, labels, resampling=resampling).filter("kept")
    )


def importance_weights(
    rows: DataFrame, resampling: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Compute ``(doc_id, n_words, log_weight, score, toxicity)`` from ``(doc_id, text, in_target, toxic)``.

    The input is scanned twice. ``toxic`` is null for documents that are not toxicity training examples.
    """
    buckets = resampling.buckets

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros((4, buckets + 1), np.int64)
        for batch in batches:
            features, n_words = _hash_ngram_features(batch["text"], buckets)
            features += (buckets + 1) * np.repeat(
                batch["in_target"].to_numpy(zero_copy_only=False), n_words
            )
            np.add.at(counts.ravel(), features.ravel(), 1)
            for frequencies, toxic in zip(counts[2:], (False, True)):
                _update_document_frequencies(
                    frequencies, batch["text"].filter(pc.equal(batch["toxic"], toxic))
                )
        return counts

    train_df = rows.selectExpr("text", "in_target IS TRUE AS in_target", "toxic")
    non_target, target, non_toxic, toxic = sum_text_batch_arrays(
        train_df, count_features, (4, buckets + 1), np.int64
    )
    ratios = _log_ratios(
        target, non_target + target, resampling.smoothing
    ), _toxic_log_ratios(toxic, non_toxic, resampling)
    broadcast_ratios = rows.sparkSession.sparkContext.broadcast(ratios)

    def score_batches(batches: Batches) -> Batches:
        target_ratios, toxic_ratios = broadcast_ratios.value
        for batch in batches:
            features, n_words = _hash_ngram_features(batch["text"], buckets)
            terms, n_terms = _hash_term_features(batch["text"], buckets)
            weights = _sum_by_text(target_ratios[features], n_words)
            toxicity = _sum_by_text(toxic_ratios[terms], n_terms) / np.sqrt(
                n_terms + resampling.neutral_words
            ).clip(1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "log_weight": weights,
                    "toxicity": toxicity,
                }
            )

    schema = "doc_id bigint, n_words bigint, log_weight double, toxicity double"
    weights_df = map_text_batches(rows.select("doc_id", "text"), score_batches, schema)
    per_word_score = when(
        col("n_words") > 0,
        col("log_weight") / (col("n_words") + resampling.neutral_words),
    )
    return weights_df.select(
        "doc_id", "n_words", "log_weight", per_word_score.alias("score"), "toxicity"
    )


def gumbel_top_k(
    scored: DataFrame,
    count: int,
    temperature: float = 1.0,
    seed: int = 0,
    eligible: Column | bool = True,
) -> DataFrame:
    """Add a ``kept`` flag for ``count`` eligible rows sampled without replacement, weighted by exp(score / temperature).

    The noise is a hash of ``doc_id``, so task retries are deterministic. Ties go to the smaller id.
    """
    noise = -log(-log(uniform_by_id(f"gumbel {seed}")))
    keyed = scored.withColumn(
        "_key", when(lit(eligible), col("score") / temperature + noise)
    )
    ranked = with_exclusive_prefix_sum(
        keyed, "_rank", lit(1), [desc_nulls_last("_key"), "doc_id"]
    )
    return ranked.withColumn(
        "kept", (col("_rank") < count) & col("_key").isNotNull()
    ).drop("_key", "_rank")


def _prepare_labels(labels: DataFrame, seed: int) -> DataFrame:
    """Return ``(doc_id, good, toxic, fitted)`` per labelled document; ``fitted`` is false for the held-out split.

    The result is not materialized, so Spark knows that ids are unique and can skip a left join whose columns are unused.
    """
    toxic = col("toxic") if "toxic" in labels.columns else lit(None).cast("int")
    doc_labels = labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good"), (F.max(toxic) > 0).alias("toxic")
    )
    valid_labels = doc_labels.filter(
        "doc_id IS NOT NULL AND coalesce(good, toxic) IS NOT NULL"
    )
    return valid_labels.withColumn("fitted", xxhash64("doc_id", lit(seed)) % 4 != 0)


def _hash_ngram_features(
    column: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return three hashed features per word, and the word count of each text.

    The features are the unigram, the bigram with the previous word, and the word shapes of that bigram. Shape features
    generalize patterns such as all caps, symbols and repeated words to unseen vocabulary.
    """
    words = split_words(to_utf8_bytes(column), _WORD_BYTES)
    n_words = np.diff(words.bounds)
    shapes = (
        _SHAPES[words.data[words.starts]] << 8 | _SHAPES[words.data[words.ends - 1]]
    )
    prev_hashes = np.roll(words.hashes, 1)
    prev_shapes = np.roll(shapes, 1)
    text_starts = words.bounds[:-1][n_words > 0]
    prev_hashes[text_starts] = prev_shapes[text_starts] = 0
    shape_bigrams = prev_shapes << 17 | shapes << 1 | (prev_hashes == words.hashes)
    return (
        _to_buckets(
            [words.hashes, mix64(prev_hashes + 1) + words.hashes, shape_bigrams],
            buckets,
        ),
        n_words,
    )


def _hash_term_features(
    column: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two hashed features per word, ignoring case and punctuation, and the word count of each text.

    The features are the word and its stem, which generalizes to other inflections.
    """
    words = split_words(to_utf8_bytes(column), _TERM_BYTES)
    return _to_buckets([words.hashes, stems(words, _STEM_BYTES)], buckets), np.diff(
        words.bounds
    )


def _to_buckets(hashes: list[np.ndarray], buckets: int) -> np.ndarray:
    return ((mix64(np.stack(hashes)) >> 32) * buckets >> 32).view(np.int64)


def _update_document_frequencies(frequencies: np.ndarray, column: pa.Array) -> None:
    """Update the per-bucket document frequencies in place; the last element holds the total document count."""
    buckets = len(frequencies) - 1
    terms, n_terms = _hash_term_features(column, buckets)
    doc_term_keys = np.sort(
        terms + np.repeat(np.arange(len(column)) * buckets, n_terms), axis=None
    )
    np.add.at(frequencies, doc_term_keys[find_run_starts(doc_term_keys)] % buckets, 1)
    frequencies[-1] += len(column)


def _log_ratios(
    counts: np.ndarray, background: np.ndarray, smoothing: float
) -> np.ndarray:
    expected = background * (counts.sum() / max(background.sum(), 1))
    return np.log((counts + smoothing) / (expected + smoothing))


def _toxic_log_ratios(
    toxic: np.ndarray, non_toxic: np.ndarray, resampling: ResamplingConfig
) -> np.ndarray:
    """Return the toxic to non-toxic log ratio per bucket, or 0 where it is below ``min_toxic_ratio``.

    Both count arrays come from ``_update_document_frequencies``.
    """
    ratios = _log_ratios(
        toxic[:-1], non_toxic[:-1], 1 + resampling.toxic_smoothing * toxic[-1]
    )
    return np.where(ratios >= resampling.min_toxic_ratio, ratios, 0)


def _sum_by_text(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    return np.bincount(text_indices, values.sum(axis=0), len(n_words)).astype(float)


def _boundary(held_out: DataFrame) -> float:
    """Return the decision threshold that misclassifies the fewest ``(score, good)`` rows.

    The threshold is the midpoint between two adjacent scores; ties go to the widest margin.
    """
    by_score = held_out.toDF("score", "good").dropna().groupBy("score")
    counts = by_score.agg(
        count_if("good").alias("n_good"), expr("sum(if(good, -1, 1)) AS gain")
    )
    counts = materialize(counts.withColumn("group", lit(0)))
    ranked = GroupOrder(counts, ["group"], ["score"]).scan(
        counts, before=sum_before(col("gain")), above=lead_value("score")
    )
    # A threshold lies between two rows, so the last row is never below it.
    candidates = ranked.selectExpr(
        "n_good",
        "before + gain - int(above IS NULL) AS gain",
        "score",
        "coalesce(above, score) AS above",
    )
    n_good, best = candidates.selectExpr(
        "sum(n_good)", "max((gain, above - score, (score + above) / 2 AS middle))"
    ).first()
    return best["middle"] if n_good and best["gain"] > 0 else -np.inf
