"""Latent semantic analysis of short passages, using hashed TF-IDF vectors and randomised SVD (Halko et al., 2011).

Each text is split into 16-word strides, and a passage is two adjacent strides. Terms are deduplicated per stride, so
repeated words do not form a topic. A stride is a row of term ids, padded with ``NO_TERM``, which has zero weight.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricewatch.llm.arrays import (
    group_indices_by_destination,
    concat_ranges,
    sum_text_batch_arrays,
)
from pricewatch.llm.corpus import Batches, to_utf8_bytes
from pricewatch.llm.words import Words, build_byte_table, split_words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
_TERM_BITS = 14
NO_TERM = 1 << _TERM_BITS

_WORD_BYTES = build_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)
# Unicode ranges for Latin-1, general and CJK punctuation.
_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_OVERSAMPLING = 8


class Passages(NamedTuple):
    """A batch of overlapping passages.

    Passage i spans strides ``firsts[i]`` and ``firsts[i] + 1``, starts at word ``starts[i]`` of the batch and belongs
    to text ``owners[i]``.
    """

    strides: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    def total(self, table: np.ndarray) -> np.ndarray:
        """Sum the ``table`` entries for the terms of each passage."""
        stride_sums = sum_terms(self.strides, table)
        return stride_sums[self.firsts] + stride_sums[self.firsts + 1]

    def add_to_terms(self, table: np.ndarray, values: np.ndarray) -> None:
        """Scatter-add each passage's values to the ``table`` entries for its terms; the transpose of ``total``."""
        stride_values = np.zeros((len(self.strides), values.shape[1]), values.dtype)
        stride_values[self.firsts] = values
        stride_values[1:] += stride_values[:-1]
        terms = self.strides.ravel().astype(np.uint16)
        stride_indices = np.argsort(terms, kind="stable") // STRIDE
        counts = np.bincount(terms, minlength=NO_TERM)[:NO_TERM]
        offsets = np.cumsum(counts) - counts
        # Group terms by frequency so that their stride indices form a matrix and the sum can be vectorized.
        for count, term_ids in group_indices_by_destination(counts):
            if count:
                table[term_ids] += sum_terms(
                    stride_indices[offsets[term_ids, None] + np.arange(count)],
                    stride_values,
                )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, treating its two strides as orthogonal."""
        return np.sqrt(self.total(idf * idf))


def plain_words(column: pa.Array) -> Words:
    """Tokenize texts into lowercase words, dropping punctuation."""
    return split_words(
        to_utf8_bytes(
            pc.replace_substring_regex(pc.utf8_lower(column), _PUNCTUATION, " ")
        ),
        _WORD_BYTES,
    )


def build_term_matrix(
    hashes: np.ndarray, flat_indices: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a padded matrix with the words' term ids at ``flat_indices``, then sort and deduplicate each row."""
    matrix = np.full(shape, NO_TERM, np.int32)
    matrix.ravel()[flat_indices] = hashes >> 64 - _TERM_BITS
    matrix.sort(axis=1)
    matrix[:, 1:][matrix[:, 1:] == matrix[:, :-1]] = NO_TERM
    return matrix


def sum_terms(term_ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum the ``table`` entries for each row of term ids, in chunks that fit in the CPU cache."""
    chunk_size = max((1 << 17) // (term_ids.shape[1] * table[0].size), 1)
    chunk_sums = [
        table.take(term_ids[i : i + chunk_size].T, axis=0).sum(axis=0)
        for i in range(0, len(term_ids), chunk_size)
    ]
    return np.concatenate([table[:0], *chunk_sums])


def split_passages(words: Words) -> Passages:
    """Split full texts into overlapping passages. A short text yields one passage, and a text without words none."""
    n_words = np.diff(words.bounds)
    n_strides = np.maximum(-(-n_words // STRIDE), 2)
    stride_offsets = np.cumsum(n_strides) - n_strides
    strides = build_term_matrix(
        words.hashes,
        concat_ranges(stride_offsets * STRIDE, n_words),
        (n_strides.sum(), STRIDE),
    )
    n_passages = (n_strides - 1) * (n_words > 0)
    first_strides = concat_ranges(stride_offsets, n_passages)
    text_indices = np.repeat(np.arange(len(n_words)), n_passages)
    return Passages(
        strides,
        first_strides,
        text_indices,
        words.bounds[text_indices]
        + (first_strides - stride_offsets[text_indices]) * STRIDE,
    )


def compute_idf(df: DataFrame) -> np.ndarray:
    """Compute the IDF of every term over all texts, treating each stride as a document."""

    def count_terms(batches: Batches) -> np.ndarray:
        counts = np.zeros(NO_TERM + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                split_passages(plain_words(batch["text"])).strides.ravel(),
                minlength=NO_TERM + 1,
            )
        return counts

    counts = sum_text_batch_arrays(
        df.select("text"), count_terms, (NO_TERM + 1,), np.int64
    )
    idf = np.log((counts.sum() / STRIDE + 2) / (counts + 1)).astype(np.float32)
    idf[NO_TERM] = 0
    return idf


def term_vectors(
    weighted_df: DataFrame, idf: np.ndarray, rank: int, power_steps: int, seed: int
) -> np.ndarray:
    """Fit term embeddings on ``(text, weight)`` rows. A passage's latent vector is the sum of its term embeddings.

    The embeddings are the IDF times the top right singular vectors of A, which has one L2-normalized row per passage,
    scaled by the square root of its weight. A stays on the executors; only term-by-rank matrices are transferred.
    The texts are scanned once per power iteration and once more for ``A.T @ Q``, where Q is an orthonormal basis of
    A's sketch.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (NO_TERM + 1, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_steps):
        basis = _orthonormalize(_multiply_by_gram_matrix(weighted_df, idf, basis))
    product = _multiply_by_gram_matrix(weighted_df, idf, basis)
    projected = product @ _whitening_matrix(basis.T @ product)
    return idf[:, None] * _orthonormalize(projected)[:, ::-1][:, :rank]


def _multiply_by_gram_matrix(
    weighted_df: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` in one pass over the texts."""
    broadcast_basis = weighted_df.sparkSession.sparkContext.broadcast(
        idf[:, None] * basis
    )

    def multiply(batches: Batches) -> np.ndarray:
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            passages = split_passages(plain_words(batch["text"]))
            scales = (
                batch["weight"].to_numpy()[passages.owners] / passages.norms(idf) ** 2
            )
            projections = passages.total(broadcast_basis.value)
            projections *= scales[:, None].astype(np.float32)
            passages.add_to_terms(product, projections)
        return product

    product = sum_text_batch_arrays(weighted_df, multiply, basis.shape, np.float32)
    broadcast_basis.destroy()
    product *= idf[:, None]
    return product


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the left singular vectors by ascending singular value, zeroing those with negligible singular values."""
    return matrix @ _whitening_matrix(matrix.T @ matrix)


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes columns with the given Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    above_tolerance = eigenvalues > eigenvalues[-1] * 1e-6
    scales = np.where(above_tolerance, eigenvalues, np.inf) ** -0.5
    return (eigenvectors * scales).astype(np.float32)
