"""b-bit MinHash over word shingles (Li and König, 2010), with exact Jaccard verification of candidate pairs."""

import math
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import xxhash

from pricewatch.llm.arrays import find_run_starts, connected_components
from pricewatch.llm.words import (
    WHITE_SPACE,
    build_byte_table,
    mix64,
    rolling_hash,
    split_words,
)

_WORD_BYTES = build_byte_table(WHITE_SPACE, lower=True)


class MinHashConfig(NamedTuple):
    """MinHash LSH settings. Two texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    Each shingle has ``shingle_words`` words. The band count and the estimate cutoff are derived from ``miss``, the
    false negative rate allowed in each of those two steps for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    bits: int = 2
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1

    @property
    def minima(self) -> int:
        """Number of MinHash values needed for all bands, rounded up so each bit plane fills whole 64-bit words."""
        return -(-self.bands * self.band_rows // 64) * 64

    def corrected(self, num_mismatches: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from the number of mismatched MinHash values, correcting for random b-bit collisions."""
        return 1 - num_mismatches / self.minima / (1 - 2.0**-self.bits)

    def cutoff(self) -> float:
        """Return the estimated similarity below which a pair can be discarded without exact verification."""
        n = self.minima
        p = (1 - self.threshold) * (1 - 2.0**-self.bits)
        pmf = accumulate(
            range(n),
            lambda prev, k: prev * (n - k) / (k + 1) * p / (1 - p),
            initial=(1 - p) ** n,
        )
        return self.corrected(
            next(
                (k for k, cdf in enumerate(accumulate(pmf)) if cdf >= 1 - self.miss), n
            )
        )


def build_shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_size`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(texts, _WORD_BYTES)
    shingles = mix64(rolling_hash(words.hashes, shingle_size))
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        else:
            shingle_sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(words.hashes[start:end])] * (end > start),
                    np.uint64,
                )
            )
    return shingle_sets


def compute_sketches(
    shingle_sets: list[np.ndarray], similarity: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's LSH band keys and signature (the low bits of its MinHash values, packed by bit plane)."""
    sizes = np.array([max(len(shingles), 1) for shingles in shingle_sets])
    values = (
        np.concatenate(
            [
                shingles if len(shingles) else np.zeros(1, np.uint64)
                for shingles in shingle_sets
            ]
        ).astype(np.uint32)
        | 1
    )
    seeds = mix64(np.arange(1, similarity.minima + 1, dtype=np.uint64))
    starts = np.cumsum(sizes) - sizes
    raw_minhashes = [
        np.minimum.reduceat(values * factor, starts)
        for factor in seeds.astype(np.uint32) | 1
    ]
    minhashes = mix64(np.stack(raw_minhashes, axis=1) + seeds)
    banded = minhashes[:, : similarity.bands * similarity.band_rows].reshape(
        len(shingle_sets), similarity.bands, -1
    )
    bit_planes = [
        np.packbits((minhashes >> bit & 1).astype(np.uint8), axis=1)
        for bit in range(similarity.bits)
    ]
    return banded.sum(axis=2).view(np.int64), np.concatenate(bit_planes, axis=1)


def unpack_signatures(packed: list[bytes], similarity: MinHashConfig) -> np.ndarray:
    """Convert packed signatures to a uint64 array indexed by document, bit plane and word."""
    return np.frombuffer(b"".join(packed), np.uint64).reshape(
        len(packed), similarity.bits, similarity.minima // 64
    )


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, similarity: MinHashConfig
) -> np.ndarray:
    """Estimate collision-corrected similarity from the number of MinHash values that differ in any bit plane."""
    return similarity.corrected(
        np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=-2)).sum(axis=-1)
    )


def find_candidate_leaders(
    signatures: np.ndarray, bucket_ends: np.ndarray, similarity: MinHashConfig
) -> np.ndarray:
    """Return the smallest row index in each signature's connected component.

    Signatures must be grouped by bucket. Two in the same bucket share an edge if their estimate meets the cutoff.
    """
    cutoff = similarity.cutoff()
    rows = np.arange(len(signatures))
    edges, offset = [np.zeros((2, 0), np.int64)], 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        candidates = rows[
            estimate_similarity(signatures[rows], signatures[rows + offset], similarity)
            >= cutoff
        ]
        edges.append(np.stack([candidates, candidates + offset]))
        offset += 1
    return connected_components(len(signatures), np.concatenate(edges, axis=1))


def verify_candidates(
    texts: list[bytes],
    signatures: np.ndarray,
    labels: np.ndarray,
    similarity: MinHashConfig,
) -> np.ndarray:
    """Merge the labels of texts whose exact Jaccard similarity meets the threshold, keeping the smallest label.

    Pairs that already share a label are skipped.
    """
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes[:-1]))
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    cutoff = similarity.cutoff()
    labels = labels.copy()
    present = np.zeros(len(vocabulary), np.int32)
    for row, row_shingles in enumerate(shingle_sets[:-1]):
        candidates = np.flatnonzero(labels[row:] != labels[row]) + row
        candidates = candidates[
            estimate_similarity(signatures[row], signatures[candidates], similarity)
            >= cutoff
        ]
        if len(candidates):
            present[row_shingles] = 1
            hits = present[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            present[row_shingles] = 0
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates]
            ).astype(np.int64)
            matches = candidates[
                overlap * threshold.denominator
                >= (sizes[row] + sizes[candidates] - overlap) * threshold.numerator
            ]
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
