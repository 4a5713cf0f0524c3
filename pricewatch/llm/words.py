"""Vectorized word splitting and 64-bit hashing for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD = 32


class Words(NamedTuple):
    """Word hashes and offsets for a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``. Text t spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def build_byte_table(separators: bytes, lower: bool) -> bytes:
    """Build a ``split_words`` translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def split_words(texts: Sequence[bytes], table: bytes) -> Words:
    joined = b" ".join([b"", *texts, b" " * 8]).translate(table)
    data = np.frombuffer(joined, np.uint8)
    in_word = data != _SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    lengths = ends - starts
    chunks = sliding_int_view(joined, "<u8")

    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[starts[word_idx] : ends[word_idx]]
        )
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return Words(hashes, bounds, data, starts, ends)


def stems(words: Words, n_bytes: int) -> np.ndarray:
    """Return the first ``n_bytes`` bytes (at most 8) of each word, packed into an integer."""
    prefixes = sliding_int_view(words.data.data, "<u8")[words.starts]
    return prefixes & _LOW_BYTE_MASKS[np.minimum(words.ends - words.starts, n_bytes)]


def sliding_int_view(data: bytes | memoryview, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


def rolling_hash(hashes: np.ndarray, window_size: int, step: int = 1) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` elements, whose elements are ``step`` apart."""
    n_windows = max(len(hashes) - (window_size - 1) * step, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(step, window_size * step, step):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
