"""Anchors (minimizers): a content-defined key for every sliding window of a text (Roberts et al., 2004).

A window's anchor is the minimum hash of its byte n-grams. Identical windows have the same anchor regardless of
position, and adjacent windows usually share one, so a text reduces to a small number of runs.
"""

from typing import NamedTuple

import numpy as np

from pricewatch.llm.words import mix64, sliding_int_view, rolling_hash

_CHUNK_SIZE = 1 << 15
_KEY_BITS = 48


class AnchorRuns(NamedTuple):
    """Run i covers ``counts[i]`` consecutive windows starting at ``starts[i]``, all with the anchor ``keys[i]``."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


def find_anchor_runs(data: bytes, bounds: np.ndarray, window_size: int) -> AnchorRuns:
    """Return the anchor runs of all ``window_size``-byte windows that do not cross a text boundary in ``bounds``."""
    num_windows = max(len(data) - window_size + 1, 0)
    forced_splits = np.zeros(len(data) + 1, bool)
    forced_splits[::_CHUNK_SIZE] = forced_splits[bounds] = forced_splits[
        np.maximum(bounds - window_size + 1, 0)
    ] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, num_windows, _CHUNK_SIZE):
        minima = _window_minima(
            data[offset : offset + _CHUNK_SIZE + window_size - 1], window_size
        )
        is_run_start = forced_splits[offset : offset + len(minima)]
        is_run_start[1:] |= minima[1:] != minima[:-1]
        local_starts = np.flatnonzero(is_run_start)
        starts.append(local_starts + offset)
        anchors.append(minima[local_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    in_bounds = starts + window_size <= bounds[np.searchsorted(bounds, starts, "right")]
    keys = (mix64(anchors[in_bounds]) >> 64 - _KEY_BITS).astype(np.int64)
    return AnchorRuns(
        starts[in_bounds], np.diff(starts, append=num_windows)[in_bounds], keys
    )


def _window_minima(data: bytes, window_size: int) -> np.ndarray:
    num_limbs = max(window_size // 16, 1)
    minima = rolling_hash(
        mix64(sliding_int_view(data, "<u8").copy()), num_limbs, step=8
    )
    covered = 1
    num_ngrams = window_size - 8 * num_limbs + 1
    while covered < num_ngrams:
        shift = min(covered, num_ngrams - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered += shift
    return minima
