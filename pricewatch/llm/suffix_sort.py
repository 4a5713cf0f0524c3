"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The suffixes sampled by the difference cover are ranked first. All suffixes are then sorted one bucket at a time by
their first ``PERIOD`` bytes. Ties are broken by shifting both suffixes by the same small offset to sampled positions
and comparing those ranks, regardless of the common prefix length. Only the text, the sample ranks and one bucket are
held in memory.
"""

from collections.abc import Iterator

import numpy as np

from pricewatch.llm.arrays import find_run_starts
from pricewatch.llm.words import sliding_int_view

# A minimum difference cover modulo 32: every residue is the difference of two members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_PERIOD_MASK = PERIOD - 1
_SLOTS = np.array(
    [
        DIFFERENCE_COVER.index(residue) if residue in DIFFERENCE_COVER else -1
        for residue in range(PERIOD)
    ]
)
# For each pair of residues, a shift that maps both into the cover.
_SHIFTS = np.array(
    [
        [
            next(
                s
                for s in range(PERIOD)
                if {(a + s) % PERIOD, (b + s) % PERIOD} <= {*DIFFERENCE_COVER}
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)


def iter_sorted_buckets(
    text: bytes, suffixes: np.ndarray, bucket_size: int = 1 << 16
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the given positions in buckets. Suffixes with equal 8-byte prefixes share a bucket."""
    padded = text + bytes(3 * PERIOD)
    ranks = _rank_sample(padded, len(text) + PERIOD)
    prefixes = sliding_int_view(padded, ">u8")[suffixes].astype(np.uint64)
    splitters = np.unique(np.sort(prefixes)[::bucket_size])
    for low, high in zip(splitters, np.append(splitters[1:] - 1, np.uint64(2**64 - 1))):
        bucket = _sort_by_prefix(
            padded, suffixes[(prefixes >= low) & (prefixes <= high)]
        )
        _break_ties(bucket, ranks)
        yield bucket.positions


def shares_prefix_with_previous(
    text: bytes, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes match those of the previous suffix."""
    prefixes = sliding_int_view(text, f"S{length}")[suffixes]
    return np.concatenate([[False], prefixes[1:] == prefixes[:-1]])


class _SortState:
    """Partially sorted suffix positions. The rank of each ``tied`` position is the start index of its tie group."""

    def __init__(self, positions: np.ndarray):
        self.positions = np.empty_like(positions)
        self.tied = positions
        self.ranks = np.zeros(len(positions), np.int64)
        self._places = np.arange(len(positions))

    def refine(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each tie group by 32-bit keys and return the positions with their new ranks."""
        return self.arrange(self.ranks << 32 | keys)

    def arrange(
        self, keys: np.ndarray, nearly_sorted: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``refine``, but for keys of any dtype. The keys must keep the tie groups separate and in order."""
        order = np.argsort(keys, stable=nearly_sorted)
        keys = keys.take(order)
        positions = self.tied[order]
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks = np.maximum.accumulate(self._places * is_boundary[:-1])
        self.positions[self._places] = positions
        tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        self.tied, self.ranks, self._places = (
            positions[tied_idx],
            ranks[tied_idx],
            self._places[tied_idx],
        )
        return positions, ranks


def _sort_by_prefix(text: bytes, positions: np.ndarray) -> _SortState:
    """Sort by the first 8 bytes as integers, which resolves most suffixes, then by the first ``PERIOD`` bytes."""
    state = _SortState(positions)
    state.arrange(
        sliding_int_view(text, ">u8")[positions].astype(np.uint64), nearly_sorted=False
    )
    state.arrange(sliding_int_view(text, f"S{PERIOD}")[state.tied])
    return state


def _rank_sample(text: bytes, end: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling. Advancing by a multiple of the period stays within the sample."""
    sample = (np.arange(0, end, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    state = _sort_by_prefix(text, sample[sample < end])
    prefix_len = PERIOD
    ranks = np.empty(len(state.positions), np.int32)
    ranks[_sample_index(state.positions)] = np.arange(len(ranks))
    ranks[_sample_index(state.tied)] = state.ranks
    while len(shifted := state.tied + prefix_len):
        # Suffixes that end within prefix_len bytes sort before longer ones, shortest first.
        keys = (
            np.where(
                shifted < end,
                ranks.take(_sample_index(shifted), mode="clip"),
                end - 1 - shifted,
            )
            + prefix_len
        )
        positions, new_ranks = state.refine(keys)
        ranks[_sample_index(positions)] = new_ranks
        prefix_len *= 2
    return ranks


def _break_ties(state: _SortState, ranks: np.ndarray) -> None:
    """Quicksort all tie groups at once, comparing each suffix with its group's pivot by sample rank."""
    while len(positions := state.tied):
        group_starts = find_run_starts(state.ranks)
        group_sizes = np.diff(group_starts, append=len(positions))
        pivots = np.repeat(positions[group_starts + group_sizes // 2], group_sizes)
        shifts = _SHIFTS.take(
            (positions & _PERIOD_MASK) * PERIOD + (pivots & _PERIOD_MASK)
        )
        state.refine(
            np.sign(
                ranks[_sample_index(positions + shifts)]
                - ranks[_sample_index(pivots + shifts)]
            )
            + 1
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    """Map text positions in the difference cover to their indices in the sample."""
    return positions // PERIOD * len(DIFFERENCE_COVER) + _SLOTS.take(
        positions & _PERIOD_MASK
    )
