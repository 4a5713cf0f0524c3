"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array mapping each item to its bin. Genes are whole bins, so crossover transfers bins, not items.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_BIN_BITS = 32
_INJECTED_BINS = 4
_MUTATED_BINS = 4
_EXCHANGED_ITEMS = 48


class Island:
    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        # Any packing needs at least ceil(total size / capacity) bins, and one per item larger than half a bin.
        self.lower_bound = max(
            -(-int(self._sizes.sum()) // capacity),
            int(np.sum(2 * self._sizes > capacity)),
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, with increasing jitter in the item order."""
        empty_packing = np.full(len(self._sizes), _UNASSIGNED)
        jitters = (
            self._random.normal(1, 0.02 * i, len(empty_packing)) for i in range(count)
        )
        return [
            self._best_fit(
                empty_packing, np.argsort(-self._sizes * jitter, kind="stable")
            )
            for jitter in jitters
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the fittest packings, best first. Stop early at the lower bound."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )[:size]
        for _ in range(children):
            if ranked[0][0][0] == self.lower_bound:
                break
            rank_a, rank_b = sorted(
                self._random.choice(len(ranked), 2, replace=len(ranked) < 2)
            )
            child = self.crossover(ranked[rank_a // 2][1], ranked[rank_b][1])
            insort(ranked, (self.cost(child), child), key=lambda pair: pair[0])
            del ranked[size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key preferring fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, base: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins into ``base``, remove conflicting bins, and reinsert displaced items.

        The injected bins are the fullest donor bins that share items with a waste-weighted sample of ``base`` bins.
        As a mutation, the sampled bins are removed too.
        """
        waste = (self._capacity - self._loads(base)) ** 2 + 1e-9
        mutated_bins = self._random.choice(
            len(waste),
            min(_MUTATED_BINS, len(waste)),
            replace=False,
            p=waste / waste.sum(),
        )
        donor_bins = np.unique(donor[np.isin(base, mutated_bins)])
        injected = np.isin(
            donor,
            donor_bins[
                np.argsort(-self._loads(donor)[donor_bins], kind="stable")[
                    :_INJECTED_BINS
                ]
            ],
        )
        child = np.where(
            np.isin(base, np.concatenate([base[injected], mutated_bins])),
            _UNASSIGNED,
            base,
        )
        child[injected] = donor[injected] + len(waste)
        self._trade_up(child)
        displaced = np.flatnonzero(child == _UNASSIGNED)
        return self._best_fit(
            child, displaced[np.argsort(-self._sizes[displaced], kind="stable")]
        )

    def _trade_up(self, packing: np.ndarray) -> None:
        """Greedily swap one or two unassigned items for a smaller assigned item in place, minimizing the bin's slack."""
        sizes = self._sizes
        slack = np.append(self._capacity - self._loads(packing), 0)
        assigned, unassigned = (
            np.flatnonzero(slack[packing] > 0),
            np.flatnonzero(packing == _UNASSIGNED)[:_EXCHANGED_ITEMS],
        )
        for _ in range(len(unassigned)):
            # An item paired with itself represents a single-item swap.
            first, second = (
                unassigned[indices] for indices in np.triu_indices(len(unassigned))
            )
            pair_sizes = sizes[first] + sizes[second] * (first != second)
            order = np.argsort(pair_sizes)
            available = sizes[assigned] + slack[packing[assigned]]
            best = order[np.searchsorted(pair_sizes[order], available, "right") - 1]
            improving = np.flatnonzero(
                (pair_sizes[best] > sizes[assigned]) & (pair_sizes[best] <= available)
            )
            if not len(improving):
                return
            slot = improving[(available - pair_sizes[best])[improving].argmin()]
            evicted = assigned[slot]
            inserted = [first[best[slot]], second[best[slot]]]
            slack[packing[evicted]] = available[slot] - pair_sizes[best[slot]]
            packing[inserted], packing[evicted], assigned[slot] = (
                packing[evicted],
                _UNASSIGNED,
                inserted[0],
            )
            unassigned = np.append(
                unassigned[packing[unassigned] == _UNASSIGNED], evicted
            )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the tightest bin that fits it, or a new bin, then renumber the bins consecutively."""
        loads = self._loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        slack_keys = np.sort(
            (self._capacity - loads[open_bins]) << _BIN_BITS | open_bins
        ).tolist()
        assignments, next_bin = [], len(loads)
        for size_key in (self._sizes[items] << _BIN_BITS).tolist():
            index = bisect_left(slack_keys, size_key)
            if index < len(slack_keys):
                slack_key = slack_keys.pop(index)
            else:
                slack_key = self._capacity << _BIN_BITS | next_bin
                next_bin = next_bin + 1
            assignments.append(slack_key % (1 << _BIN_BITS))
            if (slack_key - size_key) >> _BIN_BITS:
                insort(slack_keys, slack_key - size_key)
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self._sizes)[1:].astype(np.int64)
