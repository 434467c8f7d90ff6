"""Grouping genetic algorithm for bin packing, based on Falkenauer (1996). Runs one island on one set of items.

A packing is an array that maps each item to its bin. Bins are the genes, so offspring inherit whole bins.
"""

from __future__ import annotations

import bisect
import heapq

import numpy as np

POPULATION_SIZE = 6
_MAX_INJECTED_BINS = 8


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            -(-int(self.lengths.sum()) // capacity),
            int((2 * self.lengths > capacity).sum()),
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to emptying a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founder(self, disorder: float) -> np.ndarray:
        """Build an initial packing with best-fit decreasing, randomly perturbing the sort order by ``disorder``."""
        order = np.argsort(
            -self.lengths * self.random.uniform(1 - disorder, 1, len(self.lengths)),
            kind="stable",
        )
        packing = np.empty(len(order), np.int32)
        open_bins = []
        for item, length in zip(order.tolist(), self.lengths[order].tolist()):
            index = bisect.bisect_left(open_bins, (length, 0))
            free_space, packing[item] = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, len(open_bins))
            )
            bisect.insort(open_bins, (free_space - length, int(packing[item])))
        return packing

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled donor bins and removing recipient bins that share items with them.

        As a mutation, the recipient's emptiest bin and a random bin are also removed. Displaced items are reinserted.
        """
        donor_loads = self.loads(donor)
        recipient_loads = self.loads(recipient)
        well_filled_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor,
            self.random.choice(
                well_filled_bins, self.random.integers(_MAX_INJECTED_BINS) + 1
            ),
        )
        removed_bins = [
            *recipient[is_injected],
            recipient_loads.argmin(),
            self.random.integers(len(recipient_loads)),
        ]
        child = np.where(
            is_injected,
            donor + len(recipient_loads),
            np.where(np.isin(recipient, removed_bins), -1, recipient),
        )
        is_assigned = child >= 0
        child[is_assigned] = (np.cumsum(np.bincount(child[is_assigned]) > 0) - 1)[
            child[is_assigned]
        ]
        return self._best_fit(child, np.flatnonzero(~is_assigned))

    def _best_fit(self, packing: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        """Reinsert displaced items using best fit. If no bin has space, evict a shorter item or open a new bin."""
        is_assigned = packing >= 0
        free_space = self.capacity - np.bincount(
            packing[is_assigned], self.lengths[is_assigned], minlength=1
        ).astype(np.int64)
        pending = sorted(zip((-self.lengths[displaced]).tolist(), displaced.tolist()))
        while pending:
            item = heapq.heappop(pending)[1]
            length = self.lengths[item]
            if len(feasible_bins := np.flatnonzero(free_space >= length)):
                target_bin = feasible_bins[free_space[feasible_bins].argmin()]
            else:
                space_if_evicted = free_space[packing] + self.lengths
                evictable = np.flatnonzero(
                    (packing >= 0)
                    & (self.lengths < length)
                    & (space_if_evicted >= length)
                )
                if len(evictable):
                    evicted = int(evictable[space_if_evicted[evictable].argmin()])
                    target_bin, packing[evicted] = packing[evicted], -1
                    free_space[target_bin] += self.lengths[evicted]
                    heapq.heappush(pending, (-int(self.lengths[evicted]), evicted))
                else:
                    target_bin = len(free_space)
                    free_space = np.append(free_space, self.capacity)
            packing[item] = target_bin
            free_space[target_bin] -= length
        return packing

    def evolve(self, population: list[np.ndarray], births: int) -> list[np.ndarray]:
        """Run up to ``births`` crossovers and return the population, best first.

        Stops early once a packing reaches the lower bound on the number of bins.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda member: member[0],
        )
        while births and (not ranked or ranked[0][0][0] > self.fewest_bins):
            if len(ranked) < POPULATION_SIZE:
                child = self.founder(disorder=0.1 * len(ranked))
            else:
                recipient_index, donor_index = self.random.integers(
                    len(ranked), size=(2, 2)
                ).min(axis=1)
                child = self.crossover(
                    ranked[recipient_index][1], ranked[donor_index][1]
                )
                births = births - 1
            cost = self.cost(child)
            if len(ranked) < POPULATION_SIZE or all(
                cost != existing_cost for existing_cost, _ in ranked
            ):
                bisect.insort(ranked, (cost, child), key=lambda member: member[0])
                del ranked[POPULATION_SIZE:]
        return [packing for _, packing in ranked]
