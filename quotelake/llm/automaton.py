"""A backoff n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each n-gram is a state with one incoming arc from its (n-1)-gram prefix and a failure arc to its (n-1)-gram suffix.
Arc probabilities use absolute discounting. Failure arcs hold the Katz backoff weights that normalize each state's
probabilities to sum to one. State 0 is the empty history. Weights are base-10 logarithms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

DISCOUNT = 0.75
# Storage layout of a state. ``taken`` is the total ``mass`` of its outgoing arcs; ``below`` is the total for the same
# words from its failure state. These determine the backoff weight, so an automaton only needs the arcs it traverses.
STATE_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "<i8"), ("taken", "<f8"), ("below", "<f8")]
)
_LANE_LENGTH = 64


def mass(counts: np.ndarray, order: int) -> np.ndarray:
    """Return n-gram probability numerators, using add-one smoothing for unigrams and absolute discounting otherwise."""
    return counts + (1.0 if order == 1 else -DISCOUNT)


class BackoffAutomaton:
    """A backoff n-gram automaton, initialized as the unigram model of ``words``.

    Symbols are indices into ``words``, and symbol ``s`` leads to state ``s + 1``. ``start_symbol`` only resets the
    state and has zero weight. ``extra_capacity`` is the number of states preallocated for higher-order n-grams.
    """

    def __init__(
        self,
        words: np.ndarray,
        start_symbol: int,
        denominator: int,
        extra_capacity: int,
    ):
        self.begin = start_symbol
        self.width = len(words)
        self.order = 0
        self.longest_from = 0
        self.size = 1
        capacity = 1 + len(words) + extra_capacity
        self.arcs, self.counts = np.zeros((2, capacity), np.int64)
        self.weights, self.failure_weights = np.zeros((2, capacity))
        self.failures = np.zeros(capacity, np.int32)
        self.has_arcs = np.zeros(capacity, bool)
        # A per-state bitmask of outgoing symbols (modulo 16) rules out most missing arcs without an index lookup.
        self._arc_bits = np.zeros(capacity, np.int16)
        self.counts[0], empty_history = denominator, np.zeros(len(words), np.int32)
        self.extend(words, empty_history, np.arange(len(words)), empty_history)
        self.weights[start_symbol + 1] = 0

    def extend(
        self,
        states: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
        failures: np.ndarray,
    ) -> np.ndarray:
        """Add the next order's ``STATE_DTYPE`` records with their arcs and failure arcs, and return their state IDs."""
        self.order, self.longest_from, self.size = (
            self.order + 1,
            self.size,
            self.size + len(states),
        )
        new_ids = slice(self.longest_from, self.size)
        self.counts[new_ids], self.failures[new_ids], self.has_arcs[new_ids] = (
            states["count"],
            failures,
            states["taken"] > 0,
        )
        self.weights[new_ids] = np.log10(
            mass(self.counts[new_ids], self.order) / self.counts.take(sources)
        )
        context_indices = np.flatnonzero(self.has_arcs[new_ids])
        contexts = states.take(context_indices)
        backoff_counts = self.counts.take(failures[context_indices])
        backoff_factors = (1 - contexts["taken"] / contexts["count"]) / (
            1 - contexts["below"] / backoff_counts
        )
        self.failure_weights[new_ids][context_indices] = np.log10(backoff_factors)
        if self.order > 1:
            self.arcs[new_ids] = self._arc_keys(sources, symbols)
            np.bitwise_or.at(
                self._arc_bits, sources, (1 << (symbols & 15)).astype(np.int16)
            )
        return np.arange(self.longest_from, self.size)

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each symbol in a sequence, computed in one left-to-right pass.

        The sequence is split into lanes for vectorization. A state depends on at most ``order - 1`` symbols, so
        overlapping the lanes by that many symbols gives the same states as a sequential scan.
        """
        overlap = self.order - 1
        num_lanes = -(-len(symbols) // _LANE_LENGTH)
        arc_index = pd.Index(self.arcs[self.width + 1 : self.size])
        padded = np.pad(symbols, (overlap, _LANE_LENGTH), constant_values=self.begin)
        states = np.zeros(num_lanes, np.int32)
        weights = np.empty((overlap + _LANE_LENGTH, num_lanes))
        for offset in range(overlap + _LANE_LENGTH):
            states, weights[offset] = self._step(
                arc_index, states, padded[offset::_LANE_LENGTH][:num_lanes].copy()
            )
        return weights[overlap:].T.ravel()[: len(symbols)]

    def _arc_keys(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self.width + symbols

    def _step(
        self, arc_index: pd.Index, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per lane, backing off until an arc matches, and return the next states and weights."""
        next_states = symbols + 1
        weights = np.zeros(len(states))
        active_lanes = np.flatnonzero((states > 0) & (symbols != self.begin))
        states = states[active_lanes]
        symbols = symbols[active_lanes]
        while len(active_lanes):
            candidates = np.flatnonzero(
                self._arc_bits.take(states) >> (symbols & 15) & 1
            )
            arc_ids = arc_index.get_indexer(
                self._arc_keys(states[candidates], symbols[candidates])
            )
            matched = candidates[arc_ids >= 0]
            next_states[active_lanes[matched]], states[matched] = (
                arc_ids[arc_ids >= 0] + self.width + 1,
                0,
            )
            weights[active_lanes] += self.failure_weights.take(states)
            states = self.failures.take(states)
            pending = np.flatnonzero(states)
            active_lanes = active_lanes[pending]
            states = states[pending]
            symbols = symbols[pending]
        is_max_order = next_states >= self.longest_from
        return np.where(
            is_max_order, self.failures.take(next_states), next_states
        ), weights + self.weights.take(next_states)
