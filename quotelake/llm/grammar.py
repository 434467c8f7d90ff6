"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using weighted CYK parsing.

The grammar is in Chomsky normal form. Each nonterminal represents a span of alternating roles and is named after its
first and last role, such as ``ua``; ``EMPTY_SYMBOL`` represents a span whose rows are all deleted. Each row is a
terminal, and the rule that produces it determines its edit. A cell maps each nonterminal to the minimum
``(cost, audit)`` for a span of rows, where ``audit`` is the edit script.

Combining minimal pairs gives a minimal pair, because an edit script determines its cost: of two equal-cost scripts for
the same span, neither is a prefix of the other.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

type Cell = dict[str, tuple[int, str]]

# Allowed pairs of consecutive roles, written as role initials.
LEGAL_TRANSITIONS = ("su", "ua", "au")
EMPTY_SYMBOL = ""
_SPAN_SYMBOLS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_START_SYMBOLS = (EMPTY_SYMBOL, "ua", "sa")
# Binary production rules: left child -> [(right child, parent)].
_RULES = {
    EMPTY_SYMBOL: [(right, right) for right in (EMPTY_SYMBOL, *_SPAN_SYMBOLS)],
    **{
        left: [
            (EMPTY_SYMBOL, left),
            *[
                (r, left[0] + r[1])
                for r in _SPAN_SYMBOLS
                if left[1] + r[0] in LEGAL_TRANSITIONS
            ],
        ]
        for left in _SPAN_SYMBOLS
    },
}
CHART_ROWS = 12
_MAX_CACHED_CELLS = 50_000


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Terminal(NamedTuple):
    """The row attributes used by the grammar."""

    initial: str
    must_go: bool
    truncated: bool


def _combine_cells(left: Cell, right: Cell, target: Cell) -> Cell:
    """Apply the binary rules to two adjacent cells, updating ``target`` in place with any better derivations."""
    for left_symbol, (cost, audit) in left.items():
        for right_symbol, parent in _RULES[left_symbol]:
            if (right_entry := right.get(right_symbol)) is not None:
                total_cost = cost + right_entry[0]
                best = target.get(parent)
                if best is None or (
                    total_cost <= best[0]
                    and (total_cost, audit + right_entry[1]) < best
                ):
                    target[parent] = (total_cost, audit + right_entry[1])
    return target


def joined(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans into one cell with a pairwise tree reduction.

    A repair can be split between any two rows into a repair of each side, so one split point per span is sufficient.
    """
    while len(cells) > 1:
        cells = [
            _combine_cells(*pair, {}) if len(pair) == 2 else pair[0]
            for pair in batched(cells, 2)
        ]
    return cells[0] if cells else {EMPTY_SYMBOL: (0, "")}


def find_best_repair(cell: Cell) -> tuple[int, str]:
    """Return the minimum ``(cost, audit)`` that turns the cell's rows into a complete, valid conversation."""
    return min(cell[symbol] for symbol in _START_SYMBOLS if symbol in cell)


class Chart:
    """A CYK chart that caches cells by terminal sequence, so common spans are reused across conversations."""

    def __init__(self, costs: EditCosts):
        self._costs, self._cells = costs, {}

    def parse(self, terminals: Sequence[Terminal]) -> Cell:
        """Return the cell spanning all ``terminals``. Parsing in blocks of ``CHART_ROWS`` keeps the runtime linear."""
        return joined([self._fill(block) for block in batched(terminals, CHART_ROWS)])

    def _fill(self, terminals: tuple[Terminal, ...]) -> Cell:
        cells = self._cells
        if terminals in cells:
            return cells[terminals]
        if len(cells) > _MAX_CACHED_CELLS:
            cells.clear()
        for length in range(1, len(terminals) + 1):
            for start in range(len(terminals) - length + 1):
                if (span := terminals[start : start + length]) not in cells:
                    cell = self._closed(self._edits(span[0])) if length == 1 else {}
                    for split in range(1, length):
                        _combine_cells(cells[span[:split]], cells[span[split:]], cell)
                    cells[span] = cell
        return cells[terminals]

    def _edits(self, terminal: Terminal) -> Cell:
        cell = {EMPTY_SYMBOL: (self._costs.delete, "D")}
        if not terminal.must_go:
            penalty = self._costs.truncated * terminal.truncated
            cell |= dict.fromkeys(("uu", "aa"), (self._costs.rerole + penalty, "R"))
            if terminal.initial * 2 in _SPAN_SYMBOLS:
                cell[terminal.initial * 2] = (penalty, "K")
        return cell

    def _closed(self, cell: Cell) -> Cell:
        """Return the cell's closure under insertions on either side. Combining closed cells preserves closure."""
        insertion_cell = dict.fromkeys(("uu", "aa"), (self._costs.insert, "I"))
        while (
            expanded := _combine_cells(
                insertion_cell, cell, _combine_cells(cell, insertion_cell, dict(cell))
            )
        ) != cell:
            cell = expanded
        return cell
