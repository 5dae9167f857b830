"""Patterns for filling sequences of one capacity with pieces of given lengths.

A pattern says how many pieces of each length share a sequence. A linear
program over patterns finds how often to use each so that all pieces are
placed with the least padding. There are far too many patterns to list, so
they are generated: the program's prices say what placing a piece of each
length is worth, and a knapsack by dynamic programming finds the patterns that
are worth more than they cost. Only the histogram of lengths matters, so the
work is bounded by the capacity, whatever the number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pivots after which the basis is inverted anew, against rounding errors.
_FRESH = 400
# Prices swing widely on the way to a solution, near which a token is worth about
# one token. Patterns are found at prices drawn towards that, less a little for
# each piece, so that few long pieces are preferred to many short ones.
_CALM, _PIECE = 0.9, 0.3


@dataclass(frozen=True)
class Pattern:
    """Pieces that share a sequence (length and number of each), and the number of such sequences."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int


def padded(fill: np.ndarray, capacity: int) -> np.ndarray:
    """What a sequence with ``fill`` tokens takes up: powers of two need no padding."""
    return np.where(fill & (fill - 1) == 0, fill, capacity)


def _most_worth(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most that pieces can be worth that fill 0, 1, ... tokens exactly, and the last piece of each such set."""
    worth, last = np.full(len(prices), -np.inf), np.zeros(len(prices), np.int64)
    worth[0] = 0
    for fill in range(1, len(prices)):
        options = worth[fill - 1::-1] + prices[1:fill + 1] if fill > 1 else worth[:1] + prices[1:2]
        last[fill] = options.argmax() + 1
        worth[fill] = options[last[fill] - 1]
    return worth, last


def _pieces(last: np.ndarray, fill: int, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and their numbers in the best set for ``fill``, one of them ``first`` if given."""
    found = [first] if first else []
    fill -= first
    while fill:
        found.append(int(last[fill]))
        fill -= found[-1]
    return np.unique(found, return_counts=True)


def _linear_program(demand: np.ndarray, waste: float, slack: float) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """How often to use which pattern: uses, lengths and numbers of each.

    A piece in no pattern is left to be cut, which costs ``waste`` of its
    length. Leaving all of them is the first solution; each pattern generated
    then replaces one member of it.
    """
    capacity, lengths = len(demand) - 1, np.flatnonzero(demand)
    row = np.full(capacity + 1, -1)
    row[lengths] = np.arange(len(lengths))
    # Slightly uneven numbers keep members from running out together, which could make the pivots go in circles.
    wanted = demand[lengths] + np.random.Generator(np.random.PCG64(5)).uniform(1e-4, 1e-3, len(lengths))
    basis: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(lengths)
    costs = lengths * (1 + waste)
    inverse, uses, prices = np.eye(len(lengths)), wanted.copy(), costs.copy()
    pivots, total, before = 0, float(costs @ uses), np.inf
    while before - total > slack * total:
        by_length = np.full(capacity + 1, -np.inf)
        by_length[lengths] = _CALM * (lengths - _PIECE) + (1 - _CALM) * prices
        worth, last = _most_worth(by_length)
        # The best full sequence with each length in it, the best of every size without padding, and the best of any size.
        offers = [(by_length[a] + worth[capacity - a] - capacity, capacity, a) for a in lengths.tolist()]
        offers += [(worth[1 << k] - (1 << k), 1 << k, 0) for k in range(capacity.bit_length()) if 1 << k <= capacity]
        most = int(worth[1:].argmax()) + 1
        offers.append((worth[most] - capacity, most, 0))
        for value, fill, first in sorted(offers, reverse=True):
            if value == -np.inf:
                break
            pieces, numbers = _pieces(last, fill, first)
            at = row[pieces]
            cost = float(padded(np.array(fill), capacity))
            gain = prices[at] @ numbers - cost
            if gain <= 1e-6 * capacity:
                continue
            change = inverse[:, at] @ numbers
            able = np.flatnonzero(change > 1e-7)
            limits = np.maximum(uses[able], 0) / change[able]
            # Of the members that run out first, the one that keeps the basis well conditioned.
            able = able[limits <= limits.min() + 1e-9]
            out = able[change[able].argmax()]
            step = max(uses[out], 0) / change[out]
            uses -= step * change
            uses[out] = step
            new = inverse[out] / change[out]
            inverse -= np.outer(change, new)
            inverse[out] = new
            prices -= gain * new
            basis[out], costs[out] = (pieces, numbers), cost
            pivots += 1
            if pivots % _FRESH == 0:
                columns = np.zeros_like(inverse)
                for j, pattern in enumerate(basis):
                    if pattern is None:
                        columns[j, j] = 1
                    else:
                        columns[row[pattern[0]], j] = pattern[1]
                inverse = np.linalg.inv(columns)
                uses, prices = inverse @ wanted, costs @ inverse
        before, total = total, float(costs @ uses)
    return [(float(n), *pattern) for n, pattern in zip(uses, basis, strict=True) if pattern is not None and n > 0]


def fill_patterns(demand: np.ndarray, waste: float = 0.05, slack: float = 0.0002) -> tuple[list[Pattern], np.ndarray]:
    """Patterns with whole numbers of sequences, and how many pieces of each length are in none.

    ``demand[n]`` is the number of pieces of length n; its last index is the
    capacity. A piece is rather left than placed where more than about
    ``waste`` of the sequence is padding. The linear program stops when a round
    of new patterns saves less than ``slack``. Its uses are rounded down; then
    patterns are used once more, those most nearly due first, while pieces for
    them are left. What rounding leaves goes through the same steps again.
    """
    left, found = demand.astype(np.int64), []
    while True:
        solved = sorted(_linear_program(left, waste, slack), key=lambda p: (p[0] % 1, p[0]), reverse=True)
        sequences = []
        for uses, pieces, numbers in solved:
            sequences.append(min(int(uses + 1e-2), int((left[pieces] // numbers).min())))
            left[pieces] -= sequences[-1] * numbers
        for i, (_, pieces, numbers) in enumerate(solved):
            if (left[pieces] >= numbers).all():
                left[pieces] -= numbers
                sequences[i] += 1
        found += [Pattern(tuple(zip(pieces.tolist(), numbers.tolist(), strict=True)), n)
                  for n, (_, pieces, numbers) in zip(sequences, solved, strict=True) if n]
        placed = sum(n * int(pieces @ numbers) for n, (_, pieces, numbers) in zip(sequences, solved, strict=True))
        if placed <= slack * (left @ np.arange(len(left))):
            return found, left
