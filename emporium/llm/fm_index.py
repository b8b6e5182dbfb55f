"""An FM-index: find and locate phrases in a long sequence of symbols without scanning it.

The index holds the sequence's Burrows-Wheeler transform in a wavelet tree, which counts a symbol in any
prefix with one look-up per bit, and every 16th position of the sequence.  A phrase is searched from its last
symbol to its first; all phrases go at once.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order; the last symbol must be smaller than all others.

    Suffixes are sorted by their first symbols, then by twice as many, and so on, each time only those that
    are still equal.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    keys, slots, rank, depth = symbols[order], np.arange(n), np.empty(n, np.int64), 1
    while True:
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(new[:-1], slots, 0))
        slots = slots[~(new[:-1] & new[1:])]
        if not len(slots):
            return order
        open_ = order[slots]
        keys = rank[open_] * n + rank[open_ + depth]
        sorted_ = np.argsort(keys, kind="stable")
        order[slots], keys, depth = open_[sorted_], keys[sorted_], 2 * depth


class FMIndex:
    """``symbols`` are positive integers."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        self.transform = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        rest = self.transform
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (rest >> bit) & 1
            self.levels.append((bit, len(rest) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        self.positions = np.where(order % SAMPLED == 0, order, -1)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before ``end``."""
        start = np.zeros_like(end)
        for bit, zeros, ones in self.levels:
            right = (symbol >> bit) & 1 == 1
            start, end = (np.where(right, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each phrase's occurrences begin and end in the suffix order.

        Row ``i`` of ``phrases`` has its ``lengths[i]`` symbols first; symbols that the sequence lacks are allowed.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transform))
        for k in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[on, k]
            known = symbol < len(self.before) - 1
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on], high[on] = (self.before[symbol] + self.rank(symbol, x[on]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the sequence of entries of the suffix order: step back to a sampled one."""
        found, steps = self.positions[rows], np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(found < 0)):
            symbol = self.transform[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
            found[open_] = self.positions[rows[open_]]
            found[open_] += np.where(found[open_] >= 0, steps[open_], 0)
        return found
