"""An FM-index over integer symbols: backward search and location of many phrases at once."""

from __future__ import annotations

import numpy as np

#: Symbol that ends a stretch. Each occurrence counts as a letter of its own, smaller than all words, so no phrase crosses it.
BREAK = 0
SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must be a break.

    Prefix doubling: each step sorts, among suffixes still tied, by the ranks of
    what follows the part compared so far. Breaks differ by their position.
    """
    key = np.where(symbols == BREAK, np.arange(len(symbols)), symbols.astype(np.int64) + len(symbols))
    order = np.argsort(key)
    slots = np.arange(len(symbols))
    rank, known = np.empty(len(symbols), dtype=np.int64), 1
    key = key[order]
    while len(slots):
        fresh = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        slots = slots[~(fresh & np.r_[fresh[1:], True])]
        tied = order[slots]
        key = rank[tied] * len(symbols) + rank[np.minimum(tied + known, len(symbols) - 1)]
        by_key = np.argsort(key)
        order[slots], key = tied[by_key], key[by_key]
        known *= 2
    return order


class WaveletMatrix:
    """Ranks over a sequence of integers: one bit vector a binary digit, from the highest digit on."""

    def __init__(self, values: np.ndarray, size: int):
        """``size`` is above every value."""
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(max(size - 1, 1).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            counts = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(values) - int(counts[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def place(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the first occurrence of each value at or after ``at`` stands once all digits are sorted.

        The difference of two places is the number of occurrences between.
        """
        for bit, counts, zeros in self.levels:
            ones = counts[at]
            at = np.where(value >> bit & 1, zeros + ones, at - ones)
        return at


class FmIndex:
    """Index of a sequence of symbols below ``size`` that ends in a break."""

    def __init__(self, symbols: np.ndarray, size: int):
        order = suffix_array(symbols)
        self.before = symbols[order - 1]
        self.ranks = WaveletMatrix(self.before, size)
        # A suffix is sampled at every few positions and behind each break, where no step leads further back.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.before == BREAK)
        self.samples, self.sample_of = order[self.sampled], np.cumsum(self.sampled) - 1
        first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=size))[:-1]]
        every = np.arange(size)
        self.shift = first - self.ranks.place(every, np.zeros(size, dtype=np.int64))

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row of the first suffix that starts with the symbol and goes on like ``row`` or later ones."""
        return self.ranks.place(symbol, row) + self.shift[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row of the suffixes that start with each phrase, and the row after the last.

        ``phrases`` has a row a phrase, filled up on the right.
        """
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.before), dtype=np.int64)
        for at in range(phrases.shape[1] - 1, -1, -1):
            active = np.flatnonzero((at < lengths) & (low < high))
            symbol = phrases[active, at]
            low[active], high[active] = self._step(symbol, low[active]), self._step(symbol, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of the suffix of each row: back to the next sampled one, and the steps ahead again."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            rows[open_] = self._step(self.before[rows[open_]], rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[self.sample_of[rows]] + steps
