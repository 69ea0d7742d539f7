"""A full-text index over a sequence of word numbers: suffix order, wavelet-matrix ranks, sampled positions."""

from __future__ import annotations

import numpy as np

# Every so many positions the index stores where a suffix begins.
SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    A 0 separates stretches of text; separators sort by position, so no
    comparison runs past the end of a stretch.
    """
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, text.astype(np.int64) + int(breaks.sum()))
    n, step = len(text), 1
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, dtype=np.int64)
        new[1:] = np.cumsum(np.diff(key[order]) != 0)
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Counts and locates phrases in a text of word numbers (1 and up) with 0 between stretches and at the end."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        self.size = len(text)
        self.before = before
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        symbols = before
        for shift in range(max(int(text.max()).bit_length(), 1) - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((shift, ones, len(bit) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        # Starts of stretches are always sampled, so no walk crosses a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.place = np.cumsum(self.sampled) - 1
        self.position = order[self.sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the first ``row`` suffixes."""
        low, high = np.zeros_like(row), row
        for shift, ones, zeros in self.levels:
            bit = ((symbol >> shift) & 1).astype(bool)
            low = np.where(bit, zeros + ones[low], low - ones[low])
            high = np.where(bit, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search for the rows of a matrix of phrases: first and last-plus-one suffix of each."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[alive]
            known = symbol < len(self.smaller) - 1
            low[alive[~known]] = high[alive[~known]] = 0
            alive, symbol = alive[known], symbol[known]
            low[alive] = self.smaller[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the given suffixes: walk back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.smaller[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.position[self.place[rows]] + steps
