"""FM-index over word ids: backward search through wavelet ranks, occurrences from sampled suffixes."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while True:
        ahead = np.full(n, -1, np.int64)
        ahead[: max(n - reach, 0)] = rank[reach:]
        key = rank * (n + 1) + ahead + 1
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        reach *= 2


class FMIndex:
    """Index of word-id stretches (ids from 1) that finds every occurrence of many phrases at once."""

    def __init__(self, stretches: list[np.ndarray]):
        ends = np.cumsum([len(s) + 1 for s in stretches])
        text = np.zeros(ends[-1], np.int64)
        starts = np.concatenate(([0], ends[:-1]))
        for start, stretch in zip(starts, stretches, strict=True):
            text[start : start + len(stretch)] = stretch
        # Each stretch ends in a separator of its own, so comparing suffixes
        # stops there; in the index all separators are symbol 0.
        unique = text + len(stretches)
        unique[ends - 1] = np.arange(len(stretches))
        order = suffix_order(unique)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        kept = order % SAMPLE_EVERY == 0
        first = np.zeros(len(text), bool)
        first[starts] = True
        self.sampled = kept | first[order]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        # Wavelet tree in matrix form: one level per bit of the symbols, high to low.
        self.levels = []
        left = self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (left >> bit) & 1
            ranks = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, ranks, len(left) - ranks[-1]))
            left = np.concatenate((left[ones == 0], left[ones == 1]))
        self.origin = self._descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranks, zeros in self.levels:
            ones = ranks[at]
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the suffixes one word longer: ``before[symbol] + rank(symbol, at)``."""
        return self.before[symbol] + self._descend(symbol, at) - self.origin[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``phrases`` (rows of word ids, padded with 0 in front): (phrase, position)."""
        phrases = np.where(phrases < len(self.before) - 1, phrases, -1)
        live = np.nonzero((phrases >= 0).all(axis=1))[0]
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.last), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[live, column]
            more = symbol > 0
            low = np.where(more, self.step(symbol, low), low)
            high = np.where(more, self.step(symbol, high), high)
            found = high > low
            live, low, high = live[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        return np.repeat(live, counts), self.locate(rows.astype(np.int64))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back word by word to the next sampled suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.nonzero(~self.sampled[rows])[0]
        while len(walking):
            rows[walking] = self.step(self.last[rows[walking]], rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_rank[rows]] + steps
