"""A full-text index of word sequences: Burrows-Wheeler transform, wavelet ranks and sampled suffix positions."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Zeros end a sequence, so no comparison goes beyond one."""
    stops = text == 0
    rank = np.where(stops, np.cumsum(stops) - 1, text.astype(np.int64) + stops.sum())
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        key = rank * (rank.max() + 1) + after
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


class FmIndex:
    """Finds word sequences in ``text``: symbols from 1, each sequence of the text ended by a 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])  # symbols smaller than each
        self.ones, self.zeros = [], []
        self.bits = range(max(1, int(text.max()).bit_length()) - 1, -1, -1)
        row = before
        for b in self.bits:
            bit = (row >> b) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(row) - int(bit.sum()))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        self.start = self._down(np.arange(len(self.below) - 1), np.zeros(len(self.below) - 1, np.int64))
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.position = np.concatenate([[0], np.cumsum(sampled)]), order[sampled]

    def _down(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for b, ones, zeros in zip(self.bits, self.ones, self.zeros):
            row = np.where((symbol >> b) & 1, zeros + ones[row], row - ones[row])
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol precedes one of the first ``row`` suffixes."""
        return self._down(symbol, row) - self.start[symbol]

    def _back(self, row: np.ndarray) -> np.ndarray:
        """The suffix that starts one word earlier."""
        symbol = np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[row + 1] - ones[row]
            symbol = 2 * symbol + bit
            row = np.where(bit, zeros + ones[row], row - ones[row])
        return self.below[symbol] + row - self.start[symbol]

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and text position of every occurrence. ``phrases``: a row each, filled up with zeros at the front."""
        live = np.flatnonzero(phrases.max(axis=1, initial=0) < len(self.below) - 1)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.below[-1])
        for k in range(phrases.shape[1]):
            symbol = phrases[live, -1 - k]
            more = k < length[live]
            low = np.where(more, self.below[symbol] + self.rank(symbol, low), low)
            high = np.where(more, self.below[symbol] + self.rank(symbol, high), high)
            some = low < high
            live, low, high = live[some], low[some], high[some]
        n = high - low
        row = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(live, n), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        at, todo, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(todo):
            found = self.sampled[row + 1] > self.sampled[row]
            at[todo[found]] = self.position[self.sampled[row[found]]] + steps
            todo, row = todo[~found], self._back(row[~found])
            steps += 1
        return at
