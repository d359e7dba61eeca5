"""FM-index over a sequence of word codes.

The index finds every occurrence of a phrase without going through the text:
backward search narrows a range of sorted suffixes word by word with ranks from
a wavelet matrix, and positions come from sampled suffixes.  All phrases are
searched at once.
"""

from __future__ import annotations

import numpy as np

#: One in so many text positions is stored; others are reached by steps through the index.
SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order (prefix doubling).

    Code 0 separates passages.  Each separator sorts by its position, so no
    comparison goes on beyond the passage.
    """
    n = len(text)
    breaks = text == 0
    rank = text.astype(np.int64) + breaks.sum()
    rank[breaks] = np.arange(breaks.sum())
    width = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (max(n, rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new[:n]
        if not n or new[-1] == n - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Bit planes of a sequence that count a symbol in any prefix."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.planes = []
        for bit in reversed(range(max(1, int(n_symbols).bit_length()))):
            ones = (symbols >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)
            self.planes.append((bit, counts, len(symbols) - counts[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each end."""
        start = np.zeros_like(end)
        for bit, counts, zeros in self.planes:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + counts[start], start - counts[start])
            end = np.where(one, zeros + counts[end], end - counts[end])
        return end - start


class FMIndex:
    """Index of passages of codes from 1 to ``n_symbols``, each followed by a 0."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = suffix_order(text)
        before = text[order - 1]
        before[order == 0] = 0
        self.ranks = WaveletMatrix(before, n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        # A passage's start is always stored: steps never cross a separator.
        self.before = before
        self.stored = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.slot = np.cumsum(self.stored) - 1
        self.samples = order[self.stored]
        self.size = len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase; phrases are rows of equal length."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        for symbol in phrases.T[::-1]:
            low = self.smaller[symbol] + self.ranks.rank(symbol, low)
            high = self.smaller[symbol] + self.ranks.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes."""
        out, steps = np.zeros(len(rows), dtype=np.int64), 0
        open_, rows = np.arange(len(rows)), rows.copy()
        while len(open_):
            here = self.stored[rows]
            out[open_[here]] = self.samples[self.slot[rows[here]]] + steps
            open_, rows = open_[~here], rows[~here]
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return out
