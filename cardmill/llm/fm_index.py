"""A compressed full-text index over sequences of word hashes.

The index keeps the Burrows-Wheeler transform of the indexed text in a wavelet
matrix: one packed bit vector per bit of the alphabet.  Backward search extends
many patterns at once, one word to the left per step.  Suffixes are sorted to a
given depth, which is exact for patterns shorter than that.
"""

from __future__ import annotations

import numpy as np

#: Depth of the sort, at least.
DEPTH = 64


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols, by prefix doubling."""
    n, rank, step = len(text), text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        step *= 2
        fresh = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if step >= depth or fresh[-1] == n - 1 or step >= n:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = fresh


class BitVector:
    """Packed bits with the number of ones before each 64-bit block."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks))[:-1]]).astype(np.int64)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, i: np.ndarray) -> np.ndarray:
        """Ones among the first i bits."""
        block = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class FmIndex:
    """Counts occurrences of word sequences in ``sequences`` (arrays of hashes)."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, depth: int = DEPTH) -> None:
        self.alphabet, symbols = np.unique(words, return_inverse=True)
        # Symbol 0 ends every sequence, so no match runs into the next one.
        text = np.zeros(len(words) + len(lengths), np.int64)
        text[np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)] = symbols + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.alphabet) + 1))])
        left = text[_suffix_order(text, depth) - 1]
        self.levels = []
        for bit in reversed(range(max(1, int(len(self.alphabet)).bit_length()))):
            bits = (left >> bit) & 1
            self.levels.append((bit, BitVector(bits)))
            left = np.concatenate([left[bits == 0], left[bits == 1]])

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """Symbols of words that the index holds."""
        return np.searchsorted(self.alphabet, words) + 1

    def _rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.zeros_like(low)
        ends = np.concatenate([start, low, high])
        for bit, vector in self.levels:
            one = np.tile((symbol >> bit) & 1, 3).astype(bool)
            ones = vector.ones(ends)
            ends = np.where(one, vector.zeros + ones, ends - ones)
        start, low, high = np.split(ends, 3)
        return low - start, high - start

    def reach(self, text: np.ndarray, end: np.ndarray, stop: np.ndarray, times: int = 2) -> np.ndarray:
        """For patterns ending before ``end`` in ``text`` (symbols): how far left each
        still occurs ``times`` times, at most down to ``stop``."""
        at = end.copy()
        live = np.flatnonzero(at > stop)
        low = np.zeros(len(live), np.int64)
        high = np.full(len(live), self.first[-1])
        while len(live):
            symbol = text[at[live] - 1]
            low, high = self._rank(symbol, low, high)
            low, high = low + self.first[symbol], high + self.first[symbol]
            found = high - low >= times
            live, low, high = live[found], low[found], high[found]
            at[live] -= 1
            more = at[live] > stop[live]
            live, low, high = live[more], low[more], high[more]
        return at


def repeated_windows(words: np.ndarray, lengths: np.ndarray, twice: np.ndarray, size: int) -> np.ndarray:
    """Marks each position of the concatenated sequences where a window of ``size``
    words starts that occurs at least twice; sequences marked ``twice`` count double."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    again, depth = twice[owner], max(DEPTH, 1 << size.bit_length())  # more than size
    index = FmIndex(np.concatenate([words, words[again]]), np.concatenate([lengths, lengths[twice]]), depth)
    text = index.symbols(words)
    stop = np.cumsum(lengths)
    marks = np.zeros(len(words) + 1, np.int64)
    start, end = stop - lengths, np.minimum(stop, stop - lengths + depth - 1)
    wide = np.ones(len(lengths), bool)
    while len(start):
        # From the right end of each span towards its first undecided window.
        reached = index.reach(text, end, start)
        whole = reached == start
        np.add.at(marks, start[whole], 1)
        np.add.at(marks, end[whole] - size + 1, -1)
        # A missed window cannot start at or before the word that broke the match.
        # A missed wide span says nothing yet: its first window comes next.
        step = np.where(whole, end - size + 1, np.where(wide, start, reached))
        width = np.where(whole & wide, depth - 1, np.where(whole, np.minimum(2 * (end - start) - size + 1, depth - 1), size))
        wide = width > size
        start, end = step, np.minimum(step + width, stop)
        wide &= end - start > size
        going = stop - start >= size
        start, end, stop, wide = start[going], end[going], stop[going], wide[going]
    return np.cumsum(marks[:-1]) > 0
