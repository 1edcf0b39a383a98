"""A compressed full-text index over numbers, for passages of up to one length.

The text's Burrows-Wheeler transform is kept in a wavelet matrix: one bit
vector per bit of the numbers, packed, with a count before every 64 bits. Searches run
for very many places of the text at once.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """How often a number stands before a place, in as many steps as the numbers have bits."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        bits = max(1, int(values.max(initial=0)).bit_length())
        rest = values
        for b in range(bits - 1, -1, -1):
            one = (rest >> b) & 1 == 1
            packed = np.packbits(one, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = (np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)).astype(np.int32)
            zeros = len(values) - int(one.sum())
            self.levels.append((b, words, before, zeros))
            rest = np.concatenate([rest[~one], rest[one]])
        self.start = self._descend(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _descend(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        for b, words, before, zeros in self.levels:
            word = place >> 6
            below = words[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(below)
            place = np.where((value >> b) & 1 == 1, zeros + ones, place - ones)
        return place

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._descend(value, place) - self.start[value]


class PassageIndex:
    """Index of a text of numbers (0 separates its parts) for passages of ``length`` numbers.

    It keeps the wavelet matrix, how many numbers of the text are smaller than each,
    and where in the order of suffixes a new beginning of ``length`` numbers starts;
    neither the text nor its suffix array.
    """

    def __init__(self, text: np.ndarray, length: int):
        self.size, self.length = len(text), length
        # Order the suffixes, doubling what is compared, until no part of the text is longer.
        longest = int(np.diff(np.flatnonzero(text == 0), prepend=-1).max(initial=length))
        rank, known = text.astype(np.int64), 1
        cut = rank  # ranks by the first ``length`` numbers alone
        while known < max(longest, length):
            if known < length <= 2 * known:
                cut = self._paired(rank, rank, length - known)
            rank, known = self._paired(rank, rank, known), 2 * known
        suffixes = np.argsort(rank, kind="stable")
        self.heads = np.flatnonzero(np.diff(cut[suffixes], prepend=-1)).astype(np.int32)
        self.before = WaveletMatrix(text[suffixes - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])

    @staticmethod
    def _paired(rank: np.ndarray, after: np.ndarray, step: int) -> np.ndarray:
        """Ranks by what ``rank`` compares and then what ``after`` compares ``step`` further on."""
        later = np.zeros(len(rank), np.int64)
        later[: max(0, len(rank) - step)] = after[step:]
        return np.unique(rank * (int(later.max(initial=0)) + 1) + later, return_inverse=True)[1]

    def _extend(self, value: np.ndarray, low: np.ndarray, high: np.ndarray):
        """From the suffixes that begin with a passage to those that begin with ``value`` and that passage."""
        return self.smaller[value] + self.before.rank(value, low), self.smaller[value] + self.before.rank(value, high)

    def _widen(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes that share their first ``length`` numbers with the one at ``place``."""
        group = np.searchsorted(self.heads, place, "right")
        return self.heads[group - 1].astype(np.int64), np.append(self.heads, self.size)[group].astype(np.int64)

    def passages(self, text: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` passages from each ``start`` of a streamed ``text``: their places, and a number that only equal ones share.

        That number is where the suffixes that begin with the passage start in
        the index, which has to hold it. Goes backwards through all parts at
        once. A match that has grown past ``length`` is cut at its right end by
        widening the range of suffixes.
        """
        last = start + count - 1
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size, np.int64)
        for k in range(self.length - 1, -1, -1):
            low, high = self._extend(text[last + k], low, high)
        places, found = [last], [low]
        place, left = last, count - 1
        while (go := left > 0).any():
            place, left, low, high = place[go] - 1, left[go] - 1, low[go], high[go]
            low, high = self._widen(self._extend(text[place], low, high)[0])
            places.append(place)
            found.append(low)
        return np.concatenate(places), np.concatenate(found)
