"""Words of many texts at once, as arrays: boundaries, 64-bit hashes and hashes of word windows.

A word is a run of characters other than blanks, tabs and line ends (U+0020 and U+0009 to U+000D).
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Written between two texts; long enough that no character window of four reaches from one into the next.
GAP = "\n\n\n"
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _PRIME
    return values ^ (values >> np.uint64(32))


@cache
def _lower_table() -> np.ndarray:
    low = np.arange(0x10000, dtype=np.uint32)
    for i in range(0x10000):
        other = chr(i).lower()
        if len(other) == 1:
            low[i] = ord(other)
    return low


class Texts:
    """Code points of several texts in one array, and the words in it.

    ``ascii_as`` holds 128 code points to read the first 128 characters as.
    """

    def __init__(self, texts: list[str], fold_case: bool = False, ascii_as: np.ndarray | None = None):
        joined = GAP.join([*texts, ""])
        self.chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        if fold_case and len(self.chars):
            low = _lower_table()
            self.chars = np.where(self.chars < 0x10000, low[np.minimum(self.chars, 0xFFFF)], self.chars)
        if ascii_as is not None:
            self.chars = np.where(self.chars < 128, ascii_as[np.minimum(self.chars, 127)], self.chars)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        #: First character of each text; each text is followed by the gap.
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + len(GAP))[:-1]]).astype(np.int64)
        space = (self.chars == 32) | ((self.chars >= 9) & (self.chars <= 13))
        self.in_word = ~space
        first = self.in_word.copy()
        first[1:] &= space[:-1]
        self.word_start = np.flatnonzero(first)
        #: Words before each text, and after the last one.
        self.word_bounds = np.searchsorted(self.word_start, np.append(self.starts, len(self.chars)))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per character over each text."""
        return np.add.reduceat(values, self.starts, dtype=np.int64 if values.dtype.kind in "bui" else None)

    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def word_text(self) -> np.ndarray:
        """Index of the text each word is in."""
        return np.repeat(np.arange(len(self.starts)), self.word_counts())

    def word_hashes(self) -> np.ndarray:
        """64-bit hash of each word's characters in their order."""
        if not len(self.word_start):
            return np.zeros(0, np.uint64)
        at = np.flatnonzero(self.in_word)
        first = np.searchsorted(at, self.word_start)
        sizes = np.diff(np.append(first, len(at)))
        place = np.arange(len(at)) - np.repeat(first, sizes)
        powers = np.cumprod(np.full(int(sizes.max()), _PRIME | np.uint64(1)), dtype=np.uint64)
        terms = (self.chars[at].astype(np.uint64) + np.uint64(0x51ED27)) * powers[place]
        return mix(np.add.reduceat(terms, first))


def window_hashes(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words that lies in one text, and the index of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _PRIME + words[k:k + n]
    first = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(total[first]), first
