"""One part of an n-gram trie in Elias-Fano coded, memory-mapped levels.

A level holds the words that follow each context. A context's words are stored
relative to the last value of the context before it, so that the whole level is
one growing sequence; where each context starts is a second one. Looking up a
word is a successor search from its context's start value.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Steps of the quantised probabilities for each factor of ten.
STEPS = 512
ABSENT = 65535


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory map of their own, which is given back once unused."""
    if not values.nbytes:
        return values
    area = np.frombuffer(mmap.mmap(-1, values.nbytes), values.dtype)
    area[:] = values
    return area


def _select(words: np.ndarray, before: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Place of the ``nth`` set bit (from 0); ``before`` counts the bits set before each word."""
    at = np.searchsorted(before, nth, "right") - 1
    left, word = nth - before[at], words[at]
    place = np.zeros(len(nth), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
        up = left >= low
        left = np.where(up, left - low, left)
        place += np.where(up, width, 0)
        word = np.where(up, word >> np.uint64(width), word)
    return at * 64 + place


class EliasFano:
    """A sorted sequence of unsigned 64-bit numbers: low bits packed, high bits in unary."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        self.size = n = len(values)
        spread = (int(values[-1]) + 1) // n if n else 1
        self.width = width = min(max(spread.bit_length() - 1, 0), 62)
        low = np.zeros(n * width // 64 + 2, np.uint64)
        if width:
            start = np.arange(n, dtype=np.int64) * width
            part, shift = values & np.uint64((1 << width) - 1), (start & 63).astype(np.uint64)
            np.bitwise_or.at(low, start >> 6, part << shift)
            over = shift > 64 - width
            np.bitwise_or.at(low, (start[over] >> 6) + 1, part[over] >> (np.uint64(64) - shift[over]))
        self.low = mapped(low)
        self.top = int(values[-1]) >> width if n else -1
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros((n + self.top + 1) // 64 * 64 + 64, np.uint8)
        bits[ones] = 1
        self.high = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        set_bits = np.bitwise_count(self.high).astype(np.int64)
        self.ones = mapped(np.cumsum(set_bits) - set_bits)
        self.zeros = mapped(np.arange(len(set_bits)) * 64 - self.ones)

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), np.uint64)
        start = i * self.width
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        # Shifting twice keeps the second shift below 64.
        following = (self.low[word + 1] << np.uint64(1)) << (np.uint64(63) - shift)
        return (self.low[word] >> shift | following) & np.uint64((1 << self.width) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at the places ``i``."""
        high = _select(self.high, self.ones, i) - i
        return high.astype(np.uint64) << np.uint64(self.width) | self._low(i)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that is not below each value; the size if there is none."""
        high = (values >> np.uint64(self.width)).astype(np.int64)
        found = np.full(len(values), self.size)
        inside = np.flatnonzero(high <= self.top)
        high, wanted = high[inside], values[inside] & np.uint64((1 << self.width) - 1)
        # The elements with these high bits stand between two zeros of the unary part.
        end = _select(~self.high, self.zeros, high) - high
        start = np.where(high > 0, _select(~self.high, self.zeros, np.maximum(high - 1, 0)) - high + 1, 0)
        while len(open_ := np.flatnonzero(start < end)):
            middle = (start[open_] + end[open_]) >> 1
            below = self._low(middle) < wanted[open_]
            start[open_] = np.where(below, middle + 1, start[open_])
            end[open_] = np.where(below, end[open_], middle)
        found[inside] = start
        return found


class Level:
    """Words after each context, with counts and quantised smoothed probabilities.

    ``contexts`` and ``words`` are sorted together and hold each pair once.
    ``totals`` is the number of times each pair's context was followed by a word.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, totals: np.ndarray, prior: float) -> None:
        new = np.ones(len(contexts), bool)
        new[1:] = contexts[1:] != contexts[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(contexts))[: len(first)] - 1
        widths = words[last].astype(np.uint64) + np.uint64(1) if len(first) > 1 else np.zeros(len(first), np.uint64)
        base = np.cumsum(widths) - widths
        self.contexts = EliasFano(contexts[first])
        self.pointers = EliasFano(np.append(first, len(contexts)))
        self.words = EliasFano(words.astype(np.uint64) + np.repeat(base, last - first + 1))
        self.counts = mapped(counts.astype(np.int64))
        share = counts / (totals + prior)
        self.codes = mapped(np.minimum(np.rint(-np.log10(share) * STEPS), ABSENT - 1).astype(np.uint16))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Place of each pair in the level, or -1."""
        place = np.full(len(words), -1)
        if not self.words.size:
            return place
        distinct, back = np.unique(contexts, return_inverse=True)
        at = np.minimum(self.contexts.successor(distinct), self.contexts.size - 1)
        known = self.contexts.get(at) == distinct
        start, end = (self.pointers.get(at + k).astype(np.int64) for k in (0, 1))
        # The value before a context's first word is what its words are relative to.
        base = np.where(at > 0, self.words.get(np.maximum(start - 1, 0)) + np.uint64(1), np.uint64(0))
        asked = np.flatnonzero(known[back])
        back = back[asked]
        value = base[back] + words[asked].astype(np.uint64)
        hit = self.words.successor(value)
        right = (hit < end[back]) & (self.words.get(np.minimum(hit, self.words.size - 1)) == value)
        place[asked[right]] = hit[right]
        return place


def share(codes: np.ndarray) -> np.ndarray:
    """The probabilities that ``codes`` stand for; 0 for absent ones."""
    return np.where(codes == ABSENT, 0.0, 10.0 ** (-codes.astype(np.float64) / STEPS))
