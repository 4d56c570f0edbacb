"""Elias-Fano lists and an n-gram trie made of them."""

from __future__ import annotations

import mmap

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
#: For each byte and each of its zeros in order, the zero's place in the byte.
_ZERO_AT = np.zeros((256, 9), np.uint8)
for _byte in range(256):
    _places = [k for k in range(8) if not _byte >> k & 1]
    _ZERO_AT[_byte, :len(_places)] = _places


class EliasFano:
    """A rising list of integers in about 2 + log2(range / length) bits each.

    The low bits of each value are stored as they are; the high bits as a bit
    vector with a one per value and a zero per step of the high part. A value
    is found among those that share its high part, without decoding the list.
    """

    def __init__(self, values: np.ndarray):
        self.length = len(values)
        top = int(values[-1]) + 1 if self.length else 1
        self.low_bits = max(0, (top // max(self.length, 1)).bit_length() - 1)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= self.low_bits)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.steps = int(high[-1]) + 1 if self.length else 1
        bits = np.zeros(-(-(self.length + self.steps) // 64) * 64, np.uint8)
        bits[high + np.arange(self.length)] = 1
        packed = np.packbits(bits, bitorder="little")
        # One memory map holds both parts, outside the heap of the interpreter.
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype(kind)
        self._map = mmap.mmap(-1, max(1, packed.nbytes + low.nbytes))
        self._high = np.frombuffer(self._map, np.uint8, len(packed))
        self._low = np.frombuffer(self._map, np.uint8, low.nbytes, packed.nbytes).view(kind) if low.nbytes else low
        self._high[:] = packed
        self._low[:] = low
        words = _ONES[packed].reshape(-1, 8).sum(axis=1, dtype=np.int64)
        self._zeros = np.concatenate([[0], np.cumsum(64 - words)])

    @property
    def nbytes(self) -> int:
        return len(self._map)

    def _before_step(self, step: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``step``: the ones before the zero of that number."""
        word = np.maximum(np.searchsorted(self._zeros, step, side="left") - 1, 0)
        octets = self._high.reshape(-1, 8)[word]
        # Zeros up to and with each byte of the word, and the byte that has the one sought.
        upto = np.cumsum(8 - _ONES[octets], axis=1, dtype=np.int8)
        left = (step - self._zeros[word]).astype(np.int8)
        byte = np.minimum((upto < left[:, None]).sum(axis=1), 7)
        row = np.arange(len(step))
        inside = left - np.where(byte > 0, upto[row, byte - 1], 0) - 1
        place = word * 64 + byte * 8 + _ZERO_AT[octets[row, byte], inside]
        return np.where(step > 0, place + 1 - step, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value in the list, or -1."""
        found = np.full(len(values), -1, np.int64)
        for k in range(0, len(values), 65_536 if self.length else len(values) + 1):
            part = values[k:k + 65_536]
            high = (part >> np.uint64(self.low_bits)).astype(np.int64)
            inside = np.flatnonzero(high < self.steps) if self.length else np.zeros(0, np.int64)
            low = (part[inside] & np.uint64((1 << self.low_bits) - 1)).astype(self._low.dtype)
            start, end = self._before_step(high[inside]), self._before_step(high[inside] + 1)
            last = end
            while True:  # binary search for the first low part that is not below
                open_ = start < end
                if not open_.any():
                    break
                middle = (start + end) // 2
                less = open_ & (self._low[np.minimum(middle, self.length - 1)] < low)
                end = np.where(open_ & ~less, middle, end)
                start = np.where(less, middle + 1, start)
            there = (start < last) & (self._low[np.minimum(start, self.length - 1)] == low)
            found[k + inside[there]] = start[there]
        return found


class Successors:
    """One level of a trie: which words follow each entry of the level above, and a quantised probability for each.

    A successor is stored as its number among the level's words plus the start
    of its context's own range, so that the whole level rises and one list
    holds all contexts. The context's place in the level above points to its
    range. Probabilities are numbers of two bytes: 32 levels to a power of ten,
    without a lower bound, and 0 for a successor not seen.
    """

    LEVELS = 32

    def __init__(self, contexts: np.ndarray, words: np.ndarray, probabilities: np.ndarray):
        """``contexts`` are places in the level above. The pairs must be distinct and in order."""
        names = np.unique(words)
        self.names, self.width = EliasFano(names), np.uint64(max(len(names), 1))
        self.entries = EliasFano(contexts.astype(np.uint64) * self.width + np.searchsorted(names, words).astype(np.uint64))
        self.codes = np.zeros(len(words), np.uint16)
        seen = probabilities > 0
        self.codes[seen] = np.clip(np.rint(-np.log10(probabilities[seen]) * self.LEVELS) + 1, 1, 65_535)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The place of each word after its context, or -1. A context of -1 has no successors."""
        name = self.names.find(words)
        known = np.flatnonzero((contexts >= 0) & (name >= 0))
        found = np.full(len(words), -1, np.int64)
        found[known] = self.entries.find(contexts[known].astype(np.uint64) * self.width + name[known].astype(np.uint64))
        return found

    def codes_at(self, places: np.ndarray) -> np.ndarray:
        """The codes of the probabilities at some places; 0 for -1."""
        codes = np.zeros(len(places), np.uint16)
        codes[places >= 0] = self.codes[places[places >= 0]]
        return codes


class NgramTrie:
    """Words, their successors, and the successors of those, as far as ``grow`` adds levels."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, probabilities: np.ndarray):
        """The pairs must be distinct and in order."""
        known, pointer = np.unique(contexts, return_inverse=True)
        self.contexts, self.levels = EliasFano(known), [Successors(pointer, successors, probabilities)]

    def grow(self, places: np.ndarray, successors: np.ndarray, probabilities: np.ndarray) -> None:
        """Add a level below the last one, whose entries ``places`` points to."""
        self.levels.append(Successors(places, successors, probabilities))

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The place of each pair in the first level of successors, or -1."""
        return self.levels[0].find(self.contexts.find(contexts), successors)

    @classmethod
    def probability(cls, codes: np.ndarray) -> np.ndarray:
        return np.where(codes > 0, 10.0 ** ((1.0 - codes) / Successors.LEVELS), 0.0)
