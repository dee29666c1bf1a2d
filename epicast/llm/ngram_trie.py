"""A compact n-gram trie: monotone sequences in Elias-Fano form.

The first level holds the contexts, the second the words that follow each.
A word is stored relative to its context: the context's rank comes before it,
which makes the whole level one monotone sequence. A look-up finds the rank of
the context and then searches for the successor among that context's words.
Counts are quantised on a logarithmic scale.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Steps of the quantised logarithm per doubling of a count.
STEPS = 12


class Monotone:
    """Ascending distinct 64-bit numbers in Elias-Fano form.

    The upper part of every number is a run length in a bit vector; the lower
    part takes a fixed number of bytes. Both lie in a memory-mapped file.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.width = (max(0, spread.bit_length() - 1) + 7) // 8
        high = (values >> np.uint64(8 * self.width) if self.width < 8 else values * np.uint64(0)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if self.size else 0) + self.size + 1, np.uint8)
        bits[high + np.arange(self.size)] = 1
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        self._bits, self._low = mapped(np.packbits(bits)), mapped(np.ascontiguousarray(low).ravel())
        self._length = len(bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Places of the wanted numbers, -1 for those that are not there."""
        if not self.size:
            return np.full(len(wanted), -1)
        gaps = np.flatnonzero(np.unpackbits(self._bits, count=self._length) == 0)
        stops = gaps - np.arange(len(gaps))
        low = np.zeros((self.size, 8), np.uint8)
        low[:, : self.width] = self._low.reshape(self.size, self.width)
        low = low.view("<u8").ravel()
        high = wanted >> np.uint64(8 * self.width)
        rest = wanted - (high << np.uint64(8 * self.width))
        inside = high < len(stops)
        bucket = np.where(inside, high, 0).astype(np.int64)
        start, end = np.where(bucket > 0, stops[bucket - 1], 0), stops[bucket]
        stop = end
        for _ in range(int((end - start).max(initial=0)).bit_length()):
            middle = (start + stop) // 2
            below = (start < stop) & (low[np.minimum(middle, self.size - 1)] < rest)
            start, stop = np.where(below, middle + 1, start), np.where(below, stop, np.maximum(start, middle))
        found = inside & (start < end) & (low[np.minimum(start, self.size - 1)] == rest)
        return np.where(found, start, -1)


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory-mapped file that vanishes with its last use."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.memmap(file, values.dtype, "r")


def quantised(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale in 16 bits; 0 stays 0 and 1 is exact."""
    return np.where(counts > 0, 1 + np.round(STEPS * np.log2(np.maximum(counts, 1))), 0).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp2((codes.astype(float) - 1) / STEPS), 0.0)


class NgramLevels:
    """Counts of n-grams; a key has the context in its upper 32 bits and the
    word in its lower ones."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` ascend and are distinct."""
        contexts, ranks = np.unique(keys >> np.uint64(32), return_inverse=True)
        self.contexts = Monotone(contexts)
        self.words = Monotone((ranks.astype(np.uint64) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF)))
        self.codes = mapped(quantised(counts))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts of the keys; 0 for unseen ones."""
        out = np.zeros(len(keys), np.uint16)
        rank = self.contexts.find(keys >> np.uint64(32))
        known = np.flatnonzero(rank >= 0)
        relative = (rank[known].astype(np.uint64) << np.uint64(32)) | (keys[known] & np.uint64(0xFFFFFFFF))
        place = self.words.find(relative)
        out[known[place >= 0]] = self.codes[place[place >= 0]]
        return out
