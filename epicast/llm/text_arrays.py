"""Words and shingles of whole Arrow text columns as numpy arrays.

A word is a maximal run of characters other than space and the ASCII
controls tab to carriage return; A-Z are lower-cased first. Words are
compared by 64-bit hashes. Everything is computed for many rows at once, in
slices of bounded size, so neither long texts nor large batches need more
than a few dozen megabytes of scratch memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once.
SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _BYTE_VALUES[_LOWER]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash multiplier and of its inverse modulo 2**64."""
    if len(_powers["up"]) <= n:
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; a one-to-one mapping."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Texts(NamedTuple):
    """UTF-8 bytes of some rows; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashed words of some rows; row i has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a text column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if column.offset or not len(column):
        column = pa.concat_arrays([column, pa.array([""], pa.large_string())])[: len(column)]
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return Texts(raw[: bounds[-1]], bounds)


def row_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cuts a text column into runs of whole rows of about ``max_bytes`` each.

    Yields the number of the first row and the texts; a longer row comes alone.
    """
    data, offsets = texts_of(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(rows, max(stop, row + 1))
        yield row, Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def _pieces(space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts bytes before white space into pieces of about the slice size."""
    start, n = 0, len(space)
    while start < n:
        stop = start + SLICE_BYTES
        if stop < n:
            near = np.flatnonzero(space[stop : stop + 4096])
            later = near if len(near) else np.flatnonzero(space[stop:])
            stop = stop + int(later[0]) if len(later) else n
        yield start, min(stop, n)
        start = stop


def words_of(texts: Texts) -> Words:
    """All words of the rows, in order, with their byte positions."""
    data, offsets = texts
    n = len(data)
    space = _IS_SPACE[data]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    starts = ~space
    ends = starts.copy()
    starts[1:] &= space[:-1] | first[1:n]
    ends[:-1] &= space[1:] | first[1:n]
    starts = np.flatnonzero(starts)
    ends = np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    for a, b in _pieces(space):
        i, j = np.searchsorted(starts, [a, b])
        up, down = _power_tables(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * up[: b - a], out=sums[1:])
        s = starts[i:j] - a
        hashes[i:j] = (sums[ends[i:j] - a] - sums[s]) * down[s]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def word_hash(word: str) -> int:
    """The hash that :func:`words_of` gives a single word."""
    return int(words_of(texts_of(pa.array([word])))[0][0])


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the bounds of each row.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none. Repeats are kept.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(out_bounds[-1], np.uint64)
    # the word at which each shingle starts
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], sizes)
    if len(hashes) >= size:
        runs = hashes[: len(hashes) - size + 1] * weights[0]
        for k in range(1, size):
            runs += hashes[k : len(hashes) - size + 1 + k] * weights[k]
        full = np.repeat(counts >= size, sizes)
        out[full] = runs[at[full]]
    for length in range(1, size):
        rows = np.flatnonzero(counts == length)
        if len(rows):
            short = sum(hashes[bounds[rows] + k] * weights[k] for k in range(length))
            out[out_bounds[rows]] = short + np.uint64(length)
    return mix(out), out_bounds


def shingle_sets(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, with the rows' bounds."""
    hashes, bounds = shingles_of(words, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(sets) if sets else hashes), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
