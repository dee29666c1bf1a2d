"""Documents that contain items of a benchmark.

A document is compared with each benchmark item in windows of as many words
as the item has. Windows are fingerprinted by SimHash over their five-word
shingles. An index of eight blocks of eight bits finds every item whose
fingerprint differs in at most ``RADIUS`` bits: one of the blocks then
differs in at most ``RADIUS // 8`` bits. The share of common shingles,
weighted by how often they occur, decides.

Only windows that share enough shingles with the benchmark as a whole are
fingerprinted, since no other window can reach the threshold. The benchmark
travels to the tasks in parts of at most ``PART_BYTES``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from epicast.llm.text_arrays import row_slices, shingles_of, texts_of, words_of
from epicast.session import ship_package

RADIUS, BLOCKS = 23, 8
PART_BYTES = 16 << 20

_BIT = np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(x).count("1") for x in range(256)], np.uint8)


def _simhash(shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Fingerprints of the given runs of shingles, as rows of eight bytes."""
    out = np.empty((len(starts), BLOCKS), np.uint8)
    for k, (a, b) in enumerate(zip(starts, stops)):
        votes = ((shingles[a:b, None] >> _BIT) & np.uint64(1)).sum(axis=0)
        out[k] = np.packbits(2 * votes > np.uint64(b - a))
    return out


class _Items:
    """Benchmark items of one length in words."""

    def __init__(self, size: int, ids: list[int], shingles: list[np.ndarray]):
        self.size, self.ids = size, ids
        self.counts = [Counter(x.tolist()) for x in shingles]
        joined = np.concatenate(shingles)
        stops = np.cumsum([len(x) for x in shingles])
        self.prints = _simhash(joined, stops - len(shingles[0]), stops)
        # for each block and value, the items whose block is near that value
        values = np.arange(256, dtype=np.uint8)[:, None]
        self.near = [_ONES[values ^ self.prints[:, b]] <= RADIUS // BLOCKS for b in range(BLOCKS)]

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of fingerprint and item that differ in at most RADIUS bits."""
        found = reduce(np.logical_or, (near[prints[:, b]] for b, near in enumerate(self.near)))
        windows, items = np.nonzero(found)
        distance = _ONES[prints[windows] ^ self.prints[items]].sum(axis=1)
        return windows[distance <= RADIUS], items[distance <= RADIUS]


def _matches(benchmark: list[tuple[int, str]], size: int, share: float):
    """Function from a text column to the best similarity and first word
    (negative) by row number and item."""

    def prepared() -> tuple[np.ndarray, list[_Items]]:
        words = words_of(texts_of(pa.array([text for _, text in benchmark], pa.string())))
        shingles, bounds = shingles_of(words, size)
        lengths = np.diff(words.bounds)
        groups = []
        for length in np.unique(lengths[lengths >= size]):
            rows = np.flatnonzero(lengths == length)
            groups.append(_Items(int(length), [benchmark[r][0] for r in rows], [shingles[bounds[r] : bounds[r + 1]] for r in rows]))
        return np.unique(shingles), groups

    def of_column(column: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        if "ready" not in state:
            known, groups = prepared()
            sieve = np.zeros(1 << 22, bool)
            sieve[(known >> np.uint64(42)).astype(np.int64)] = True
            state["ready"] = known, groups, sieve
        known, groups, sieve = state["ready"]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for row, texts in row_slices(column) if groups else ():
            shingles, bounds = shingles_of(words_of(texts), size)
            hits = np.flatnonzero(sieve[(shingles >> np.uint64(42)).astype(np.int64)])
            hits = hits[np.isin(shingles[hits], known)]
            for items in groups if len(hits) else ():
                for r, start, item, similarity in _windows(items, shingles, bounds, hits, size, share):
                    key = (row + r, items.ids[item])
                    best[key] = max(best.get(key, (0.0, 0)), (similarity, -start))
        return best

    state: dict = {}
    return of_column


def _reported(find):
    """Arrow function: id, text -> id, item, first word and similarity."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = find(batch.column(1))
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array([r for r, _ in best], pa.int64())),
                    pa.array([i for _, i in best], pa.int64()),
                    pa.array([-s for _, s in best.values()], pa.int64()),
                    pa.array([x for x, _ in best.values()], pa.float64()),
                ],
                names=["id", "item_id", "first_word", "similarity"],
            )

    return of_batches


def _finders(benchmark: DataFrame, item_col: str, text_col: str, size: int, percent: int) -> list:
    """A search function for each part of the benchmark."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return [_matches([tuple(row) for row in items.where(part == k).collect()], size, percent / 100) for k in range(parts)]


def _windows(items: _Items, shingles: np.ndarray, bounds: np.ndarray, hits: np.ndarray, size: int, share: float) -> Iterator[tuple[int, int, int, float]]:
    """Row, first word, item and similarity of the windows that match."""
    length = items.size - size + 1
    least = int(np.ceil(share * length))
    # the first common shingle comes within the part of a window that may differ
    starts = np.unique(hits[:, None] - np.arange(length - least + 1))
    starts = starts[starts >= 0]
    rows = np.searchsorted(bounds, starts, side="right") - 1
    stops = np.minimum(starts + length, bounds[rows + 1])
    enough = np.searchsorted(hits, stops) - np.searchsorted(hits, starts) >= least
    starts, stops, rows = starts[enough], stops[enough], rows[enough]
    for a in range(0, len(starts), 4096):
        windows, found = items.within_radius(_simhash(shingles, starts[a : a + 4096], stops[a : a + 4096]))
        for window, item in zip(windows + a, found):
            own = Counter(shingles[starts[window] : stops[window]].tolist())
            common = (own & items.counts[item]).total()
            similarity = common / (own.total() + length - common)
            if similarity >= share:
                yield int(rows[window]), int(starts[window] - bounds[rows[window]]), int(item), similarity


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Documents that hold a benchmark item, with where and how similar.

    Returns ``id_col``, ``item_id``, ``first_word`` (place of the best window,
    words counted from 0) and ``similarity``, one row per row of ``docs`` and
    item that match. Null and empty texts and items with fewer words than a
    shingle match nothing; repeated rows and items are reported each.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(texts.dtypes)['id']}, item_id long, first_word long, similarity double"
    found = [texts.mapInArrow(_reported(find), schema) for find in _finders(benchmark, item_col, item_text_col, shingle_words, percent)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all columns."""
    ship_package(docs.sparkSession)
    for find in _finders(benchmark, item_col, item_text_col, shingle_words, percent):
        docs = docs.where(_finds_nothing(find)(F.col(text_col)))
    return docs


def _finds_nothing(find):
    @arrow_udf("boolean")
    def clean(column: pa.Array) -> pa.Array:
        out = np.ones(len(column), bool)
        out[np.array([row for row, _ in find(column)], np.int64)] = False
        return pa.array(out)

    return clean
