"""Series that run ahead of others: best lagged correlation over all pairs.

Series are packed into blocks, and every task holds two blocks, so memory
stays the same for any number of series. Sums of products of whole numbers are
exact in doubles, so a correlation does not depend on how the series are
grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicast.session import ship_package

BLOCK_SERIES = 512


def lagged_correlations(own: np.ndarray, other: np.ndarray, lead: int) -> np.ndarray:
    """Correlation of each row of ``own`` with each row of ``other`` ``lead``
    steps earlier, to six decimals; ``-inf`` where one of them never varies."""
    x, y = own[:, lead:], other[:, : other.shape[1] - lead]
    n = x.shape[1]
    together = n * (x @ y.T) - np.outer(x.sum(axis=1), y.sum(axis=1))
    spread_x, spread_y = (n * (v * v).sum(axis=1) - v.sum(axis=1) ** 2 for v in (x, y))
    varies = np.outer(spread_x > 0, spread_y > 0)
    spread = np.sqrt(np.where(spread_x > 0, spread_x, 1))[:, None] * np.sqrt(np.where(spread_y > 0, spread_y, 1))
    return np.where(varies, np.round(np.clip(together / spread, -1, 1), 6), -np.inf)


def _best_leads(max_lead: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, others = np.array(row["names"], dtype=object), np.array(row["others"], dtype=object)
                own, other = (np.array(row[c], dtype=float) for c in ("own", "other"))
                best = np.full(len(names), -np.inf)
                leader, steps = np.zeros(len(names), dtype=int), np.zeros(len(names), dtype=int)
                itself = names[:, None] == others[None, :]
                for lead in range(1, max_lead + 1):
                    found = np.where(itself, -np.inf, lagged_correlations(own, other, lead))
                    # others are sorted by name: the first of equals has the smallest
                    at = found.argmax(axis=1)
                    value = found[np.arange(len(names)), at]
                    better = value > best
                    best[better], leader[better], steps[better] = value[better], at[better], lead
                kept = np.isfinite(best)
                yield pa.record_batch(
                    [
                        pa.array(names[kept], pa.string()), pa.array(others[leader[kept]], pa.string()),
                        pa.array(steps[kept].astype(np.int32)), pa.array(best[kept] + 0.0),
                    ],
                    names=["series", "leader", "lead", "correlation"],
                )

    return of_batches


def best_leaders(series: DataFrame, max_lead: int) -> DataFrame:
    """The other series that each one follows most closely.

    ``series`` has a text ``series`` and an array ``values`` of whole numbers,
    equally long and without nulls in all rows. Returns ``series``, ``leader``,
    ``lead`` (1 to ``max_lead`` steps) and ``correlation``: the highest rounded
    correlation, ties going to the shorter lead, then to the smaller name.
    Series without any correlation are left out.
    """
    ship_package(series.sparkSession)
    blocks = max(1, -(-series.count() // BLOCK_SERIES))
    packed = series.groupBy(F.pmod(F.xxhash64("series"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("series", "values"))).alias("s")
    )
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    left = packed.select("block", F.explode(numbers).alias("with"), F.col("s.series").alias("names"), F.col("s.values").alias("own"))
    right = packed.select(F.col("block").alias("with"), F.col("s.series").alias("others"), F.col("s.values").alias("other"))
    pairs = left.join(right, "with").repartition(F.col("block"), F.col("with"))
    found = pairs.select("names", "own", "others", "other").mapInArrow(
        _best_leads(max_lead), "series string, leader string, lead int, correlation double"
    )
    first = F.min(F.struct((-F.col("correlation")).alias("neg"), "lead", "leader", "correlation")).alias("b")
    return found.groupBy("series").agg(first).select("series", "b.leader", "b.lead", "b.correlation")
