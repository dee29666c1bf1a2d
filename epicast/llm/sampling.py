"""Bounded samples of training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part: the CRC-32 of its id's text
    modulo ``parts`` is ``part``. Null for a row without an id."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def sampled(rows: DataFrame, id_col: str, group: Column, size: int) -> DataFrame:
    """About ``size`` rows of every group, all rows of smaller ones.

    Rows are chosen by a hash of their id, so the sample does not depend on
    partitioning. The result has ``group`` and all columns of ``rows``.
    """
    rows = rows.withColumn("group", group)
    counts = {r["group"]: r["n"] for r in rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect() if r["group"] is not None}
    if not counts:
        return rows.where("false")
    shares = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(_STEPS, size * _STEPS // n))])
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(_STEPS)) < shares[F.col("group")])
