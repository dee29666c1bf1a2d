"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table is unexpectedly large; a larger table is returned
    unmarked and joins by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# A key is hot from this share of all rows on, so there are few such keys.
HOT_SHARE = 1 / 64


def join_dimension(df: DataFrame, dim: DataFrame, key: str, dim_key: str, how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """Joins rows to a dimension, which has one row for each ``dim_key``.

    ``how`` is ``inner``, ``left`` or ``left_semi``. A dimension of at most
    ``max_rows`` (default: ``BROADCAST_ROW_LIMIT``) is broadcast. Beyond that the join shuffles, which would bring all rows of a
    hot key into one task; the few hot keys are therefore looked up in a
    broadcast part of the dimension, and rows without a key stay where they are.
    """
    max_rows = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    if dim.limit(max_rows + 1).count() <= max_rows:
        return df.join(F.broadcast(dim), df[key] == dim[dim_key], how)
    counts = df.groupBy(F.col(key).alias("key")).count()
    total = counts.agg(F.sum("count")).scalar()
    hot = [r["key"] for r in counts.where(F.col("key").isNotNull() & (F.col("count") > total * HOT_SHARE)).collect()]
    apart = F.col(key).isNull() | F.col(key).isin(hot)
    few = dim.where(F.col(dim_key).isin(hot))
    busy = df.where(apart).join(F.broadcast(few), F.col(key) == F.col(dim_key), how)
    return busy.unionByName(df.where(~apart).join(dim, F.col(key) == F.col(dim_key), how))
