"""Numeric helpers for predictions and landed measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null so that aggregates skip it instead of propagating it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip_nonnegative(col: Column | str) -> Column:
    """Floors a prediction at zero without rounding; NaN counts as zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.greatest(F.lit(0.0), F.nanvl(c.cast("double"), F.lit(0.0)))
