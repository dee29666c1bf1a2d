"""Display texts of report figures (Brazilian conventions)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Month abbreviations in Portuguese, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dotted_thousands(col: Column | str) -> Column:
    """Whole number with '.' between groups of three digits (12345 -> 12.345)."""
    return F.translate(F.format_number(_col(col).cast("long"), 0), ",", ".")


def day_month_year(col: Column | str) -> Column:
    """Date as dd/MM/yyyy."""
    return F.date_format(_col(col), "dd/MM/yyyy")


@F.pandas_udf(T.StringType())
def _one_decimal(values: pd.Series) -> pd.Series:
    # Python formats from the exact binary value, ties to even.
    return values.map(lambda v: None if pd.isna(v) else format(float(v), ".1f"))


def one_decimal(col: Column | str) -> Column:
    """Number rounded to one decimal from its exact value, ties to even."""
    return _one_decimal(_col(col).cast("double"))


def month_abbrev(month: Column | str) -> Column:
    """Portuguese three-letter month name of a month number."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    m = _col(month).cast("int")
    return F.when(m.between(1, 12), F.element_at(names, m))
