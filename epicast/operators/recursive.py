"""Recursive forecasting with a linear scorer, entirely inside the JVM.

Each step's prediction becomes the next step's most recent value. With a
linear scorer over lags and trailing means the whole horizon is one
``aggregate`` fold over an array per series, so the recursion runs in
generated code with no Python and no iterative job chain. The state of a
series is the list of its last values (history followed by predictions),
bounded by the longest lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicast.functions.numeric import clip_nonnegative


def _lag(buf: Column, k: int) -> Column:
    return F.element_at(buf, -k)


def _mean(buf: Column, n: int) -> Column:
    total = _lag(buf, 1)
    for k in range(2, n + 1):
        total = total + _lag(buf, k)
    return total / F.lit(float(n))


def linear_score(
    buf: Column, terms: list[tuple[str, float]], exog: Column | None = None, intercept: float = 0.0
) -> Column:
    """Sum of coefficient * term over ``terms`` in the order given, plus an
    intercept.

    A term is ``lagK`` (K-th last value), ``meanN`` (mean of the last N
    values) or the name of a field of ``exog`` (a per-step struct).
    """
    total = None
    for name, coef in terms:
        if name.startswith("lag") and name[3:].isdigit():
            value = _lag(buf, int(name[3:]))
        elif name.startswith("mean") and name[4:].isdigit():
            value = _mean(buf, int(name[4:]))
        else:
            value = exog[name]
        term = F.lit(float(coef)) * value
        total = term if total is None else total + term
    return total + F.lit(float(intercept)) if intercept else total


def recursive_linear(
    seeds: DataFrame,
    keys: list[str],
    seed_col: str,
    steps: Column,
    terms: list[tuple[str, float]],
    window: int,
    exog_field: str | None = None,
    intercept: float = 0.0,
) -> DataFrame:
    """Walks ``steps`` (an array column: step numbers, or per-step structs of
    exogenous values) from each series' seed values.

    ``seed_col`` holds the series' last values in time order (at least
    ``window`` of them). Every prediction is floored at 0, appended
    unrounded and fed back. Returns ``keys`` plus ``preds``: the predictions
    in step order.
    """
    init = F.struct(
        F.slice(F.col(seed_col), -window, window).alias("buf"),
        F.array().cast("array<double>").alias("preds"),
    )

    def step(acc, x):
        p = clip_nonnegative(linear_score(acc["buf"], terms, x if exog_field else None, intercept))
        return F.struct(
            F.concat(F.slice(acc["buf"], 2, window - 1), F.array(p)).alias("buf"),
            F.concat(acc["preds"], F.array(p)).alias("preds"),
        )

    folded = seeds.select("*", F.aggregate(steps, init, step).alias("__state"))
    return folded.select(*seeds.columns, F.col("__state.preds").alias("preds"))
