"""Feature columns of weekly series: calendar terms, lags and trailing means.

All windows of one series use the same ``Window.partitionBy(*keys)`` spec as
the densifying step, so Spark sorts once per series and never shuffles
again. Lags count rows, which is why they run on dense series only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicast.functions.dates import cyclic_week, iso_week


def series_window(keys: list[str], week: str = "week"):
    return Window.partitionBy(*keys).orderBy(week)


def lag_columns(keys: list[str], col: str, lags: list[int], week: str = "week") -> list:
    """``<col>_lag<k>``: the value ``k`` rows earlier in the same series."""
    w = series_window(keys, week)
    return [F.lag(F.col(col), k).over(w).cast("double").alias(f"{col}_lag{k}") for k in lags]


def trailing_mean_columns(keys: list[str], col: str, windows: list[int], week: str = "week", prefix: str | None = None) -> list:
    """``<col>_mean<n>``: mean of the ``n`` rows before, the row itself
    excluded; null until ``n`` earlier rows exist."""
    w = series_window(keys, week)
    out = []
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        out.append(
            F.when(F.count(F.col(col)).over(frame) == n, F.avg(F.col(col)).over(frame))
            .cast("double")
            .alias(f"{prefix or col}_mean{n}")
        )
    return out


def calendar_columns(week: str = "week", with_month: bool = True) -> list:
    """ISO week, optionally month, and the cyclic week encoding."""
    wk = iso_week(week)
    sin, cos = cyclic_week(wk)
    cols = [wk.cast("int").alias("iso_week")]
    if with_month:
        cols.append(F.month(week).cast("int").alias("month"))
    cols += [sin.alias("week_sin"), cos.alias("week_cos")]
    return cols


def history_features(weekly: DataFrame, keys: list[str], lags: list[int], windows: list[int]) -> DataFrame:
    """Calendar terms, case lags and trailing means of dense weekly counts;
    rows lacking any value (the warm-up weeks) are dropped."""
    feats = weekly.select(
        *keys,
        "week",
        "cases",
        *calendar_columns("week", with_month=True),
        *lag_columns(keys, "cases", lags),
        *trailing_mean_columns(keys, "cases", windows),
    )
    return feats.na.drop("any")


def weather_features(
    joined: DataFrame,
    keys: list[str],
    measures: list[str],
    case_lags: list[int],
    weather_lags: list[int],
    lagged_measures: list[str],
) -> DataFrame:
    """Weekly weather, cases, calendar terms, case lags and weather lags;
    rows with any null are dropped."""
    weather_lag_cols = []
    w = series_window(keys)
    for k in weather_lags:
        for m in lagged_measures:
            weather_lag_cols.append(F.lag(F.col(m), k).over(w).cast("double").alias(f"{m}_lag{k}"))
    feats = joined.select(
        *keys,
        "week",
        *[F.col(m).cast("double").alias(m) for m in measures],
        "cases",
        *calendar_columns("week", with_month=False),
        *lag_columns(keys, "cases", case_lags),
        *weather_lag_cols,
    )
    return feats.na.drop("any")


def last_rows(weekly: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The last ``n`` weeks of each series with their recency (1 = last) and
    whether the series has at least ``n`` weeks."""
    w_desc = Window.partitionBy(*keys).orderBy(F.desc("week"))
    whole = Window.partitionBy(*keys)
    ranked = weekly.select(
        *keys,
        "week",
        "cases",
        F.row_number().over(w_desc).cast("int").alias("recency"),
        (F.count(F.lit(1)).over(whole) >= n).alias("complete"),
    )
    return ranked.where(F.col("recency") <= n)


def label_cutoff(week: str, cutoff, before: str = "train", after: str = "test"):
    return F.when(F.col(week) < F.lit(cutoff), F.lit(before)).otherwise(F.lit(after))


def label_gap(week: str, train_end, test_start, test_end):
    """'train' before ``train_end``, 'test' in [test_start, test_end), else 'skip'."""
    w = F.col(week)
    return (
        F.when(w < F.lit(train_end), F.lit("train"))
        .when((w >= F.lit(test_start)) & (w < F.lit(test_end)), F.lit("test"))
        .otherwise(F.lit("skip"))
    )


def label_fraction(df: DataFrame, keys: list[str], fraction: float = 0.9, week: str = "week"):
    """'fit' for the first floor(fraction * n) rows of each series in week
    order, 'validate' for the rest."""
    w = Window.partitionBy(*keys).orderBy(week)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    # Decimal arithmetic, so that floor(0.9 * 10) is 9 and not 8.
    k = F.floor(n.cast("decimal(20,0)") * F.lit(str(fraction)).cast("decimal(10,6)"))
    return df.withColumn(
        "split", F.when(F.row_number().over(w) <= k, F.lit("fit")).otherwise(F.lit("validate"))
    )
