"""Scoring with a tree ensemble inside Spark tasks.

The ensemble's arrays are broadcast once; UDFs score Arrow batches of rows,
so no row is scored alone in Python. For a recursive forecast each series
becomes one row that holds its seed values and its future weeks (bounded by
the horizon, not by the data). A block of such rows walks the horizon
together: one call of the model for each step scores all its series, and the
floored predictions feed back into the lags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicast.operators.models import TreeEnsemble
from epicast.session import ship_package


def prediction_column(spark: SparkSession, ensemble: TreeEnsemble) -> Column:
    """Floored prediction of the ensemble from its feature columns (NaN as 0)."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(ensemble)

    @F.pandas_udf(T.DoubleType())
    def score(feats: pd.DataFrame) -> pd.Series:
        p = bc.value.predict(feats.to_numpy(dtype=np.float64))
        p = np.where(np.isnan(p), 0.0, p)
        return pd.Series(np.maximum(p, 0.0))

    return score(F.struct(*[F.col(c).cast("double").alias(c) for c in ensemble.features]))


# Series that walk the horizon together.
BLOCK_SERIES = 2048


def walk_horizon(
    model: TreeEnsemble, recent: np.ndarray, features: np.ndarray, bounds: np.ndarray, lags: dict[int, int], means: dict[int, int]
) -> np.ndarray:
    """Predictions of a block of series, with one call of ``model`` per step.

    ``recent``: the last observed values of every series, the latest last and
    NaN where the history is shorter. ``features``: the future rows of all
    series, those of series ``i`` from ``bounds[i]`` to ``bounds[i + 1]``.
    ``lags`` and ``means`` give the column of each lag and trailing mean;
    these columns are filled in place.
    """
    recent, sizes = recent.copy(), np.diff(bounds)
    predictions = np.zeros(len(features))
    for step in range(sizes.max(initial=0)):
        active = np.flatnonzero(sizes > step)
        rows, known = bounds[active] + step, recent[active]
        for lag, column in lags.items():
            features[rows, column] = known[:, -lag]
        for size, column in means.items():
            features[rows, column] = sum(known[:, -back] for back in range(size, 0, -1)) / size
        found = model.predict(features[rows])
        predictions[rows] = np.maximum(np.where(np.isnan(found), 0.0, found), 0.0)
        recent[active] = np.column_stack([known[:, 1:], predictions[rows]])
    return predictions


def _seed_values(seeds: pa.ListArray, depth: int) -> np.ndarray:
    """The last ``depth`` values of every list, padded with NaN in front."""
    values, stops = seeds.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.cumsum(seeds.value_lengths().to_numpy())
    places = stops[:, None] - np.arange(depth, 0, -1)
    inside = places >= (stops - seeds.value_lengths().to_numpy())[:, None]
    return np.where(inside, np.append(values, np.nan)[np.where(inside, places, len(values))], np.nan)


def recursive_tree_forecast(
    spark: SparkSession,
    seeds: DataFrame,
    future: DataFrame,
    keys: list[str],
    ensemble: TreeEnsemble,
    lags: list[int],
    means: list[int],
    out_columns: list[str],
    value: str = "cases",
) -> DataFrame:
    """Recursive forecast of every series.

    ``seeds``: keys, week, ``value`` (the observed history; its last values
    seed the lags). ``future``: keys, step, week and every model feature
    that does not depend on the series' own values (calendar terms,
    observed weather). At each step ``<value>_lag<k>`` and
    ``<value>_mean<n>`` are rebuilt from the history followed by earlier
    predictions; the floored, unrounded prediction is appended. Series may
    have horizons of different lengths; one without future rows has no result.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(ensemble)
    exog = [c for c in ensemble.features if c in future.columns]
    given = F.struct(F.col("step").cast("int").alias("step"), "week", *[F.col(c).cast("double").alias(c) for c in exog])
    known = F.struct("week", F.col(value).cast("double").alias("value"))
    rows = seeds.select(*keys, known.alias("known"), F.lit(None).cast(future.select(given).schema[0].dataType).alias("given"))
    rows = rows.unionByName(future.select(*keys, F.lit(None).cast(seeds.select(known).schema[0].dataType).alias("known"), given.alias("given")))
    series = rows.groupBy(*keys).agg(F.array_sort(F.collect_list("known")).alias("known"), F.array_sort(F.collect_list("given")).alias("given"))
    series = series.where(F.size("given") > 0).select(*keys, F.col("known.value").alias("seeds"), "given")

    names = list(ensemble.features)
    lag_columns = {k: names.index(f"{value}_lag{k}") for k in lags if f"{value}_lag{k}" in names}
    mean_columns = {n: names.index(f"{value}_mean{n}") for n in means if f"{value}_mean{n}" in names}
    depth = max([*lags, *means])
    columns = [c for c in out_columns if c not in ("step", "week", *keys)]
    schema = T.StructType(
        [seeds.schema[k] for k in keys]
        + [T.StructField("step", T.IntegerType()), T.StructField("week", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in columns]
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SERIES):
                block = batch.slice(start, BLOCK_SERIES)
                future_rows = block.column(len(keys) + 1)
                sizes = future_rows.value_lengths().to_numpy()
                flat = future_rows.flatten()
                table = np.full((len(flat), len(names)), np.nan)
                for c in exog:
                    table[:, names.index(c)] = flat.field(c).to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                recent = _seed_values(block.column(len(keys)), depth)
                predictions = walk_horizon(bc.value, recent, table, bounds, lag_columns, mean_columns)
                owner = pa.array(np.repeat(np.arange(len(block)), sizes))
                found = [predictions if c == "prediction" else table[:, names.index(c)] for c in columns]
                yield pa.record_batch(
                    [*(block.column(k).take(owner) for k in range(len(keys))), flat.field("step"), flat.field("week"), *map(pa.array, found)],
                    names=schema.fieldNames(),
                )

    return series.mapInArrow(walk, schema)
