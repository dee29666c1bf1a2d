"""Forecast tables: merging submitted runs, series figures and alignment.

Model jobs submit forecast rows keyed by model, district, location (null for
the whole district), origin week and predicted week. Re-runs repeat keys;
the row created last wins, ties to the larger forecast id. A *series* is one
model, district, location and origin week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGE_KEY = ["model", "district", "location", "origin_week", "week"]
SERIES_KEY = ["model", "district", "location", "origin_week"]
RUN_COLUMNS = ["model", "district", "location", "origin_week", "week", "prediction", "created_at", "forecast_id"]


def latest_runs(runs: DataFrame) -> DataFrame:
    """One row per merge key: the latest run's row, null prediction included.

    A single aggregation with map-side combining, so a key repeated by many
    re-runs costs one row per task before the shuffle. The result does not
    depend on arrival order and merging it again changes nothing.
    """
    winner = F.max(F.struct("created_at", "forecast_id", "prediction")).alias("w")
    return runs.groupBy(*MERGE_KEY).agg(winner).select(
        *MERGE_KEY, "w.prediction", "w.created_at", "w.forecast_id"
    )


def merge_runs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert of ``incoming`` runs into the ``current`` forecast table."""
    return latest_runs(current.select(*RUN_COLUMNS).unionByName(incoming.select(*RUN_COLUMNS)))


def merge_with_actions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert of ``incoming`` runs into ``current``, telling what became of
    every forecast.

    ``action`` is ``inserted`` for a key that ``current`` lacked, ``replaced``
    for one that a new run took over, and ``kept`` otherwise, so a replayed
    run keeps everything. ``previous_prediction`` is the one in ``current``.
    """
    order = ["created_at", "forecast_id", "held", "prediction"]
    both = current.select(*RUN_COLUMNS, F.lit(True).alias("held")).unionByName(
        incoming.select(*RUN_COLUMNS, F.lit(False).alias("held"))
    )
    merged = both.groupBy(*MERGE_KEY).agg(
        F.max(F.struct(*order)).alias("w"), F.max(F.when(F.col("held"), F.struct(*order))).alias("before")
    )
    action = F.when(F.col("before").isNull(), "inserted").when(F.col("w.held"), "kept").otherwise("replaced")
    return merged.select(
        *MERGE_KEY, "w.prediction", "w.created_at", "w.forecast_id",
        action.alias("action"), F.col("before.prediction").alias("previous_prediction"),
    )


def current_forecasts(runs: DataFrame) -> DataFrame:
    """Latest row per merge key, rows with null prediction dropped."""
    return latest_runs(runs).where(F.col("prediction").isNotNull())


def series_totals(fc: DataFrame) -> DataFrame:
    return fc.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("prediction").alias("total"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def series_peaks(fc: DataFrame) -> DataFrame:
    first_peak = F.min(F.struct((-F.col("prediction")).alias("neg"), F.col("week").alias("week")))
    return fc.groupBy(*SERIES_KEY).agg(
        F.max("prediction").alias("peak"), first_peak["week"].alias("peak_week")
    )


def area_key(location: str = "location", district: str = "district"):
    """One text key per area: a place, or a whole district when the place is null."""
    return F.when(F.col(location).isNotNull(), F.concat(F.lit("L:"), F.col(location))).otherwise(
        F.concat(F.lit("D:"), F.col(district))
    )


def aligned_pairs(fc: DataFrame, actuals: DataFrame) -> DataFrame:
    """Forecast rows joined to the actual weekly count of their area.

    ``actuals`` has ``area, week, actual``; a forecast week aligns when the
    area's actual series has it.
    """
    keyed = fc.withColumn("area", area_key())
    return keyed.join(actuals, ["area", "week"], "inner")


def gap_figures(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("aligned_weeks"),
        F.sum("actual").cast("long").alias("actual_total"),
        F.sum("prediction").alias("forecast_total"),
    ).withColumn("gap", F.col("actual_total") - F.col("forecast_total"))


def error_figures(pairs: DataFrame, keys: list[str], count_name: str = "aligned_weeks") -> DataFrame:
    e = F.col("actual") - F.col("prediction")
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.col("actual").cast("double")).alias("mean_actual"),
    )


def rank_models(errors: DataFrame, area: list[str]) -> DataFrame:
    """Rank 1, 2, 3 ... of the models of each area by MAE, ties by model name."""
    w = Window.partitionBy(*area).orderBy("mae", "model")
    return errors.withColumn("rank", F.row_number().over(w).cast("int"))
