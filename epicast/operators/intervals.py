"""Forecast ranges learned from the misses of earlier forecasts.

A range needs two order statistics of all misses known when a forecast was
made. Misses are first counted in narrow bins per model, lead time and week;
the counts tell in which bin an order statistic lies, and only the misses of
that bin are ranked. No task sorts all misses of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicast.sources.steps import saved

WEEKS_PER_BAND = 13
BINS_PER_E_FOLD = 64
GROUP = ["model", "band"]
MOMENT = [*GROUP, "origin_week"]


def with_ranges(forecasts: DataFrame) -> DataFrame:
    """Adds ``errors``, ``lower`` and ``upper`` to every forecast.

    ``forecasts`` has ``model, origin_week, week, prediction`` (not negative)
    and ``actual``, null where unknown. A forecast learns from those of its
    model and of the same quarter of lead time, any area, whose week had come
    by its origin week and whose actual is known: ``errors`` of them. Their
    ratios ``(actual + 1) / (prediction + 1)``, without the smallest and the
    largest tenth, give the range of 80%; it is null with fewer than nine.
    """
    band = F.floor((F.datediff("week", "origin_week") - 1) / (7 * WEEKS_PER_BAND)) + 1
    rows = saved(forecasts.withColumn("band", band), "banded_forecasts")
    ratio = (F.col("actual") + 1) / (F.col("prediction") + 1)
    misses = rows.where("actual is not null").select(*GROUP, "week", ratio.alias("ratio"))
    # a ratio of 0 (an infinite prediction) has no logarithm and comes first
    in_bin = F.coalesce(F.floor(F.ln("ratio") * BINS_PER_E_FOLD), F.lit(-(1 << 40)))
    misses = misses.withColumn("bin", in_bin)

    moments = rows.select(*MOMENT).distinct()
    per_week = misses.groupBy(*GROUP, "week", "bin").agg(F.count(F.lit(1)).alias("n"))
    known = per_week.join(moments, GROUP).where("week <= origin_week").groupBy(*MOMENT, "bin").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy(*MOMENT).orderBy("bin")
    known = known.select(
        *MOMENT, "bin", "n", (F.sum("n").over(upto) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy(*MOMENT)).alias("errors"),
    )
    tenth = F.floor((F.col("errors") + 1) / 10)
    places = F.array(
        F.struct(F.lit("lower").alias("side"), tenth.alias("place")),
        F.struct(F.lit("upper").alias("side"), (F.col("errors") - tenth + 1).alias("place")),
    )
    wanted = (
        known.select("*", F.inline(places))
        .where("place > before and place <= before + n and errors >= 9")
        .select(*MOMENT, "bin", "side", (F.col("place") - F.col("before")).alias("place"))
    )
    # equal ratios are counted, not repeated
    values = misses.groupBy(*GROUP, "week", "bin", "ratio").agg(F.count(F.lit(1)).alias("n"))
    near = values.join(wanted, [*GROUP, "bin"]).where("week <= origin_week")
    near = near.groupBy(*MOMENT, "side", "place", "ratio").agg(F.sum("n").alias("n"))
    reached = F.sum("n").over(Window.partitionBy(*MOMENT, "side").orderBy("ratio"))
    found = near.withColumn("reached", reached).where("reached >= place").groupBy(*MOMENT).agg(
        *[F.min(F.when(F.col("side") == s, F.col("ratio"))).alias(f"{s}_ratio") for s in ("lower", "upper")]
    )
    learned = known.select(*MOMENT, "errors").distinct().join(found, MOMENT, "left")
    bounds = [
        F.when(F.col(f"{s}_ratio").isNotNull(), F.greatest(F.col(f"{s}_ratio") * (F.col("prediction") + 1) - 1, F.lit(0.0))).alias(s)
        for s in ("lower", "upper")
    ]
    return rows.join(learned, MOMENT, "left").select(
        *forecasts.columns, F.coalesce("errors", F.lit(0)).cast("long").alias("errors"), *bounds
    )
