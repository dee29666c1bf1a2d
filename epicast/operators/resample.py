"""Weekly resampling: counts per Sunday-ending week, made gap-free.

A weekly series is one row per week from the first to the last week that
holds an event; weeks in between without events are filled. Lags and
rolling means count rows, so every window in the package runs on a dense
series.

Densifying uses one window per series: each observed week emits itself and
the empty weeks up to the next observed week. The window partitions by the
series keys only, so the lags computed afterwards reuse its partitioning
without another shuffle. The raw events are shuffled once, after map-side
partial counting, so a very busy place sends one row per week and task,
not one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicast.functions.dates import week_ending

def _week_step() -> Column:
    return F.expr("INTERVAL 7 DAYS")


def densify_weeks(
    df: DataFrame,
    keys: list[str],
    fill: dict[str, Column | object],
    week: str = "week",
) -> DataFrame:
    """Inserts the missing weeks between each series' first and last week.

    ``df`` has at most one row per (keys, week). Columns in ``fill`` take the
    given value on inserted weeks; other columns are null there.
    A row with a null week is dropped.
    """
    w = Window.partitionBy(*keys).orderBy(week)
    values = [c for c in df.columns if c not in keys and c != week]
    with_next = df.withColumn("__next", F.lead(F.col(week)).over(w))
    upto = F.coalesce(F.date_sub(F.col("__next"), 7), F.col(week))
    spread = with_next.select(
        *keys,
        F.col(week).alias("__observed"),
        F.explode(F.sequence(F.col(week), upto, _week_step())).alias(week),
        *values,
    )
    is_obs = F.col(week) == F.col("__observed")
    out = []
    for c in values:
        filler = fill.get(c)
        filler = filler if isinstance(filler, Column) else F.lit(filler)
        out.append(F.when(is_obs, F.col(c)).otherwise(filler.cast(df.schema[c].dataType)).alias(c))
    return spread.select(*keys, week, *out)


def weekly_counts(
    events: DataFrame,
    keys: list[str],
    day: str = "event_day",
    out: str = "cases",
) -> DataFrame:
    """Gap-free count of events per series and Sunday-ending week.

    Events without a day are left out. Empty weeks between a series' first
    and last week count 0; no week outside that span is added.
    """
    # Undated events form a null week, which densifying drops: filtering them
    # here would parse every date a second time.
    counted = (
        events.select(*keys, week_ending(day).alias("week"))
        .groupBy(*keys, "week")
        .agg(F.count(F.lit(1)).alias(out))
    )
    return densify_weeks(counted, keys, {out: 0})


def _peak_week(value: str) -> Column:
    # Largest value first, earliest week among equals.
    return F.min(
        F.when(
            F.col(value).isNotNull(),
            F.struct((-F.col(value)).alias("neg"), F.col("week").alias("week")),
        )
    )["week"]


def series_stats(weekly: DataFrame, keys: list[str], value: str = "cases") -> DataFrame:
    """Length, zero weeks, mean, peak and earliest peak week per series."""
    return weekly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col(value) == 0).alias("empty_weeks"),
        F.avg(value).alias("weekly_mean"),
        F.max(value).alias("peak"),
        _peak_week(value).alias("peak_week"),
    )


def series_summary(events: DataFrame, keys: list[str], day: str = "event_day") -> DataFrame:
    """Per series: all reports (undated ones included) and the figures of its
    gap-free weekly series (weeks, zero weeks, mean, peak, first peak week).

    One scan of the events: they are counted per (keys, week) with undated
    rows in a null week. One window per series then spreads each dated week
    over the empty weeks up to the next one, while the null week passes
    through as itself, and one aggregation per series reads both. A series
    without any dated row has weeks 0 and empty_weeks 0 and null weekly
    figures.
    """
    return summary_of_weeks(reports_by_week(events, keys, day), keys)


def reports_by_week(events: DataFrame, keys: list[str], day: str = "event_day") -> DataFrame:
    """``reports`` per series and week; undated events have a null week."""
    return (
        events.select(*keys, week_ending(day).alias("week"))
        .groupBy(*keys, "week")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def summary_of_weeks(counted: DataFrame, keys: list[str]) -> DataFrame:
    """The figures of ``series_summary`` from counts per series and week."""
    w = Window.partitionBy(*keys).orderBy("week")
    with_next = counted.withColumn("__next", F.lead("week").over(w))
    upto = F.coalesce(F.date_sub(F.col("__next"), 7), F.col("week"))
    weeks = F.when(F.col("week").isNull(), F.array(F.lit(None).cast("date"))).otherwise(
        F.sequence(F.col("week"), upto, _week_step())
    )
    spread = with_next.select(*keys, F.col("week").alias("__observed"), "reports", F.explode(weeks).alias("week"))
    own = F.col("week").eqNullSafe(F.col("__observed"))
    rows = spread.select(
        *keys,
        "week",
        F.when(own, F.col("reports")).otherwise(F.lit(0).cast("long")).alias("reports"),
    ).withColumn("cases", F.when(F.col("week").isNotNull(), F.col("reports")))
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum("reports"), F.lit(0)).alias("total_reports"),
        F.count("week").alias("weeks"),
        F.count_if(F.col("cases") == 0).alias("empty_weeks"),
        F.avg("cases").alias("weekly_mean"),
        F.max("cases").alias("peak"),
        _peak_week("cases").alias("peak_week"),
    )
