"""Weather: landed responses to daily rows, regional means and weekly series.

A landed response covers one place and a range of days: element ``i`` of
its five arrays belongs to the instant ``start_epoch + i * interval_s`` and
is part of the range while that instant is before ``end_epoch``. Its day is
the UTC calendar date of the instant. Responses overlap (retries, later
re-fetches with revised values); per place and day the response fetched
last wins as a whole, ties to the larger response id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicast.functions.dates import epoch_to_utc_date, week_ending
from epicast.functions.numeric import nan_to_null
from epicast.operators.joins import broadcast_if_small
from epicast.operators.resample import densify_weeks

MEASURES = ["temp_max", "temp_min", "temp_mean", "rain_mm", "humidity"]


def spread_responses(responses: DataFrame) -> DataFrame:
    """Deals responses over the tasks that unpack them: each holds up to years
    of days, so a file that one task reads can unpack to many millions of rows."""
    return responses.repartition("response_id")


def unpack_responses(responses: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One row per response and covered day: response id, place, fetch time,
    date and the five measures (NaN as null)."""
    zipped = F.arrays_zip(*[F.col(m).alias(m) for m in measures])
    exploded = responses.select(
        "response_id",
        "location",
        "fetched_at",
        "start_epoch",
        "end_epoch",
        "interval_s",
        F.posexplode(zipped).alias("i", "v"),
    )
    instant = F.col("start_epoch") + F.col("i").cast("long") * F.col("interval_s").cast("long")
    return exploded.where(instant < F.col("end_epoch")).select(
        "response_id",
        "location",
        "fetched_at",
        epoch_to_utc_date(instant).alias("date"),
        *[nan_to_null(F.col("v")[m]).alias(m) for m in measures],
    )


def latest_daily(unpacked: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Per place and date, all measures of the latest fetched response."""
    winner = F.max(
        F.struct(
            F.col("fetched_at").alias("fetched_at"),
            F.col("response_id").alias("response_id"),
            *[F.col(m).alias(m) for m in measures],
        )
    ).alias("w")
    return unpacked.groupBy("location", "date").agg(winner).select(
        "location", "date", *[F.col(f"w.{m}").alias(m) for m in measures]
    )


def daily_weather(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per place and covered day with the place name."""
    daily = latest_daily(unpack_responses(spread_responses(responses)))
    names = broadcast_if_small(locations.select(F.col("location").alias("__place"), "location_name"))
    out = daily.join(names, daily["location"] == names["__place"], "left")
    return out.select("location", "location_name", "date", *MEASURES)


def with_borrowed_values(
    daily: DataFrame, locations: DataFrame, near: DataFrame, start: dt.date, end: dt.date, measures: list[str] = MEASURES
) -> DataFrame:
    """One row per place and day from ``start`` to ``end``, each measure taken
    from the nearest place that has it, the place itself first.

    ``near`` has ``location``, ``other`` and ``km``; equal distances go by the
    smaller code. Every observed row goes to the places it can serve, and one
    aggregation keeps the value of the best rank, combined before the shuffle.
    """
    closest = Window.partitionBy("location").orderBy("km", "other")
    lenders = near.select("location", "other", F.row_number().over(closest).alias("rank")).unionByName(
        locations.select("location", F.col("location").alias("other"), F.lit(0).alias("rank"))
    )
    observed = daily.where(F.col("date").between(F.lit(start), F.lit(end))).select(F.col("location").alias("other"), "date", *measures)
    offers = observed.join(broadcast_if_small(lenders), "other").select("location", "date", "rank", *measures)
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    empty = locations.select("location", days, F.lit(0).alias("rank"))
    rank = {m: F.when(F.col(m).isNotNull(), F.col("rank")) for m in measures}
    best = offers.unionByName(empty, allowMissingColumns=True).groupBy("location", "date").agg(
        *[F.min_by(m, rank[m]).alias(m) for m in measures], *[F.min(rank[m]).alias(f"{m}_rank") for m in measures]
    )
    borrowed = sum((F.coalesce((F.col(f"{m}_rank") > 0).cast("int"), F.lit(0)) for m in measures), F.lit(0))
    return best.select("location", "date", *measures, borrowed.alias("borrowed"))


def regional_daily(daily: DataFrame, places: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Unweighted mean of each measure over the places of ``places`` per date;
    a place without a value on a date does not count for that measure."""
    dim = broadcast_if_small(places.select(F.col("location").alias("__place")))
    inside = daily.join(dim, daily["location"] == dim["__place"], "left_semi")
    return inside.groupBy("date").agg(*[F.avg(m).cast("double").alias(m) for m in measures])


def weekly_weather(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Sunday-ending weekly weather per series, gap-free: max of temp_max,
    min of temp_min, means of temp_mean and humidity, sum of rain (0 when no
    value, also on weeks without dates)."""
    weekly = daily.groupBy(*keys, week_ending("date").alias("week")).agg(
        F.max("temp_max").cast("double").alias("temp_max"),
        F.min("temp_min").cast("double").alias("temp_min"),
        F.avg("temp_mean").cast("double").alias("temp_mean"),
        F.coalesce(F.sum("rain_mm").cast("double"), F.lit(0.0)).alias("rain_mm"),
        F.avg("humidity").cast("double").alias("humidity"),
    )
    return densify_weeks(weekly, keys, {"rain_mm": 0.0})


def coverage(unpacked: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Per place and calendar year: covered days, missing days, days covered
    by two or more responses, and null measures on the winning responses."""
    nulls = sum((F.col(m).isNull().cast("int") for m in measures), F.lit(0))
    per_day = unpacked.groupBy("location", "date").agg(
        F.count_distinct("response_id").alias("responses"),
        F.max(F.struct("fetched_at", "response_id", nulls.alias("nulls")))["nulls"].alias("nulls"),
    )
    year = F.year("date")
    per_year = per_day.groupBy("location", year.alias("year")).agg(
        F.count(F.lit(1)).alias("days_covered"),
        F.count_if(F.col("responses") >= 2).alias("overlap_days"),
        F.sum("nulls").cast("long").alias("null_values"),
    )
    days_in_year = F.datediff(
        F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date(F.col("year"), F.lit(1), F.lit(1))
    )
    return per_year.select(
        "location",
        F.col("year").cast("int").alias("year"),
        "days_covered",
        (days_in_year - F.col("days_covered")).cast("long").alias("days_missing"),
        "overlap_days",
        "null_values",
    )
