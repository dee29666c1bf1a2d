"""Early-warning jobs: outbreak zones and their spread, leading places, the
weekly bulletin and estimates of late-reported weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicast import config as C
from epicast.operators.cleaning import attach_places, region_rows, with_event_week
from epicast.operators.components import connected_components
from epicast.operators.leads import best_leaders
from epicast.operators.nearby import places_within
from epicast.sources.steps import saved
from epicast.sources.tables import read_locations, read_notifications

# Every ISO year has these weeks; a 53rd has no counterpart in most years.
ISO_WEEKS = 52

# Final classes of a report: dengue, dengue with warning signs, severe dengue.
CONFIRMED = ["10", "11", "12"]
DISCARDED = "5"


def _dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dengue reports of known places with their week, every file year."""
    rows = region_rows(read_notifications(spark, data_dir), read_locations(spark, data_dir), None, C.DISEASE)
    return with_event_week(rows)


def endemic_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly dengue counts of every place in 2024 against their normal range.

    The range comes from the same ISO week of the five years before: the
    second, third and fourth smallest count. One aggregation counts all six
    years side by side per place and week number; places without reports are
    added from the location table.
    """
    years = [*C.CHANNEL_HISTORY, C.CHANNEL_YEAR]
    # a week belongs to the year of its Thursday
    iso_year = F.year(F.date_sub("week", 3))
    counts = (
        _dated_rows(spark, data_dir)
        .groupBy(F.col("clean_location").alias("location"), F.weekofyear("week").alias("iso_week"))
        .agg(*[F.count_if(iso_year == y).alias(f"y{y}") for y in years])
    )
    grid = read_locations(spark, data_dir).select(
        "location", F.explode(F.sequence(F.lit(1), F.lit(ISO_WEEKS))).alias("iso_week")
    )
    first = dt.date.fromisocalendar(C.CHANNEL_YEAR, 1, 7)
    known = grid.join(counts, ["location", "iso_week"], "left").na.fill(0, [f"y{y}" for y in years])
    ranked = known.select(
        "location",
        F.date_add(F.lit(first), (F.col("iso_week") - 1) * 7).alias("week"),
        "iso_week",
        F.col(f"y{C.CHANNEL_YEAR}").alias("cases"),
        F.sort_array(F.array(*[f"y{y}" for y in C.CHANNEL_HISTORY])).alias("normal"),
    )
    lower, middle, upper = (F.col("normal")[i].alias(n) for i, n in enumerate(["lower", "middle", "upper"], 1))
    zone = (
        F.when(F.col("cases") > F.col("upper"), "epidemic")
        .when(F.col("cases") > F.col("middle"), "alert")
        .when(F.col("cases") > F.col("lower"), "security")
        .otherwise("success")
    )
    return ranked.select("location", "week", "iso_week", "cases", lower, middle, upper).withColumn("zone", zone)


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbreaks of 2024: epidemic weeks of places joined across space and time.

    An epidemic week belongs with the next one of the same place and with
    those of places nearby in the same week; chains of any length form one
    outbreak. Returns where and when each began, its last week and its size.
    """
    epidemic = endemic_channel(spark, data_dir).where("zone = 'epidemic'").select("location", "week", "cases")
    return outbreaks(epidemic, read_locations(spark, data_dir), C.OUTBREAK_KM)


def outbreaks(epidemic: DataFrame, locations: DataFrame, km: float) -> DataFrame:
    """Joins rows of ``location``, ``week`` and ``cases``, one per place and
    week, into outbreaks."""
    # the location table is a small dimension, so one window numbers it
    numbers = locations.select("location", F.row_number().over(Window.orderBy("location")).cast("long").alias("number"))
    week_number = F.datediff("week", F.lit("1970-01-04").cast("date")) / 7
    node = F.shiftleft("number", 20) + week_number.cast("long")
    rows = saved(epidemic.join(numbers, "location").select("location", "week", "cases", node.alias("node")), "epidemic_weeks")
    following = F.lead("week").over(Window.partitionBy("location").orderBy("week"))
    lasting = rows.withColumn("following", following).where(F.datediff("following", "week") == 7)
    lasting = lasting.select(F.col("node").alias("a"), (F.col("node") + 1).alias("b"))
    near = places_within(locations, km).where("location < other").select("location", "other")
    others = rows.select(F.col("location").alias("other"), "week", F.col("node").alias("b"))
    spreading = rows.select("location", "week", F.col("node").alias("a")).join(near, "location").join(others, ["other", "week"])
    groups = connected_components(lasting.unionByName(spreading.select("a", "b")))
    joined = rows.join(groups, "node", "left").withColumn("outbreak", F.coalesce("component", "node"))
    return (
        joined.groupBy("outbreak")
        .agg(
            F.min(F.struct("week", "location")).alias("first"),
            F.max("week").alias("last_week"),
            F.count_distinct("location").alias("places"),
            F.count(F.lit(1)).alias("place_weeks"),
            F.sum("cases").alias("cases"),
        )
        .select(
            F.col("first.week").alias("first_week"), F.col("first.location").alias("first_location"),
            "last_week", "places", "place_weeks", "cases",
        )
    )


def leading_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every place, the other place whose dengue curve runs ahead of its
    own most closely, by how many weeks, and their correlation.

    Places without any change in their counts have none and are left out.
    """
    start, end = C.LEADING_WEEKS
    counts = (
        _dated_rows(spark, data_dir)
        .where(F.col("week").between(F.lit(start), F.lit(end)))
        .groupBy("clean_location", (F.datediff("week", F.lit(start)) / 7).cast("int").alias("at"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    known = counts.groupBy("clean_location").agg(F.map_from_entries(F.collect_list(F.struct("at", "cases"))).alias("known"))
    weeks = F.sequence(F.lit(0), F.lit((end - start).days // 7))
    curves = known.select(
        F.col("clean_location").alias("series"),
        F.transform(weeks, lambda i: F.coalesce(F.col("known")[i], F.lit(0).cast("long"))).alias("values"),
    )
    best = best_leaders(saved(curves, "weekly_curves"), C.MAX_LEAD)
    return best.select(F.col("series").alias("location"), "leader", F.col("lead").alias("lead_weeks"), "correlation")


def weekly_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly dengue bulletin of every district for 2024.

    New reports beside those of the week before and of the same week last
    year, running totals of both years, confirmed and discarded cases and the
    worst-hit place. Reports are read once and counted per place and week;
    everything else runs on these counts.
    """
    first, last = C.BULLETIN_WEEKS
    start = first - dt.timedelta(weeks=52)
    locations = read_locations(spark, data_dir)
    by_place = (
        _dated_rows(spark, data_dir)
        .where(F.col("week").between(F.lit(start), F.lit(last)))
        .groupBy("clean_location", "week")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count_if(F.col("final_class").isin(CONFIRMED)).alias("confirmed"),
            F.count_if(F.col("final_class") == DISCARDED).alias("discarded"),
        )
    )
    worst = F.min(F.struct((-F.col("cases")).alias("neg"), "clean_location"))["clean_location"]
    counts = attach_places(by_place, locations, ["district"]).groupBy("district", "week").agg(
        *[F.sum(c).alias(c) for c in ("cases", "confirmed", "discarded")],
        F.count(F.lit(1)).alias("affected_places"),
        worst.alias("top_location"),
    )
    weeks = F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week")
    grid = locations.select("district").distinct().select("district", weeks)
    dense = grid.join(counts, ["district", "week"], "left").na.fill(0)
    order = Window.partitionBy("district").orderBy("week")
    this_year = F.when(F.col("week") >= F.lit(first), F.col("cases")).otherwise(0)
    rows = dense.select(
        "district", "week", "cases", "confirmed", "discarded",
        F.lag("cases", 1).over(order).alias("previous_week"),
        F.lag("cases", 52).over(order).alias("last_year"),
        F.sum(this_year).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("year_to_date"),
        F.sum("cases").over(order.rowsBetween(Window.unboundedPreceding, -52)).alias("year_to_date_last_year"),
        "affected_places", "top_location",
    )
    return rows.where(F.col("week") >= F.lit(first))


def nowcast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full dengue counts of every district's latest eight weeks, estimated
    from the reports that have arrived.

    The reports of an earlier year show which share of a week's reports is in
    after 0, 1, 2 ... weeks. One scan counts both the latest weeks and that
    year per district and week; everything after it runs on these few rows.
    """
    today, ages = C.NOWCAST_DAY, range(C.NOWCAST_WEEKS)
    locations = read_locations(spark, data_dir)
    received = F.to_date("received_at")
    past = F.year("week") == C.NOWCAST_DELAY_YEAR
    arrived = received <= F.lit(today)
    counts = (
        attach_places(_dated_rows(spark, data_dir), locations, ["district"])
        .groupBy("district", "week")
        .agg(
            F.count_if(arrived).alias("reported"),
            F.count(F.lit(1)).alias("final_cases"),
            *[F.count_if(arrived & (received <= F.date_add("week", 7 * a))).alias(f"within{a}") for a in ages],
        )
    )
    weeks = F.array(*[F.lit(today - dt.timedelta(weeks=a)) for a in ages])
    empty = locations.select("district").distinct().select("district", F.explode(weeks).alias("week"))
    empty = empty.select("*", *[F.lit(0).cast("long").alias(c) for c in counts.columns[2:]])
    rows = counts.unionByName(empty).groupBy("district", "week").agg(*[F.sum(c).alias(c) for c in counts.columns[2:]])

    # one row per district and week, so a window over all of them stays small
    whole = Window.partitionBy()
    shares = [F.try_divide(F.sum(F.when(past, F.col(f"within{a}"))).over(whole), F.sum(F.when(past, F.col("reported"))).over(whole)) for a in ages]
    age = (F.datediff(F.lit(today), "week") / 7).cast("int")
    latest = rows.select("*", F.array(*shares).alias("shares")).where(F.col("week").isin([today - dt.timedelta(weeks=a) for a in ages]))
    return latest.select(
        "district", "week", age.alias("age"), "reported", F.get("shares", age).alias("share"), "final_cases"
    ).select("district", "week", "age", "reported", "share", F.try_divide("reported", "share").alias("nowcast"), "final_cases")
