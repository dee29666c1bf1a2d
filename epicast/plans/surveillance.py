"""Descriptive jobs: weekly curves, summaries and dashboard figures.

All of them start from the notification table, select rows by disease, file
year and clean place code, and count per Sunday-ending week. The location
table is a fixed dimension; it is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicast import config as C
from epicast.functions.labels import dotted_thousands, day_month_year, one_decimal, month_abbrev
from epicast.operators.cleaning import (
    attach_places,
    region_rows,
    with_clean_key,
    with_event_week,
    keep_places,
)
from epicast.operators.resample import reports_by_week, series_summary, summary_of_weeks
from epicast.operators.resample import weekly_counts as count_weeks
from epicast.sources.tables import read_locations, read_notifications


def _rows(spark, data_dir, district=C.WATCHED_DISTRICT, years=None, disease=C.DISEASE) -> DataFrame:
    return region_rows(
        read_notifications(spark, data_dir), read_locations(spark, data_dir), district, disease, years
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, weeks, empty weeks, weekly mean and worst week of the watched
    district's dengue series over every file year."""
    rows = with_event_week(_rows(spark, data_dir))
    s = series_summary(rows, [])
    return s.select(
        F.col("total_reports").alias("reports"), "weeks", "empty_weeks", "weekly_mean", "peak", "peak_week"
    )


def district_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free weekly dengue counts of the watched district, history years."""
    rows = with_event_week(_rows(spark, data_dir, years=C.HISTORY_YEARS))
    return count_weeks(rows, [])


def epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly district curve with the whole-period weekly mean on every row."""
    from pyspark.sql import Window

    weekly = district_curve(spark, data_dir)
    return weekly.select(
        "week", "cases", F.avg("cases").over(Window.partitionBy()).alias("period_mean")
    )


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dengue reports of the district per calendar month, all years pooled."""
    rows = with_event_week(_rows(spark, data_dir, years=C.HISTORY_YEARS))
    return (
        rows.where(F.col("event_day").isNotNull())
        .groupBy(F.month("event_day").alias("month"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def weekly_actuals(spark: SparkSession, data_dir: str, year: int = C.ACTUALS_YEAR) -> DataFrame:
    """Gap-free weekly district counts from one file year's extract."""
    rows = with_event_week(_rows(spark, data_dir, years=[year]))
    return count_weeks(rows, [])


def _known_rows(spark, data_dir, disease=None, years=None) -> DataFrame:
    return with_event_week(_rows(spark, data_dir, district=None, years=years, disease=disease))


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free weekly counts per disease and known place, every file year."""
    rows = _known_rows(spark, data_dir).withColumnRenamed("clean_location", "series_location")
    out = count_weeks(rows, ["disease", "series_location"])
    return out.select("disease", F.col("series_location").alias("location"), "week", "cases")


def disease_curves(spark: SparkSession, data_dir: str, disease: str = C.DISEASE) -> DataFrame:
    """Gap-free weekly counts of one disease per known place, every file year."""
    rows = _known_rows(spark, data_dir, disease).withColumnRenamed("clean_location", "series_location")
    return count_weeks(rows, ["series_location"]).withColumnRenamed("series_location", "location")


def district_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free weekly counts per disease and health district."""
    rows = _known_rows(spark, data_dir)
    rows = attach_places(rows, read_locations(spark, data_dir), ["district"])
    return count_weeks(rows, ["disease", "district"]).select("disease", "district", "week", "cases")


def series_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per disease and known place: reports, weekly mean, peak and first peak week."""
    rows = _known_rows(spark, data_dir).withColumnRenamed("clean_location", "series_location")
    s = series_summary(rows, ["disease", "series_location"])
    return s.select(
        "disease",
        F.col("series_location").alias("location"),
        "total_reports",
        "weeks",
        "weekly_mean",
        "peak",
        "peak_week",
    )


def surveillance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per watched place and one row (null location) for
    the whole district, history years."""
    rows = with_event_week(_rows(spark, data_dir, years=C.HISTORY_YEARS))
    # the district adds up the counts of its places, so reports are read once
    counted = reports_by_week(rows.withColumnRenamed("clean_location", "series_location"), ["series_location"])
    per_place = summary_of_weeks(counted, ["series_location"])
    whole = summary_of_weeks(counted.groupBy("week").agg(F.sum("reports").alias("reports")), [])
    cols = ["total_reports", "weeks", "empty_weeks", "weekly_mean", "peak", "peak_week"]
    return per_place.select(F.col("series_location").alias("location"), *cols).unionByName(
        whole.select(F.lit(None).cast("string").alias("location"), *cols)
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts of the dashboard figures."""
    s = surveillance_summary(spark, data_dir)
    return s.select(
        "location",
        dotted_thousands("total_reports").alias("total_label"),
        F.col("peak").cast("string").alias("peak_label"),
        day_month_year("peak_week").alias("peak_week_label"),
        one_decimal("weekly_mean").alias("mean_label"),
        month_abbrev(F.month("peak_week")).alias("month_name"),
    )


def busiest_places(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The places with the most dengue reports nationally and their share.

    The top-k runs as a partial top-k per task followed by one merge, and the
    national total is a scalar subquery, so no step gathers all places in
    one task.
    """
    from pyspark.sql import Window

    locations = read_locations(spark, data_dir)
    rows = with_clean_key(read_notifications(spark, data_dir).where(F.col("disease") == C.DISEASE))
    per_place = keep_places(rows, locations).groupBy("clean_location").agg(
        F.count(F.lit(1)).alias("reports")
    )
    total = per_place.select(F.sum("reports")).scalar()
    leaders = per_place.orderBy(F.desc("reports"), "clean_location").limit(top)
    ranked = leaders.select(
        "clean_location",
        "reports",
        (F.col("reports") / total).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("reports"), "clean_location")).alias("rank"),
    )
    named = attach_places(ranked, locations, ["location_name", "district"], how="left")
    return named.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("clean_location").alias("location"),
        "location_name",
        "district",
        "reports",
        "share",
    )


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted place codes present in the district extract."""
    rows = _rows(spark, data_dir, years=C.HISTORY_YEARS)
    return rows.select(F.col("clean_location").alias("location")).distinct().orderBy("location")


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting-delay histogram per disease: dated reports per whole week
    between the event day and the day the report was entered, with the
    cumulative share of the disease's dated reports entered by then.

    It tells how complete the latest weeks of a weekly series are when it is
    read: with 80% of reports entered within 2 weeks, the last two weeks
    still lack about a fifth of their reports. One aggregation per disease
    and delay week; the cumulative window runs over those few buckets.
    """
    from pyspark.sql import Window

    rows = with_event_week(read_notifications(spark, data_dir)).where(F.col("event_day").isNotNull())
    delay = F.floor(F.datediff(F.to_date("received_at"), F.col("event_day")) / 7).cast("int")
    hist = rows.groupBy("disease", delay.alias("delay_weeks")).agg(F.count(F.lit(1)).alias("reports"))
    running = Window.partitionBy("disease").orderBy("delay_weeks").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("disease")
    return hist.select(
        "disease",
        "delay_weeks",
        "reports",
        (F.sum("reports").over(running) / F.sum("reports").over(whole)).alias("cumulative_share"),
    )
