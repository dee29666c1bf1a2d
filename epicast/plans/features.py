"""Feature-table jobs: per-series lags and means, calendars and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicast import config as C
from epicast.operators import features as X
from epicast.operators.cleaning import region_rows, with_event_week
from epicast.operators.resample import weekly_counts as count_weeks
from epicast.plans.surveillance import district_curve, weekly_counts
from epicast.sources.sinks import work_dir, write_table
from epicast.sources.tables import read_locations, read_notifications

SERIES = ["disease", "location"]


def _materialise(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = work_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def case_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of every disease and place with lags 1, 2, 3, 4 and 8."""
    weekly = weekly_counts(spark, data_dir)
    return weekly.select(*SERIES, "week", "cases", *X.lag_columns(SERIES, "cases", C.CASE_LAGS_HISTORY))


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of every disease and place with 4- and 8-week trailing means."""
    weekly = weekly_counts(spark, data_dir)
    return weekly.select(*SERIES, "week", "cases", *X.trailing_mean_columns(SERIES, "cases", C.TRAILING_WINDOWS))


def last_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last eight weeks of every disease and place series."""
    weekly = weekly_counts(spark, data_dir)
    return X.last_rows(weekly, SERIES, C.SEED_WEEKS).select(*SERIES, "recency", "week", "cases", "complete")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar terms of every week label of the weekly series."""
    weeks = weekly_counts(spark, data_dir).select("week").distinct()
    return weeks.select("week", *X.calendar_columns("week", with_month=True))


def future_calendar(spark: SparkSession, data_dir: str, horizon: int = C.HORIZON) -> DataFrame:
    """The forecast weeks after each watched place's last history week."""
    rows = with_event_week(
        region_rows(
            read_notifications(spark, data_dir), read_locations(spark, data_dir),
            C.WATCHED_DISTRICT, C.DISEASE, C.HISTORY_YEARS,
        )
    )
    last = rows.where(F.col("week").isNotNull()).groupBy("clean_location").agg(F.max("week").alias("last_week"))
    steps = last.select(
        F.col("clean_location").alias("location"),
        "last_week",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    return steps.select(
        "location", F.col("step").cast("int").alias("step"), F.date_add("last_week", F.col("step") * 7).alias("week")
    )


def history_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only features of the watched district (not materialised)."""
    weekly = district_curve(spark, data_dir)
    return X.history_features(weekly, [], C.CASE_LAGS_HISTORY, C.TRAILING_WINDOWS)


def features_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only weekly feature table of the watched district, written
    and read back."""
    return _materialise(spark, history_feature_table(spark, data_dir), "features_history")


def place_curves(spark: SparkSession, data_dir: str, years=C.HISTORY_YEARS) -> DataFrame:
    """Gap-free weekly dengue counts of every known place, history years."""
    rows = with_event_week(
        region_rows(read_notifications(spark, data_dir), read_locations(spark, data_dir), None, C.DISEASE, years)
    ).withColumnRenamed("clean_location", "series_location")
    return count_weeks(rows, ["series_location"]).withColumnRenamed("series_location", "location")


def history_feature_table_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = place_curves(spark, data_dir)
    return X.history_features(weekly, ["location"], C.CASE_LAGS_HISTORY, C.TRAILING_WINDOWS)


def features_history_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only feature table of every place, written and read back."""
    return _materialise(spark, history_feature_table_by_location(spark, data_dir), "features_history_by_location")


def split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' before 2023-01-01, 'test' on or after, per district feature week."""
    f = history_feature_table(spark, data_dir)
    return f.select("week", X.label_cutoff("week", C.HOLDOUT_CUTOFF).alias("split"))


def split_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-backtest labels: train before 2022, skip 2022, test 2023, skip later."""
    f = history_feature_table(spark, data_dir)
    return f.select(
        "week", X.label_gap("week", C.GAP_SKIP_START, C.HOLDOUT_CUTOFF, C.TEST_END).alias("split")
    )


def split_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, the first 90% of training weeks fit and the rest validate."""
    f = history_feature_table_by_location(spark, data_dir).where(F.col("week") < F.lit(C.FORECAST_CUTOFF))
    return X.label_fraction(f.select("location", "week"), ["location"], 0.9)
