"""Weather jobs and the weather-aware feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicast import config as C
from epicast.functions.dates import week_ending
from epicast.operators import features as X
from epicast.operators import weather as W
from epicast.operators.cleaning import district_places, keep_places
from epicast.operators.nearby import places_within
from epicast.plans.features import place_curves
from epicast.plans.surveillance import disease_curves, district_curve
from epicast.sources.sinks import work_dir, write_table
from epicast.sources.tables import read_locations, read_weather_responses

LAG_ORDER = [(m, k) for k in C.WEATHER_LAGS for m in C.LAGGED_MEASURES]


def daily_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.daily_weather(read_weather_responses(spark, data_dir), read_locations(spark, data_dir))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place and day from the landed responses, written as the
    daily weather table and read back."""
    df = daily_weather_table(spark, data_dir)
    path = work_dir(spark, "daily_weather")
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather of every place and day, missing values borrowed from the
    nearest place within reach that has them; written and read back.

    ``borrowed`` counts a row's borrowed measures. Every measure is decided on
    its own, and only observed values are lent.
    """
    locations = read_locations(spark, data_dir)
    df = W.with_borrowed_values(
        daily_weather_table(spark, data_dir), locations, places_within(locations, C.WEATHER_REACH_KM),
        C.WEATHER_START, C.WEATHER_END,
    )
    path = work_dir(spark, "fill_weather")
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def regional_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unweighted mean of each measure across the watched district."""
    locations = read_locations(spark, data_dir)
    places = district_places(locations, C.WATCHED_DISTRICT)
    # responses of other places are dropped whole, before they unfold into days
    responses = keep_places(read_weather_responses(spark, data_dir), places, "location")
    return W.regional_daily(W.daily_weather(responses, locations), places)


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly district weather from the daily regional means."""
    return W.weekly_weather(regional_daily_weather(spark, data_dir), []).select("week", *C.MEASURES)


def weekly_weather_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weather of every place from its own daily rows, gap-free."""
    return W.weekly_weather(daily_weather_table(spark, data_dir).drop("location_name"), ["location"]).select(
        "location", "week", *C.MEASURES
    )


def weather_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain, mean temperature and humidity 2, 3, 4 and 8 weeks earlier per place."""
    weekly = weekly_weather_by_location(spark, data_dir)
    w = X.series_window(["location"])
    return weekly.select(
        "location",
        "week",
        *[F.lag(F.col(m), k).over(w).cast("double").alias(f"{m}_lag{k}") for m, k in LAG_ORDER],
    )


def cases_weather_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """District weekly weather full-outer-joined with district weekly cases."""
    weather = weekly_weather(spark, data_dir)
    cases = district_curve(spark, data_dir)
    joined = weather.join(cases, "week", "full")
    return joined.select("week", *C.MEASURES, F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))


def _in_weather_span(df: DataFrame) -> DataFrame:
    return df.where(F.col("week").between(F.lit(C.WEATHER_START), F.lit(C.WEATHER_END)))


def weather_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _in_weather_span(cases_weather_weekly(spark, data_dir))
    return X.weather_features(joined, [], C.MEASURES, C.CASE_LAGS_WEATHER, C.WEATHER_LAGS, C.LAGGED_MEASURES)


def features_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-aware weekly feature table of the watched district, written
    and read back."""
    df = weather_feature_table(spark, data_dir)
    path = work_dir(spark, "features_weather")
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def weather_feature_table_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = weekly_weather_by_location(spark, data_dir)
    cases = place_curves(spark, data_dir)
    joined = weather.join(cases, ["location", "week"], "full").select(
        "location", "week", *C.MEASURES, F.coalesce("cases", F.lit(0)).cast("long").alias("cases")
    )
    return X.weather_features(
        _in_weather_span(joined), ["location"], C.MEASURES, C.CASE_LAGS_WEATHER, C.WEATHER_LAGS, C.LAGGED_MEASURES
    )


def features_weather_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-aware feature table of every place with weather, written and read back."""
    df = weather_feature_table_by_location(spark, data_dir)
    path = work_dir(spark, "features_weather_by_location")
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per place and year: covered, missing and overlapping days and
    null values on the winning responses."""
    return W.coverage(W.unpack_responses(W.spread_responses(read_weather_responses(spark, data_dir))))


def weather_rain_correlation(spark: SparkSession, data_dir: str, max_lag: int = C.MAX_RAIN_LAG) -> DataFrame:
    """Correlation of every place's weekly dengue counts with its rain 0 to
    ``max_lag`` weeks earlier, to choose weather lags from data.

    Counts and rain of a place meet in one window, which looks each lag up by
    its distance in days, so gaps in either series shift nothing.
    """
    cases = disease_curves(spark, data_dir).select("location", "week", "cases", F.lit(None).cast("double").alias("rain"))
    rain = (
        daily_weather_table(spark, data_dir)
        .groupBy("location", week_ending("date").alias("week"))
        .agg(F.sum("rain_mm").alias("rain"))
        .select("location", "week", F.lit(None).cast("long").alias("cases"), "rain")
    )
    by_day = Window.partitionBy("location").orderBy("day")
    lags = [
        F.struct(F.lit(k).alias("lag"), F.max("rain").over(by_day.rangeBetween(-7 * k, -7 * k)).alias("rain"))
        for k in range(max_lag + 1)
    ]
    both = cases.unionByName(rain).withColumn("day", F.unix_date("week"))
    pairs = (
        both.select("location", "cases", F.array(*lags).alias("lags"))
        .where("cases is not null")
        .select("location", F.col("cases").cast("double").alias("cases"), F.inline("lags"))
        .where("rain is not null")
    )
    spread = F.stddev_pop("cases") * F.stddev_pop("rain")
    together = F.try_divide(F.covar_pop("cases", "rain"), spread)
    return pairs.groupBy("location", "lag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(together.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))).alias("correlation"),
    )
