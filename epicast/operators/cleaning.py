"""Cleaning and region selection of case notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicast.functions.dates import parse_event_day, week_ending
from epicast.functions.keys import clean_key
from epicast.operators.joins import join_dimension


def with_clean_key(df: DataFrame, key: str = "location", out: str = "clean_location") -> DataFrame:
    """Adds the whitespace-stripped key as ``out``."""
    return df.withColumn(out, clean_key(key))


def with_event_week(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Adds ``event_day`` (strictly parsed) and its Sunday label ``week``."""
    return df.withColumn("event_day", parse_event_day(date_col)).withColumn(
        "week", week_ending("event_day")
    )


def district_places(locations: DataFrame, district: str) -> DataFrame:
    """Codes of the places of one health district."""
    return locations.where(F.col("district") == F.lit(district)).select("location")


def keep_places(
    df: DataFrame, places: DataFrame, key: str = "clean_location", place_key: str = "location"
) -> DataFrame:
    """Keeps rows whose ``key`` is one of ``places`` (a semi-join; repeated
    place rows do not repeat data rows)."""
    return join_dimension(df, places.select(F.col(place_key).alias("__place")), key, "__place", "left_semi")


def attach_places(
    df: DataFrame,
    locations: DataFrame,
    columns: list[str],
    key: str = "clean_location",
    how: str = "inner",
) -> DataFrame:
    """Adds location columns (e.g. ``district``) by exact code."""
    dim = locations.select(F.col("location").alias("__place"), *columns)
    return join_dimension(df, dim, key, "__place", how).drop("__place")


def clean_notifications(notifications: DataFrame, locations: DataFrame) -> DataFrame:
    """Every notification with its clean key, whether it is a known place,
    its parsed event day and week label; input columns are unchanged."""
    known = locations.select(F.col("location").alias("__place"), F.lit(True).alias("__known"))
    df = join_dimension(with_clean_key(notifications), known, "clean_location", "__place", "left")
    df = df.withColumn("known", F.coalesce(F.col("__known"), F.lit(False))).drop("__place", "__known")
    return with_event_week(df)


def select_extract(
    notifications: DataFrame,
    disease: str | None = "DENG",
    years: list[int] | None = None,
) -> DataFrame:
    """Rows of one disease and a list of file years; both filters reach the scan."""
    df = notifications
    if disease is not None:
        df = df.where(F.col("disease") == F.lit(disease))
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df


def region_rows(
    notifications: DataFrame,
    locations: DataFrame,
    district: str | None,
    disease: str | None = "DENG",
    years: list[int] | None = None,
) -> DataFrame:
    """Rows of the disease and years whose clean key is a place of the
    district (any known place when ``district`` is None), with the clean key
    in ``clean_location``."""
    df = with_clean_key(select_extract(notifications, disease, years))
    places = locations if district is None else district_places(locations, district)
    return keep_places(df, places)
