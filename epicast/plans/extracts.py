"""Ingest and profiling jobs over the yearly national extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicast import config as C
from epicast.operators import profile as P
from epicast.operators.cleaning import (
    clean_notifications as clean_rows,
    district_places,
    keep_places,
    with_clean_key,
)
from epicast.sources.extracts import read_extracts as read_drifting
from epicast.sources.schemas import NOTIFICATION_COLUMNS, NOTIFICATION_SCHEMA
from epicast.sources.sinks import work_dir, write_partitioned, write_table
from epicast.sources.tables import read_locations, read_notifications, table_path

GROUPS = ["disease", "year"]


def read_extracts(spark: SparkSession, data_dir: str, tolerant: bool = False) -> DataFrame:
    """Dengue rows of the history years under the declared schema."""
    return read_drifting(
        spark, table_path(data_dir, "notifications"), C.DISEASE, C.HISTORY_YEARS, tolerant=tolerant
    )


def clean_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every notification with clean key, known flag, event day and week,
    written as a table partitioned by disease and year and read back."""
    df = clean_rows(read_notifications(spark, data_dir), read_locations(spark, data_dir))
    out = work_dir(spark, "clean_notifications")
    write_partitioned(df, out, ["disease", "year"])
    # the declared schema keeps folder values as they are: a code 0123 stays text
    back = spark.read.schema(df.schema).parquet(out)
    return back.select(*NOTIFICATION_COLUMNS, "clean_location", "known", "event_day", "week")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column count, first column names and key presence per extract."""
    landed = spark.read.parquet(table_path(data_dir, "notifications"))
    return P.table_profile(landed, GROUPS)


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five smallest distinct raw place keys of each extract, untrimmed."""
    df = read_notifications(spark, data_dir)
    return P.smallest_keys(df, GROUPS, "location", 5).select(
        "disease", "year", "rank", F.col("location").alias("raw_key")
    )


def key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of the dengue place key with clean form and frequency."""
    df = read_notifications(spark, data_dir).where(F.col("disease") == C.DISEASE)
    return P.key_spellings(df, read_locations(spark, data_dir))


def date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, malformed and late-filed event dates per extract."""
    return P.date_quality(read_notifications(spark, data_dir), GROUPS)


def raw_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raw key spellings per extract (within 5%)."""
    return P.approx_key_cardinality(read_notifications(spark, data_dir), GROUPS)


def extract_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dengue file year and watched place: six-digit, seven-digit and
    float-text spellings of its code."""
    df = read_notifications(spark, data_dir).where(F.col("disease") == C.DISEASE)
    places = district_places(read_locations(spark, data_dir), C.WATCHED_DISTRICT)
    return P.spelling_counts(df, places, ["year"])


def _regional(spark: SparkSession, data_dir: str, years: list[int]) -> DataFrame:
    rows = read_drifting(spark, table_path(data_dir, "notifications"), C.DISEASE, years)
    rows = with_clean_key(rows)
    places = district_places(read_locations(spark, data_dir), C.WATCHED_DISTRICT)
    kept = keep_places(rows, places)
    return kept.withColumn("location", F.col("clean_location")).select(*NOTIFICATION_COLUMNS)


def write_regional_extract(df: DataFrame, path: str) -> None:
    """Writes (or rewrites) source-year partitions of the regional extract;
    years absent from ``df`` are left as they are."""
    write_partitioned(df, path, ["year"], mode="overwrite")


def read_regional_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(path).select(*NOTIFICATION_COLUMNS)


def regional_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched district's dengue rows of the history years, written as a
    table partitioned by source year and read back.

    The rows kept per year are written beside the table, in
    ``<table>_rows_per_year``."""
    out = work_dir(spark, "regional_extract")
    write_regional_extract(_regional(spark, data_dir, C.HISTORY_YEARS), out)
    kept = read_regional_extract(spark, out)
    write_table(kept.groupBy("year").agg(F.count(F.lit(1)).alias("rows")), f"{out}_rows_per_year")
    return kept


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the district extract per listed year (0 when none) and a
    total row with null year."""
    kept = _regional(spark, data_dir, C.HISTORY_YEARS)
    per_year = kept.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
    listed = spark.createDataFrame([(int(y),) for y in C.HISTORY_YEARS], "year INT")
    years = listed.join(F.broadcast(per_year), "year", "left").select(
        "year", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
    return years.rollup("year").agg(F.sum("rows").alias("rows"))
