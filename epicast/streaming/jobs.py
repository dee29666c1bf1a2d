"""Streaming jobs: regional extract, running weekly counts and daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicast import config as C
from epicast.functions.dates import parse_event_day, week_ending
from epicast.functions.keys import clean_key
from epicast.operators.cleaning import district_places
from epicast.operators.joins import broadcast_if_small
from epicast.operators.weather import MEASURES, unpack_responses
from epicast.sources.schemas import NOTIFICATION_COLUMNS, NOTIFICATION_SCHEMA, WEATHER_RESPONSE_SCHEMA
from epicast.streaming.sources import UpsertLog, landing_stream


def _region_stream(stream: DataFrame, locations: DataFrame, district: str, disease: str) -> DataFrame:
    places = broadcast_if_small(district_places(locations, district).select(F.col("location").alias("__place")))
    rows = stream.where(F.col("disease") == F.lit(disease)).withColumn("__clean", clean_key("location"))
    return rows.join(places, rows["__clean"] == places["__place"], "left_semi")


def start_regional_extract(
    spark: SparkSession,
    landing: str,
    locations: DataFrame,
    table: str,
    checkpoint: str,
    district: str = C.WATCHED_DISTRICT,
    disease: str = C.DISEASE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the stream that appends the district's rows of every landing
    file to ``table`` (partitioned by source year), location cleaned.

    The file sink commits each micro-batch atomically with its offsets, so
    a restart from ``checkpoint`` resumes after the last committed file.
    """
    stream = landing_stream(spark, landing, NOTIFICATION_SCHEMA, max_files_per_trigger)
    kept = _region_stream(stream, locations, district, disease)
    out = kept.withColumn("location", F.col("__clean")).select(*NOTIFICATION_COLUMNS)
    writer = (
        out.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_regional_table(spark: SparkSession, table: str) -> DataFrame:
    back = spark.read.schema(NOTIFICATION_SCHEMA).parquet(table)
    return back.select(*NOTIFICATION_COLUMNS)


WEEKLY_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType()), T.StructField("week", T.DateType()), T.StructField("cases", T.LongType())]
)


def start_weekly_counts(
    spark: SparkSession,
    landing: str,
    locations: DataFrame,
    table: str,
    checkpoint: str,
    district: str = C.WATCHED_DISTRICT,
    disease: str = C.DISEASE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts running weekly counts per watched place and for the district.

    The counts are a streaming aggregation over (place, week); its state lives
    in the checkpoint, and readers add up the district. No watermark is set,
    so a late report still updates its week whenever it lands; the state
    holds one row per place and week, bounded by the calendar, not by the
    data. Changed counts of each micro-batch go to an upsert log.
    """
    stream = landing_stream(spark, landing, NOTIFICATION_SCHEMA, max_files_per_trigger)
    kept = _region_stream(stream, locations, district, disease)
    weeks = kept.select(F.col("__clean").alias("location"), week_ending(parse_event_day("event_date")).alias("week"))
    counts = weeks.groupBy("week", "location").agg(F.count(F.lit(1)).alias("cases"))
    sink = UpsertLog(table, ["location", "week"])
    writer = (
        counts.select("location", "week", "cases")
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weekly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts per place and week, and of the district with a null place."""
    places = UpsertLog(table, ["location", "week"]).read(spark, WEEKLY_SCHEMA).where("week is not null")
    areas = F.explode(F.array("location", F.lit(None).cast("string"))).alias("location")
    return places.select(areas, "week", "cases").groupBy("location", "week").agg(F.sum("cases").alias("cases"))


DAILY_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.FloatType()) for m in MEASURES]
)


def start_daily_weather(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the merge of landing weather responses into the daily table.

    Per place and date the state keeps the values of the response with the
    latest fetch time (ties to the larger response id); an older response
    landing later, or a replayed one, cannot displace it. Changed days go
    to an upsert log keyed by place and date.
    """
    stream = landing_stream(spark, landing, WEATHER_RESPONSE_SCHEMA, max_files_per_trigger)
    days = unpack_responses(stream)
    winner = F.max(F.struct("fetched_at", "response_id", *MEASURES)).alias("w")
    merged = days.groupBy("location", "date").agg(winner).select(
        "location", "date", *[F.col(f"w.{m}").alias(m) for m in MEASURES]
    )
    sink = UpsertLog(table, ["location", "date"])
    writer = (
        merged.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink.write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_weather(spark: SparkSession, table: str, locations: DataFrame) -> DataFrame:
    daily = UpsertLog(table, ["location", "date"]).read(spark, DAILY_SCHEMA)
    names = broadcast_if_small(locations.select(F.col("location").alias("__place"), "location_name"))
    out = daily.join(names, daily["location"] == names["__place"], "left")
    return out.select("location", "location_name", "date", *MEASURES)
