"""Streaming jobs run over a data folder until every landed file is in.

Each run takes a fresh checkpoint and sink under the shared checkpoint
folder, processes all available files (``availableNow``) and returns the
table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epicast.sources.sinks import work_dir
from epicast.sources.tables import read_locations, table_path
from epicast.streaming import jobs as S


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district's dengue extract kept current from landing notification files."""
    base = work_dir(spark, "incremental_extract")
    q = S.start_regional_extract(
        spark, table_path(data_dir, "notifications"), read_locations(spark, data_dir),
        f"{base}/table", f"{base}/checkpoint",
    )
    q.awaitTermination()
    return S.read_regional_table(spark, f"{base}/table")


def stream_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weekly dengue counts per watched place and for the district."""
    base = work_dir(spark, "stream_weekly_counts")
    q = S.start_weekly_counts(
        spark, table_path(data_dir, "notifications"), read_locations(spark, data_dir),
        f"{base}/table", f"{base}/checkpoint",
    )
    q.awaitTermination()
    return S.read_weekly_counts(spark, f"{base}/table")


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather table maintained from landing weather responses."""
    base = work_dir(spark, "stream_daily_weather")
    q = S.start_daily_weather(spark, table_path(data_dir, "weather_responses"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return S.read_daily_weather(spark, f"{base}/table", read_locations(spark, data_dir))
