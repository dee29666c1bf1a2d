"""Readers of the four landed tables of a data folder.

A data folder holds one Parquet table per name (a file or a directory of
parts): ``notifications``, ``locations``, ``weather_responses`` and
``forecast_runs``. Every reader applies the declared schema, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epicast.sources.schemas import (
    FORECAST_RUN_SCHEMA,
    LOCATION_SCHEMA,
    NOTIFICATION_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(table_path(data_dir, "notifications"))


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LOCATION_SCHEMA).parquet(table_path(data_dir, "locations"))


def read_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(WEATHER_RESPONSE_SCHEMA).parquet(table_path(data_dir, "weather_responses"))


def read_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FORECAST_RUN_SCHEMA).parquet(table_path(data_dir, "forecast_runs"))
