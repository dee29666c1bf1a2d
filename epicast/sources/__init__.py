"""Declared schemas, table readers and sinks."""

from epicast.sources.schemas import (
    NOTIFICATION_SCHEMA,
    NOTIFICATION_COLUMNS,
    LOCATION_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
    FORECAST_RUN_SCHEMA,
)
from epicast.sources.tables import (
    table_path,
    read_notifications,
    read_locations,
    read_weather_responses,
    read_forecast_runs,
)
from epicast.sources.extracts import read_extracts, list_parquet_files
from epicast.sources.sinks import write_table, write_partitioned, work_dir

__all__ = [
    "NOTIFICATION_SCHEMA",
    "NOTIFICATION_COLUMNS",
    "LOCATION_SCHEMA",
    "WEATHER_RESPONSE_SCHEMA",
    "FORECAST_RUN_SCHEMA",
    "table_path",
    "read_notifications",
    "read_locations",
    "read_weather_responses",
    "read_forecast_runs",
    "read_extracts",
    "list_parquet_files",
    "write_table",
    "write_partitioned",
    "work_dir",
]
