"""Declared schemas of the landed tables.

Readers never infer types: a declared schema keeps column order and types
stable across yearly files whose writers drifted.
"""

from pyspark.sql import types as T

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("notif_no", T.LongType()),
        T.StructField("disease", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("epi_week", T.StringType()),
        T.StructField("onset_date", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age_years", T.IntegerType()),
        T.StructField("final_class", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("notes", T.StringType()),
    ]
)

NOTIFICATION_COLUMNS = [f.name for f in NOTIFICATION_SCHEMA.fields]

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

_FLOATS = T.ArrayType(T.FloatType())

WEATHER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("start_epoch", T.LongType()),
        T.StructField("end_epoch", T.LongType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("utc_offset_s", T.IntegerType()),
        T.StructField("grid_lat", T.DoubleType()),
        T.StructField("grid_lon", T.DoubleType()),
        T.StructField("temp_max", _FLOATS),
        T.StructField("temp_min", _FLOATS),
        T.StructField("temp_mean", _FLOATS),
        T.StructField("rain_mm", _FLOATS),
        T.StructField("humidity", _FLOATS),
    ]
)

FORECAST_RUN_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("origin_week", T.DateType()),
        T.StructField("week", T.DateType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
