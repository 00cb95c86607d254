"""Column names and Spark schemas shared by every job.

A position report is one AIS message: a vessel id, a time in epoch seconds,
distances to shore and port, speed, course, position and a fishing label.
The daily feature table has one row per vessel and UTC day; its last 18
columns are the anomaly model's features.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Position report columns in their documented order.
POSITION_MEASURES = [
    "distance_from_shore",
    "distance_from_port",
    "speed",
    "course",
    "lat",
    "lon",
    "is_fishing",
]
POSITION_COLUMNS = ["mmsi", "timestamp", *POSITION_MEASURES]

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in POSITION_MEASURES],
        T.StructField("source", T.StringType()),
        T.StructField("gear", T.StringType()),
    ]
)

# Identifier columns of the daily table; never used as model features.
ID_COLUMNS = ["mmsi", "date_float_ts", "first_timestamp_of_day", "last_timestamp_of_day"]

# The 18 model features, in the order the daily table publishes them.
FEATURES = [
    "time_span_seconds_in_day",
    "position_count",
    "avg_speed",
    "speed_std",
    "min_speed",
    "max_speed",
    "avg_course",
    "course_std",
    "course_range",
    "avg_distance_from_shore",
    "avg_distance_from_port",
    "avg_fishing_indicator",
    "avg_lat",
    "avg_lon",
    "min_lat",
    "max_lat",
    "min_lon",
    "max_lon",
]

DAILY_COLUMNS = ID_COLUMNS + FEATURES

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("date_float_ts", T.FloatType()),
        T.StructField("first_timestamp_of_day", T.LongType()),
        T.StructField("last_timestamp_of_day", T.LongType()),
        T.StructField("time_span_seconds_in_day", T.LongType()),
        T.StructField("position_count", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES[2:]],
    ]
)

# Measures of the per-vessel rollup, after the mmsi key.
VESSEL_MEASURES = [
    "position_count",
    "avg_speed",
    "speed_std",
    "min_speed",
    "max_speed",
    "avg_course",
    "avg_lat",
    "avg_lon",
    "min_lat",
    "max_lat",
    "min_lon",
    "max_lon",
]

# File names of a published daily table.
DAILY_DATA_FILE = "aggregated_vessel_days.csv"
MANIFEST_FILE = "columns_daily.json"
MANIFEST_KEY = "aggregated_columns"
MODEL_RECORD_FILE = "model_info.json"

# AIS "not available" codes for speed and course.
SPEED_NOT_AVAILABLE = 102.3
COURSE_NOT_AVAILABLE = 360.0

SECONDS_PER_DAY = 86400
