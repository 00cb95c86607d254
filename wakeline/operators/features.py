"""Rollups of position reports by vessel, vessel-day, vessel-date and vessel-cell.

Every measure is an algebraic aggregate (count, sum, min, max, sample
standard deviation), so Spark runs each rollup as a partial aggregate on the
map side and a final aggregate after one shuffle on the group key. A vessel
holding a large share of all reports therefore reaches the shuffle as one
partial row per input partition, not as all of its reports.

NaN measures count as missing. Course and longitude are averaged as plain
numbers (350 and 10 degrees average to 180), and the -1 "no data" fishing
label is averaged in as a number, so ``avg_fishing_indicator`` is not a
fishing rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import (
    day_float_ts,
    event_time,
    grid_floor,
    nan_to_null,
    utc_date,
    utc_day,
)
from wakeline.schema import DAILY_COLUMNS, POSITION_MEASURES


def clean_measures(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every position measure present in ``df``."""
    cols = []
    for name in df.columns:
        if name in POSITION_MEASURES:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def drop_source(df: DataFrame) -> DataFrame:
    """The reports without the ``source`` labelling-batch column (a no-op when absent)."""
    return df.drop("source")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``, the report time as a timestamp, when ``timestamp`` is present."""
    if "timestamp" not in df.columns:
        return df
    return df.withColumn("event_time", event_time("timestamp"))


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC day in its two forms: ``date_float_ts`` (float midnight) and ``date``."""
    day = utc_day("timestamp")
    return df.withColumn("date_float_ts", day_float_ts(day)).withColumn("date", utc_date("timestamp"))


def vessel_day_features(positions: DataFrame) -> DataFrame:
    """Twenty measures per vessel and UTC day: the daily feature table.

    Groups on ``(mmsi, floor(timestamp / 86400))``. Null vessel ids and null
    timestamps form groups of their own; ``position_count`` counts non-null
    ``mmsi`` values, so a null-vessel group has a count of 0. The day key is
    published as ``date_float_ts``, UTC midnight in epoch seconds as a float.
    """
    p = clean_measures(positions).withColumn("_day", utc_day("timestamp"))
    out = p.groupBy("mmsi", "_day").agg(*daily_measures())
    out = out.withColumn("date_float_ts", day_float_ts("_day")).withColumn(
        "time_span_seconds_in_day",
        F.col("last_timestamp_of_day") - F.col("first_timestamp_of_day"),
    )
    return out.select(*DAILY_COLUMNS)


def daily_measures() -> list:
    """The aggregate expressions of the daily table, over NaN-cleaned reports."""
    return [
        F.min("timestamp").alias("first_timestamp_of_day"),
        F.max("timestamp").alias("last_timestamp_of_day"),
        F.count("mmsi").alias("position_count"),
        F.avg("speed").alias("avg_speed"),
        F.stddev_samp("speed").alias("speed_std"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("course").alias("avg_course"),
        F.stddev_samp("course").alias("course_std"),
        (F.max("course") - F.min("course")).alias("course_range"),
        F.avg("distance_from_shore").alias("avg_distance_from_shore"),
        F.avg("distance_from_port").alias("avg_distance_from_port"),
        F.avg("is_fishing").alias("avg_fishing_indicator"),
        F.avg("lat").alias("avg_lat"),
        F.avg("lon").alias("avg_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    ]


def vessel_summary(positions: DataFrame) -> DataFrame:
    """Twelve speed, course and position measures per vessel (non-null mmsi)."""
    p = clean_measures(positions).where(F.col("mmsi").isNotNull())
    return p.groupBy("mmsi").agg(
        F.count("*").alias("position_count"),
        F.avg("speed").alias("avg_speed"),
        F.stddev_samp("speed").alias("speed_std"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("course").alias("avg_course"),
        F.avg("lat").alias("avg_lat"),
        F.avg("lon").alias("avg_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )


def vessel_date_summary(positions: DataFrame) -> DataFrame:
    """Count, speed, course and mean position per vessel and UTC calendar date.

    Rows with a null vessel id or timestamp are left out, as each grouping
    drops its own null keys.
    """
    p = clean_measures(positions).where(
        F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull()
    )
    return p.groupBy("mmsi", utc_date("timestamp").alias("date")).agg(
        F.count("*").alias("position_count"),
        F.avg("speed").alias("avg_speed"),
        F.stddev_samp("speed").alias("speed_std"),
        F.avg("course").alias("avg_course"),
        F.avg("lat").alias("avg_lat"),
        F.avg("lon").alias("avg_lon"),
    )


def with_grid_cell(df: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Add ``grid_lat`` and ``grid_lon``, the south-west corner of the report's cell."""
    return df.withColumn("grid_lat", grid_floor("lat", grid_size)).withColumn(
        "grid_lon", grid_floor("lon", grid_size)
    )


def vessel_cell_summary(positions: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Per vessel and grid cell: count, speed, course and time in the cell.

    ``time_in_cell_hours`` is last minus first report in the cell, so time
    spent elsewhere between two visits counts as time in the cell.
    """
    p = clean_measures(positions).where(
        F.col("mmsi").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    p = with_grid_cell(p, grid_size)
    out = p.groupBy("mmsi", "grid_lat", "grid_lon").agg(
        F.count("*").alias("position_count"),
        F.avg("speed").alias("avg_speed"),
        F.stddev_samp("speed").alias("speed_std"),
        F.avg("course").alias("avg_course"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return out.select(
        "mmsi",
        "grid_lat",
        "grid_lon",
        "position_count",
        "avg_speed",
        "speed_std",
        "avg_course",
        event_time("_first").alias("first_seen"),
        event_time("_last").alias("last_seen"),
        ((F.col("_last") - F.col("_first")).cast("double") / F.lit(3600.0)).alias(
            "time_in_cell_hours"
        ),
    )


def positions_enriched(positions: DataFrame) -> DataFrame:
    """Typed reports without source or gear, with event time, day keys and 1-degree cell."""
    p = clean_measures(positions)
    day = utc_day("timestamp")
    return p.select(
        "mmsi",
        "timestamp",
        *POSITION_MEASURES,
        event_time("timestamp").alias("event_time"),
        utc_date("timestamp").alias("date"),
        day_float_ts(day).alias("date_float_ts"),
        grid_floor("lat", 1.0).alias("grid_lat"),
        grid_floor("lon", 1.0).alias("grid_lon"),
    )


# DuckDB statements stating what the rollups return, over a ``positions`` view.
_CLEAN_POSITIONS_SQL = """
  SELECT mmsi, timestamp,
    CASE WHEN isnan(distance_from_shore) THEN NULL ELSE distance_from_shore END AS distance_from_shore,
    CASE WHEN isnan(distance_from_port) THEN NULL ELSE distance_from_port END AS distance_from_port,
    CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
    CASE WHEN isnan(course) THEN NULL ELSE course END AS course,
    CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
    CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
    CASE WHEN isnan(is_fishing) THEN NULL ELSE is_fishing END AS is_fishing
  FROM positions
"""

VESSEL_DAY_FEATURES_SQL = f"""
WITH p AS ({_CLEAN_POSITIONS_SQL}),
d AS (SELECT *, CAST(floor(timestamp / 86400) AS BIGINT) AS day FROM p)
SELECT mmsi, CAST(day * 86400 AS FLOAT) AS date_float_ts,
  min(timestamp) AS first_timestamp_of_day, max(timestamp) AS last_timestamp_of_day,
  max(timestamp) - min(timestamp) AS time_span_seconds_in_day,
  count(mmsi) AS position_count,
  avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std,
  min(speed) AS min_speed, max(speed) AS max_speed,
  avg(course) AS avg_course, stddev_samp(course) AS course_std,
  max(course) - min(course) AS course_range,
  avg(distance_from_shore) AS avg_distance_from_shore,
  avg(distance_from_port) AS avg_distance_from_port,
  avg(is_fishing) AS avg_fishing_indicator,
  avg(lat) AS avg_lat, avg(lon) AS avg_lon,
  min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM d GROUP BY mmsi, day
"""

VESSEL_SUMMARY_SQL = f"""
WITH p AS ({_CLEAN_POSITIONS_SQL})
SELECT mmsi, count(*) AS position_count,
  avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std,
  min(speed) AS min_speed, max(speed) AS max_speed, avg(course) AS avg_course,
  avg(lat) AS avg_lat, avg(lon) AS avg_lon,
  min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM p WHERE mmsi IS NOT NULL GROUP BY mmsi
"""

VESSEL_DATE_SUMMARY_SQL = f"""
WITH p AS ({_CLEAN_POSITIONS_SQL})
SELECT mmsi, CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS date,
  count(*) AS position_count, avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std,
  avg(course) AS avg_course, avg(lat) AS avg_lat, avg(lon) AS avg_lon
FROM p WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
"""


def vessel_cell_summary_sql(grid_size: float = 1.0) -> str:
    """DuckDB statement for :func:`vessel_cell_summary` at the given grid size."""
    g = repr(float(grid_size))
    return f"""
WITH p AS ({_CLEAN_POSITIONS_SQL}),
c AS (SELECT *, floor(lat / {g}) * {g} AS grid_lat, floor(lon / {g}) * {g} AS grid_lon
      FROM p WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT mmsi, CAST(grid_lat AS DOUBLE) AS grid_lat, CAST(grid_lon AS DOUBLE) AS grid_lon,
  count(*) AS position_count, avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std,
  avg(course) AS avg_course,
  make_timestamp(min(timestamp) * 1000000) AS first_seen,
  make_timestamp(max(timestamp) * 1000000) AS last_seen,
  (max(timestamp) - min(timestamp)) / 3600.0 AS time_in_cell_hours
FROM c GROUP BY mmsi, grid_lat, grid_lon
"""


VESSEL_CELL_SUMMARY_SQL = vessel_cell_summary_sql(1.0)
VESSEL_CELL_SUMMARY_FINE_SQL = vessel_cell_summary_sql(0.1)

POSITIONS_ENRICHED_SQL = f"""
WITH p AS ({_CLEAN_POSITIONS_SQL})
SELECT *, make_timestamp(timestamp * 1000000) AS event_time,
  CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS date,
  CAST(floor(timestamp / 86400) * 86400 AS FLOAT) AS date_float_ts,
  CAST(floor(lat) AS DOUBLE) AS grid_lat, CAST(floor(lon) AS DOUBLE) AS grid_lon
FROM p
"""

VESSEL_DAY_FEATURES_DEDUP_SQL = VESSEL_DAY_FEATURES_SQL.replace(
    "FROM positions", "FROM (SELECT DISTINCT * FROM positions)"
)
