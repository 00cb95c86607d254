"""Gaps in a vessel's reporting: how long its transponder went silent.

A vessel that stops reporting for hours ("goes dark") is a classic sign of
unusual behaviour. Gaps are measured between consecutive reports of the same
vessel and belong to the UTC day on which it reports again.

Ordering needs a window, and a window partition lands in one task, so the
reports are first collapsed to distinct (vessel, day, second) with a copy
count (a partial aggregate, so repeats of one report never pile up). A
window partition then holds at most one row per second of the day: 86,400
rows, however skewed the input is. Silences across midnight come from the
first and last report of each vessel-day, one row per day in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import count_where, day_date, grid_floor, nan_to_null, utc_day

DARK_SECONDS = 3600


def vessel_track_gaps(positions: DataFrame, dark_seconds: int = DARK_SECONDS) -> DataFrame:
    """Per vessel and UTC day: reports, longest gap, gaps over ``dark_seconds`` and dark hours.

    A silence that lasts past midnight, or for days, counts whole on the day of
    the next report. Repeated reports at the same second give gaps of 0.
    ``max_gap_seconds`` is NULL for a vessel's first day if it has a single report.
    """
    p = positions.where(F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull())
    seconds = p.groupBy("mmsi", utc_day("timestamp").alias("_day"), "timestamp").agg(
        F.count("*").alias("_copies")
    )
    w = Window.partitionBy("mmsi", "_day").orderBy("timestamp")
    gaps = seconds.withColumn("_gap", F.col("timestamp") - F.lag("timestamp").over(w))
    dark = F.col("_gap") > F.lit(dark_seconds)
    days = gaps.groupBy("mmsi", "_day").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.sum("_copies").alias("reports"),
        F.max("_gap").alias("_max_gap"),
        count_where(dark).alias("_gaps"),
        F.coalesce(F.sum(F.when(dark, F.col("_gap"))), F.lit(0)).alias("_dark"),
    )
    earlier = F.lag("_last").over(Window.partitionBy("mmsi").orderBy("_day"))
    out = days.withColumn("_before", F.col("_first") - earlier)
    dark_before = F.coalesce(F.col("_before") > dark_seconds, F.lit(False))
    return out.select(
        "mmsi",
        day_date("_day").alias("date"),
        F.col("reports").cast("long").alias("reports"),
        F.coalesce(
            F.greatest("_max_gap", "_before"), F.when(F.col("reports") > 1, F.lit(0).cast("long"))
        ).alias("max_gap_seconds"),
        (F.col("_gaps") + dark_before.cast("long")).alias("gaps_over_hour"),
        ((F.col("_dark") + F.when(dark_before, F.col("_before")).otherwise(0)) / F.lit(3600.0)).alias("dark_hours"),
    )


VESSEL_TRACK_GAPS_SQL = """
WITH s AS (
  SELECT mmsi, CAST(floor(timestamp / 86400) AS BIGINT) AS day, timestamp, count(*) AS copies
  FROM positions WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
g AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp) AS gap
  FROM s)
SELECT mmsi, CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS date,
  CAST(sum(copies) AS BIGINT) AS reports,
  coalesce(max(gap), CASE WHEN sum(copies) > 1 THEN 0 END) AS max_gap_seconds,
  count(*) FILTER (WHERE gap > 3600) AS gaps_over_hour,
  coalesce(sum(gap) FILTER (WHERE gap > 3600), 0) / 3600.0 AS dark_hours
FROM g GROUP BY mmsi, day
"""


# Longest silence in seconds still counted as time spent fishing; over a
# longer gap the vessel's activity is unknown.
EFFORT_GAP_SECONDS = 7200


def fishing_effort_by_cell(
    positions: DataFrame, grid_size: float = 1.0, max_gap: int = EFFORT_GAP_SECONDS
) -> DataFrame:
    """Fishing hours per map cell, gear and UTC month: where each fleet fishes.

    Within each vessel and UTC day, located reports (non-null, non-NaN
    position, not at (0, 0)) are ordered by time. The interval from one
    report to the next counts as fishing time when the first report is
    labelled fishing (``is_fishing`` above 0) and the interval is longer
    than 0 and at most ``max_gap`` seconds; it is credited to the first
    report's cell (south-west corner at ``grid_size`` degrees), gear and
    month. The last point of a day runs on to the vessel's first located
    report of the next day, so intervals across UTC midnight count (a later
    next report is more than a day away and beyond any sensible
    ``max_gap``). Only cells with fishing time are listed.

    Reports are first collapsed to distinct (vessel, day, second, gear,
    cell, label) points, spread over all those columns, so repeats cost
    nothing and each ordered window holds at most one row per second and
    point of a vessel-day, however skewed the input. The next day's first
    report comes from a second, narrower read (ids, times and positions
    only) aggregated to one row per vessel-day before its shuffle, and
    joins the window's output on (vessel, day).
    """
    if max_gap >= 86400:
        raise ValueError("max_gap must be under a day")
    lat, lon = nan_to_null("lat"), nan_to_null("lon")
    fishing = F.coalesce(nan_to_null("is_fishing") > F.lit(0.0), F.lit(False))
    located = positions.where(
        F.col("mmsi").isNotNull()
        & F.col("timestamp").isNotNull()
        & lat.isNotNull()
        & lon.isNotNull()
        & ~((lat == F.lit(0.0)) & (lon == F.lit(0.0)))
    )
    points = located.select(
        "mmsi",
        utc_day("timestamp").alias("_day"),
        "timestamp",
        "gear",
        grid_floor("lat", grid_size).alias("grid_lat"),
        grid_floor("lon", grid_size).alias("grid_lon"),
        fishing.alias("_fishing"),
    ).distinct()
    w = Window.partitionBy("mmsi", "_day").orderBy(
        "timestamp", "gear", "grid_lat", "grid_lon", "_fishing"
    )
    # a day's last point runs on to the vessel's first report of the next day:
    # a partial aggregate straight over the located reports' ids, times and
    # positions, one row per vessel-day
    next_first = points.groupBy("mmsi", (F.col("_day") - F.lit(1)).alias("_day")).agg(
        F.min("timestamp").alias("_next_day")
    )
    ordered = points.withColumn("_next", F.lead("timestamp").over(w))
    gaps = ordered.join(next_first, ["mmsi", "_day"], "left").withColumn(
        "_gap", F.coalesce(F.col("_next"), F.col("_next_day")) - F.col("timestamp")
    )
    counted = gaps.where(
        F.col("_fishing") & (F.col("_gap") > F.lit(0)) & (F.col("_gap") <= F.lit(max_gap))
    )
    out = counted.groupBy(
        "grid_lat", "grid_lon", "gear", F.trunc(day_date("_day"), "month").alias("month")
    ).agg(
        (F.sum("_gap").cast("double") / F.lit(3600.0)).alias("fishing_hours"),
        F.count_distinct("mmsi").alias("fishing_vessels"),
        F.count("*").alias("fishing_intervals"),
    )
    return out


FISHING_EFFORT_BY_CELL_SQL = f"""
WITH p AS (
  SELECT mmsi, gear, timestamp, CAST(floor(timestamp / 86400) AS BIGINT) AS day,
    CAST(floor(lat) AS DOUBLE) AS grid_lat, CAST(floor(lon) AS DOUBLE) AS grid_lon,
    coalesce(CASE WHEN isnan(is_fishing) THEN NULL ELSE is_fishing END > 0, false) AS fishing
  FROM positions
  WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL
    AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
    AND NOT (lat = 0 AND lon = 0)),
d AS (SELECT DISTINCT * FROM p),
g AS (
  SELECT *, lead(timestamp) OVER (
    PARTITION BY mmsi ORDER BY timestamp, gear, grid_lat, grid_lon, fishing) - timestamp AS gap
  FROM d)
SELECT grid_lat, grid_lon, gear,
  CAST(date_trunc('month', DATE '1970-01-01' + CAST(day AS INTEGER)) AS DATE) AS month,
  sum(gap) / 3600.0 AS fishing_hours, count(DISTINCT mmsi) AS fishing_vessels,
  count(*) AS fishing_intervals
FROM g WHERE fishing AND gap > 0 AND gap <= {EFFORT_GAP_SECONDS}
GROUP BY ALL
"""
