"""Distances on a spherical Earth, and which reports have a usable position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lon_b - lon_a) / 2)
    part = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def located_reports(positions: DataFrame) -> DataFrame:
    """Reports of a known vessel and time with a possible position other than (0, 0)."""
    return positions.where(
        "mmsi IS NOT NULL AND timestamp IS NOT NULL"
        " AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"
    )
