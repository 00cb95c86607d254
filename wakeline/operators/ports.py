"""Ports as the vessels use them, found from their reports near one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import utc_day
from wakeline.functions.geo import located_reports
from wakeline.functions.lineage import materialize

PORT_METRES = 1000.0
#: Cells in one degree, and around the Earth.
_PER_DEGREE = 100
_AROUND = 360 * _PER_DEGREE


def vessel_days_in_port(positions: DataFrame, port_metres: float = PORT_METRES) -> DataFrame:
    """Reports per cell, vessel and UTC day within ``port_metres`` of a port: ``lat_cell, lon_cell, mmsi, day, reports``.

    Cells are a hundredth of a degree. Reports without vessel, time, distance
    or a possible place are left out.
    """
    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    return (
        located_reports(positions)
        .where(F.col("distance_from_port") <= port_metres)
        .groupBy(
            F.floor(_PER_DEGREE * F.col("lat")).cast("int").alias("lat_cell"),
            F.floor(_PER_DEGREE * lon).cast("int").alias("lon_cell"),
            "mmsi",
            utc_day("timestamp").alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def _cell(lat_cell: Column, lon_cell: Column) -> Column:
    return lat_cell.cast("long") * _AROUND + F.pmod(lon_cell + _AROUND // 2, F.lit(_AROUND))


def adjoining_cells(cells: DataFrame) -> DataFrame:
    """``cells`` (distinct ``lat_cell, lon_cell``) with ``area``, equal for cells linked by touching ones.

    Cells touch at a side or a corner, also across the antimeridian. Each round
    a cell takes the smallest area among its neighbours, and then the area of
    the cell which that one is named for, so names travel ever farther.
    """
    named = cells.withColumn("cell", _cell(F.col("lat_cell"), F.col("lon_cell")))
    around = F.array(*[_cell(F.col("lat_cell") + y, F.col("lon_cell") + x) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    touching = named.select("cell", F.explode(around).alias("other"))
    touching = materialize(touching.join(named.select(F.col("cell").alias("other")), "other"))
    areas = named.select("cell", F.col("cell").alias("area"))
    changed = True
    while changed:
        least = (
            touching.join(areas.withColumnRenamed("cell", "other"), "other")
            .groupBy("cell")
            .agg(F.min("area").alias("area"), F.max(F.when(F.col("cell") == F.col("other"), F.col("area"))).alias("before"))
        )
        further = areas.select(F.col("cell").alias("area"), F.col("area").alias("next"))
        moved = materialize(least.join(further, "area").select("cell", F.least("area", "next").alias("area"), "before"))
        changed = not moved.where("area != before").isEmpty()
        areas = moved.drop("before")
    return named.join(areas, "cell").drop("cell")


def port_cells(in_port: DataFrame) -> DataFrame:
    """The port of each cell: ``lat_cell, lon_cell, port_lat_cell, port_lon_cell``.

    ``in_port`` is the result of :func:`vessel_days_in_port`. Cells that touch
    are one port, named by its cell with the most vessels, ties to the south
    and then the west.
    """
    visits = in_port.groupBy("lat_cell", "lon_cell", "mmsi").agg(F.count(F.lit(1)).alias("days"))
    cells = materialize(visits.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("vessels")))
    areas = adjoining_cells(cells)
    busiest = F.min(F.struct(-F.col("vessels"), "lat_cell", "lon_cell")).alias("busiest")
    ports = areas.groupBy("area").agg(busiest)
    return areas.join(ports, "area").select(
        "lat_cell",
        "lon_cell",
        F.col("busiest.lat_cell").alias("port_lat_cell"),
        F.col("busiest.lon_cell").alias("port_lon_cell"),
    )


def port_summary(in_port: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per port: ``lat_cell, lon_cell, cells, vessels, vessel_days, reports``.

    Counts vessel-days and then vessels level by level, so a busy port is
    spread over many tasks until a row per vessel is left.
    """
    port = ["port_lat_cell", "port_lon_cell"]
    days = in_port.join(cells, ["lat_cell", "lon_cell"]).groupBy(*port, "mmsi", "day").agg(F.sum("reports").alias("reports"))
    vessels = days.groupBy(*port, "mmsi").agg(F.count(F.lit(1)).alias("days"), F.sum("reports").alias("reports"))
    totals = vessels.groupBy(port).agg(
        F.count(F.lit(1)).alias("vessels"), F.sum("days").alias("vessel_days"), F.sum("reports").alias("reports")
    )
    sizes = cells.groupBy(port).agg(F.count(F.lit(1)).alias("cells"))
    return totals.join(sizes, port).select(
        F.col("port_lat_cell").alias("lat_cell"),
        F.col("port_lon_cell").alias("lon_cell"),
        "cells",
        "vessels",
        "vessel_days",
        "reports",
    )
