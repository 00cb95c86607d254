"""Meetings of two vessels at sea, where catch or crew may change ships."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, distance_m, located_reports

NEAR_METRES = 500.0
NEAR_SECONDS = 600
GAP_SECONDS = 7200
PORT_METRES = 10_000.0
#: Reports of one cell that are joined in one task; busier cells are dealt out in parts.
MOST = 4096


def _columns_around(band: Column, height: float, reach: float) -> tuple[Column, Column]:
    """How many cells a latitude band has around the Earth, and how far a meeting reaches in longitude there."""
    # the farthest from the equator that either vessel can be
    edge = F.greatest(F.abs(band * height), F.abs((band + 1) * height)) + math.degrees(reach)
    sine = F.lit(math.sin(reach / 2)) / F.cos(F.radians(edge))
    degrees = F.when((edge < 90) & (sine < 1), F.degrees(2 * F.asin(sine))).otherwise(360.0)
    return F.greatest(F.floor(180 / degrees), F.lit(1)), degrees


def vessel_encounters(
    positions: DataFrame,
    near_metres: float = NEAR_METRES,
    near_seconds: int = NEAR_SECONDS,
    gap_seconds: int = GAP_SECONDS,
    most: int = MOST,
) -> DataFrame:
    """Encounters ``mmsi_a, mmsi_b, started, ended, contacts, min_distance_m``, one row each.

    A contact is a pair of reports of two vessels, away from port, close in
    space and time. Contacts of two vessels form one encounter while each
    follows the one before within ``gap_seconds``. Repeated reports count once.

    Space is cut into cells twice as wide as a contact reaches, so each report
    looks for others in two cells a direction. Cells narrow in degrees towards
    the equator and wrap around at the antimeridian. Time is cut into longer
    slots, so that most reports look in one only and fewer are sent around.
    """
    reach = near_metres / EARTH_RADIUS_M
    height = 2 * math.degrees(reach) * (1 + 1e-9)
    slot_seconds = 6 * near_seconds
    reports = (
        located_reports(positions)
        .where(~F.isnan("distance_from_port") & (F.col("distance_from_port") > PORT_METRES))
        .select("mmsi", "timestamp", "lat", "lon")
        .distinct()
    )

    def cell(band: Column, shift: int) -> Column:
        around, degrees = _columns_around(band, height, reach)
        return F.pmod(F.floor((F.col("lon") + 180 + shift * degrees) * around / 360), around)

    band, slot = F.floor(F.col("lat") / height), F.floor(F.col("timestamp") / slot_seconds)
    homes = reports.withColumn("band", band).withColumns({"column": cell(F.col("band"), 0), "slot": slot})
    cells = ["band", "column", "slot"]
    # at most one row for each ``most`` reports: sent to every task, so that the reports needn't be moved for it
    busy = F.broadcast(homes.groupBy(cells).count().where(F.col("count") > most))
    parts = F.coalesce(F.ceil(F.col("count") / most), F.lit(1))

    bands = F.array(*[F.floor(F.col("lat") / height + shift) for shift in (-0.5, 0.5)])
    slots = F.array_distinct(F.array(*[F.floor((F.col("timestamp") + shift) / slot_seconds) for shift in (-near_seconds, near_seconds)]))
    looking = (
        reports.withColumn("band", F.explode(bands))
        .withColumn("column", F.explode(F.array_distinct(F.array(cell(F.col("band"), -1), cell(F.col("band"), 1)))))
        .withColumn("slot", F.explode(slots))
        .join(busy, cells, "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(*cells, "part", *[F.col(c).alias(f"{c}_a") for c in reports.columns])
    )
    found = (
        homes.join(busy, cells, "left")
        .withColumn("part", F.pmod(F.xxhash64(*reports.columns), parts))
        .join(looking, [*cells, "part"])
        .where((F.col("mmsi_a") < F.col("mmsi")) & (F.abs(F.col("timestamp") - F.col("timestamp_a")) <= near_seconds))
        .withColumn("distance", distance_m(*map(F.col, ("lat_a", "lon_a", "lat", "lon"))))
        .where(F.col("distance") <= near_metres)
    )
    # one row per pair and second, so a long meeting stays small in the window
    contacts = found.groupBy(
        "mmsi_a", F.col("mmsi").alias("mmsi_b"), F.greatest("timestamp", "timestamp_a").alias("time")
    ).agg(
        F.min(F.least("timestamp", "timestamp_a")).alias("earliest"),
        F.count(F.lit(1)).alias("contacts"),
        F.min("distance").alias("distance"),
    )
    by_time = Window.partitionBy("mmsi_a", "mmsi_b").orderBy("time")
    begins = F.coalesce(F.col("time") - F.lag("time").over(by_time) > gap_seconds, F.lit(True))
    numbered = contacts.withColumn("begins", begins.cast("long")).withColumn("encounter", F.sum("begins").over(by_time))
    return (
        numbered.groupBy("mmsi_a", "mmsi_b", "encounter")
        .agg(
            F.min("earliest").alias("started"),
            F.max("time").alias("ended"),
            F.sum("contacts").alias("contacts"),
            F.min("distance").alias("min_distance_m"),
        )
        .drop("encounter")
    )
