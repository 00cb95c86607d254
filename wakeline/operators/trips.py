"""Trips from port to port."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import count_where, utc_day
from wakeline.functions.lineage import materialize

PORT_METRES = 1000.0


def vessel_trips(positions: DataFrame, port_metres: float = PORT_METRES) -> DataFrame:
    """One row per trip: a vessel's reports at sea with no report in port between them.

    ``left_port`` and ``back_in_port`` are the port reports around the trip, null
    if there is none. A vessel is in port at a second if any of its reports
    then is within ``port_metres`` of one. Reports without vessel, time or
    distance are left out.

    All reports at sea since one port report are one trip. That report is found
    within the day first, and otherwise among the days before it, one row each.
    So no ordered window holds more than a day's seconds or a vessel's days,
    and a trip of any length is an aggregate.
    """
    used = positions.where("mmsi IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(distance_from_port)")
    fishing = (F.col("is_fishing") > 0) & ~F.isnan("is_fishing")
    seconds = materialize(
        used.where("distance_from_port IS NOT NULL")
        .groupBy("mmsi", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            count_where(fishing).alias("fishing_reports"),
            F.max("distance_from_port").alias("farthest"),
            (F.min("distance_from_port") <= port_metres).alias("in_port"),
        )
        .withColumns({"day": utc_day("timestamp"), "port": F.when(F.col("in_port"), F.col("timestamp"))})
    )
    days = Window.partitionBy("mmsi").orderBy("day")
    first_day, last_day = Window.unboundedPreceding, Window.unboundedFollowing
    around = (
        seconds.groupBy("mmsi", "day")
        .agg(F.min("port").alias("first_port"), F.max("port").alias("last_port"))
        .select(
            "mmsi",
            "day",
            F.max("last_port").over(days.rowsBetween(first_day, -1)).alias("port_before"),
            F.min("first_port").over(days.rowsBetween(1, last_day)).alias("port_after"),
        )
    )
    within = Window.partitionBy("mmsi", "day").orderBy("timestamp")
    return (
        seconds.withColumns({
            "left_port": F.max("port").over(within.rowsBetween(first_day, -1)),
            "back_in_port": F.min("port").over(within.rowsBetween(1, last_day)),
        })
        .where("NOT in_port")
        .join(around, ["mmsi", "day"])
        .groupBy(
            "mmsi",
            F.coalesce("left_port", "port_before").alias("left_port"),
            F.coalesce("back_in_port", "port_after").alias("back_in_port"),
        )
        .agg(
            F.min("timestamp").alias("first_at_sea"),
            F.max("timestamp").alias("last_at_sea"),
            F.sum("reports").alias("reports"),
            F.sum("fishing_reports").alias("fishing_reports"),
            F.max("farthest").alias("max_distance_from_port"),
        )
        .select(
            "mmsi",
            "first_at_sea",
            "last_at_sea",
            "left_port",
            "back_in_port",
            "reports",
            "fishing_reports",
            "max_distance_from_port",
        )
    )
