"""Comparing fleets: how the daily features spread within each gear type.

A trawler's day and a longliner's day look nothing alike, so a flag means
more next to its own fleet's range. The profile computes the daily features
per (gear, vessel, UTC day), then per gear the count, mean, sample standard
deviation, minimum and maximum of each model feature over those vessel-days.

Both steps are algebraic aggregates: the first shuffles partial rows on
``(gear, mmsi, day)``, the second only one partial row per gear and input
partition, so a vessel or gear holding a large share of all reports never
lands in one task as separate rows. The wide per-gear result (a handful of
rows) is turned into one row per (gear, feature) after aggregation.

``flagged_day_drivers`` reads each flagged vessel-day against those
per-gear moments, naming the features that set it furthest apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import day_float_ts, utc_day
from wakeline.functions.lineage import materialize
from wakeline.operators.features import clean_measures, daily_measures
from wakeline.schema import FEATURES


def gear_vessel_days(positions: DataFrame) -> DataFrame:
    """The daily feature measures per (gear, mmsi, UTC day), real vessel-days only.

    Reports without a vessel id or a timestamp belong to no vessel-day and
    are left out.
    """
    p = clean_measures(positions).where(
        F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull()
    )
    days = p.groupBy("gear", "mmsi", utc_day("timestamp").alias("_day")).agg(*daily_measures())
    return days.withColumn(
        "time_span_seconds_in_day",
        F.col("last_timestamp_of_day") - F.col("first_timestamp_of_day"),
    )


def gear_moments(days: DataFrame, names: list[str]) -> DataFrame:
    """One row per gear: ``vessel_days`` and, for feature ``i`` of ``names``,
    ``_n{i}`` values present, ``_m{i}`` mean, ``_s{i}`` sample stddev,
    ``_lo{i}`` minimum and ``_hi{i}`` maximum over the gear's vessel-days."""
    aggs = [F.count("*").alias("vessel_days")]
    for i, name in enumerate(names):
        v = F.col(name).cast("double")
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    return days.groupBy("gear").agg(*aggs)


def flagged_day_drivers(
    flagged: DataFrame, positions: DataFrame, top: int = 3, features: list[str] | None = None
) -> DataFrame:
    """For each flagged vessel-day, the ``top`` features farthest from its fleet's mean.

    ``flagged`` holds scored vessel-days (``mmsi``, ``date_float_ts``,
    ``anomaly_score``, ``is_anomaly``). Each flagged day is matched to its
    features per gear (a vessel-day seen under two gears appears under
    each), and every feature is measured in sample standard deviations from
    that gear's mean over all its vessel-days: ``z = (value - mean) /
    stddev``. ``drivers`` lists the ``top`` features with the largest
    ``|z|`` (ties by the model's feature order); features missing on the
    day or without spread in the gear are left out. Days without a vessel
    id or a date belong to no gear's vessel-days and are left out.

    The per-gear vessel-days are computed once and stored (the moments and
    the join both read them, so the positions are aggregated once); the
    per-gear moments are one row per gear type, and the only large join is
    flagged days against vessel-days on their key.
    """
    names = list(features or FEATURES)
    days = materialize(
        gear_vessel_days(positions).withColumn("date_float_ts", day_float_ts("_day"))
    )
    moments = gear_moments(days, names)
    hits = flagged.where(F.col("is_anomaly")).select("mmsi", "date_float_ts", "anomaly_score")
    joined = hits.join(days, ["mmsi", "date_float_ts"], "inner").join(moments, "gear", "inner")
    scored = []
    for i, name in enumerate(names):
        v, m, sd = F.col(name).cast("double"), F.col(f"_m{i}"), F.col(f"_s{i}")
        z = F.when(sd > 0, (v - m) / sd)
        scored.append(
            F.struct(
                (-F.abs(z)).alias("_order"),
                F.lit(i).alias("_no"),
                F.lit(name).alias("feature"),
                v.alias("value"),
                m.alias("gear_mean"),
                z.alias("z"),
            )
        )
    ranked = F.sort_array(F.filter(F.array(*scored), lambda s: s["z"].isNotNull()))
    drivers = F.transform(
        F.slice(ranked, 1, top),
        lambda s: F.struct(
            s["feature"].alias("feature"),
            s["value"].alias("value"),
            s["gear_mean"].alias("gear_mean"),
            s["z"].alias("z"),
        ),
    )
    return joined.select(
        "mmsi", "date_float_ts", "gear", "anomaly_score", drivers.alias("drivers")
    )


def gear_feature_profile(positions: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per (gear, feature): vessel-days, values present, mean, spread and range.

    ``values`` counts the vessel-days where the feature is not missing (a
    single-report day has no standard deviations); the mean, ``stddev``
    (sample form, NULL under two values), ``min`` and ``max`` are over those
    values. ``feature_no`` is the feature's position in the model's order.
    """
    names = list(features or FEATURES)
    wide = gear_moments(gear_vessel_days(positions), names)
    per_feature = F.array(
        *[
            F.struct(
                F.lit(i).alias("feature_no"),
                F.lit(name).alias("feature"),
                F.col(f"_n{i}").alias("values"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_s{i}").alias("stddev"),
                F.col(f"_lo{i}").alias("min"),
                F.col(f"_hi{i}").alias("max"),
            )
            for i, name in enumerate(names)
        ]
    )
    return wide.select("gear", "vessel_days", F.inline(per_feature)).select(
        "gear", "feature_no", "feature", "vessel_days", "values", "mean", "stddev", "min", "max"
    )


# DuckDB statement for the per-gear vessel-days, over a ``positions`` view.
GEAR_VESSEL_DAYS_SQL = """
WITH p AS (
  SELECT gear, mmsi, timestamp,
    CASE WHEN isnan(distance_from_shore) THEN NULL ELSE distance_from_shore END AS distance_from_shore,
    CASE WHEN isnan(distance_from_port) THEN NULL ELSE distance_from_port END AS distance_from_port,
    CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
    CASE WHEN isnan(course) THEN NULL ELSE course END AS course,
    CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
    CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
    CASE WHEN isnan(is_fishing) THEN NULL ELSE is_fishing END AS is_fishing
  FROM positions WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL)
SELECT gear, mmsi, CAST(floor(timestamp / 86400) AS BIGINT) AS day,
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
FROM p GROUP BY ALL
"""


def gear_feature_profile_sql(daily_sql: str = GEAR_VESSEL_DAYS_SQL, features=None) -> str:
    """DuckDB statement for :func:`gear_feature_profile` over a per-gear daily statement."""
    names = list(features or FEATURES)
    parts = [
        f"""SELECT gear, {i} AS feature_no, '{name}' AS feature, count(*) AS vessel_days,
  count({name}) AS "values", avg({name}) AS mean, stddev_samp({name}) AS stddev,
  CAST(min({name}) AS DOUBLE) AS min, CAST(max({name}) AS DOUBLE) AS max
FROM d GROUP BY gear"""
        for i, name in enumerate(names)
    ]
    return f"WITH d AS ({daily_sql})\n" + "\nUNION ALL\n".join(parts)


GEAR_FEATURE_PROFILE_SQL = gear_feature_profile_sql()
