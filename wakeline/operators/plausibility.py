"""Physically implausible vessel-days: a rule-based screen ahead of the forest.

The forest scores whatever it is given, so a transponder fault (a speed no
fishing vessel reaches, a position farther from land than any sea point, a
report at latitude 0, longitude 0, a track jumping farther in a day than the
vessel could sail) can make a vessel-day look unusual for reasons that have
nothing to do with behaviour. This screen names those days and the rule each
one breaks, so analysts can tell a broken feed from a suspicious vessel.

Every rule is a count or a min/max per (vessel, UTC day): one partial
aggregate per input partition, one shuffle on the key, and no window, so a
vessel holding a large share of all reports costs one partial row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import count_where, day_date, nan_to_null, utc_day
from wakeline.schema import SPEED_NOT_AVAILABLE

# Speed in knots above which a fishing vessel's report is taken as implausible.
FAST_KNOTS = 25.0
# Metres from shore beyond which no point at sea lies (the most remote ocean
# point is about 2,690 km from the nearest land).
FAR_FROM_SHORE_M = 2_700_000.0
# Speed in knots that bounds how far a vessel can travel between its reports.
MAX_TRAVEL_KNOTS = 30.0
# Degrees of latitude added to the reachable range for position noise.
JUMP_SLACK_DEGREES = 1.0
# Nautical miles per degree of latitude.
NM_PER_DEGREE = 60.0

REASONS = ("fast", "far_offshore", "zero_position", "position_jump")


def implausible_vessel_days(positions: DataFrame) -> DataFrame:
    """Vessel-days breaking at least one physical rule, with the reports behind each rule.

    See :func:`vessel_day_rules` for the columns.
    """
    return only_implausible(vessel_day_rules(positions))


def only_implausible(rules: DataFrame) -> DataFrame:
    """The vessel-days of a :func:`vessel_day_rules` table that break a rule."""
    return rules.where(F.size("reasons") > 0)


def vessel_day_rules(positions: DataFrame) -> DataFrame:
    """Every vessel-day with its rule counts and the rules it breaks (possibly none).

    A day can stop breaking the jump rule when later reports widen its time
    span, so a continuously maintained screen keeps every vessel-day and
    filters on read.

    ``fast_reports`` counts speeds above ``FAST_KNOTS`` (the AIS
    not-available code 102.3 is not a speed and is not counted);
    ``far_offshore_reports`` distances from shore above ``FAR_FROM_SHORE_M``;
    ``zero_position_reports`` reports at exactly (0, 0). Over the other
    located reports, ``lat_span_degrees`` is the day's latitude range and
    ``reachable_degrees`` the range ``MAX_TRAVEL_KNOTS`` covers over the time
    between the first and last of them, plus ``JUMP_SLACK_DEGREES``;
    ``position_jump`` is true when the span exceeds it. ``reasons`` lists the
    broken rules in a fixed order. Reports without a vessel id or timestamp
    belong to no vessel-day and are left out.
    """
    p = positions.where(F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull())
    speed = nan_to_null("speed")
    lat, lon = nan_to_null("lat"), nan_to_null("lon")
    zero = (lat == F.lit(0.0)) & (lon == F.lit(0.0))
    located = lat.isNotNull() & lon.isNotNull() & ~zero
    fast = (speed > F.lit(FAST_KNOTS)) & (speed != F.lit(SPEED_NOT_AVAILABLE))
    far = nan_to_null("distance_from_shore") > F.lit(FAR_FROM_SHORE_M)
    days = p.groupBy("mmsi", utc_day("timestamp").alias("_day")).agg(
        F.count("*").alias("reports"),
        count_where(fast).alias("fast_reports"),
        count_where(far).alias("far_offshore_reports"),
        count_where(zero).alias("zero_position_reports"),
        F.min(F.when(located, lat)).alias("_lat_lo"),
        F.max(F.when(located, lat)).alias("_lat_hi"),
        F.min(F.when(located, F.col("timestamp"))).alias("_t_lo"),
        F.max(F.when(located, F.col("timestamp"))).alias("_t_hi"),
    )
    hours = (F.col("_t_hi") - F.col("_t_lo")).cast("double") / F.lit(3600.0)
    out = days.select(
        "mmsi",
        day_date("_day").alias("date"),
        "reports",
        "fast_reports",
        "far_offshore_reports",
        "zero_position_reports",
        (F.col("_lat_hi") - F.col("_lat_lo")).alias("lat_span_degrees"),
        (hours * F.lit(MAX_TRAVEL_KNOTS) / F.lit(NM_PER_DEGREE) + F.lit(JUMP_SLACK_DEGREES)).alias(
            "reachable_degrees"
        ),
    )
    jump = F.coalesce(F.col("lat_span_degrees") > F.col("reachable_degrees"), F.lit(False))
    out = out.withColumn("position_jump", jump)
    broken = [
        F.col("fast_reports") > 0,
        F.col("far_offshore_reports") > 0,
        F.col("zero_position_reports") > 0,
        F.col("position_jump"),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(broken, REASONS)]),
        lambda x: x.isNotNull(),
    )
    return out.withColumn("reasons", reasons)


IMPLAUSIBLE_VESSEL_DAYS_SQL = f"""
WITH p AS (
  SELECT mmsi, timestamp,
    CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
    CASE WHEN isnan(distance_from_shore) THEN NULL ELSE distance_from_shore END AS shore,
    CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
    CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon
  FROM positions WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL),
q AS (
  SELECT *, coalesce(lat = 0 AND lon = 0, false) AS zero,
    lat IS NOT NULL AND lon IS NOT NULL AND NOT coalesce(lat = 0 AND lon = 0, false) AS located
  FROM p),
d AS (
  SELECT mmsi, CAST(floor(timestamp / 86400) AS BIGINT) AS day, count(*) AS reports,
    count(*) FILTER (WHERE speed > {FAST_KNOTS} AND speed <> {SPEED_NOT_AVAILABLE}) AS fast_reports,
    count(*) FILTER (WHERE shore > {FAR_FROM_SHORE_M}) AS far_offshore_reports,
    count(*) FILTER (WHERE zero) AS zero_position_reports,
    max(lat) FILTER (WHERE located) - min(lat) FILTER (WHERE located) AS lat_span_degrees,
    (max(timestamp) FILTER (WHERE located) - min(timestamp) FILTER (WHERE located)) / 3600.0
      * {MAX_TRAVEL_KNOTS} / {NM_PER_DEGREE} + {JUMP_SLACK_DEGREES} AS reachable_degrees
  FROM q GROUP BY ALL),
r AS (
  SELECT *, coalesce(lat_span_degrees > reachable_degrees, false) AS position_jump FROM d)
SELECT mmsi, CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS date, reports,
  fast_reports, far_offshore_reports, zero_position_reports, lat_span_degrees,
  reachable_degrees, position_jump,
  list_filter([
    CASE WHEN fast_reports > 0 THEN 'fast' END,
    CASE WHEN far_offshore_reports > 0 THEN 'far_offshore' END,
    CASE WHEN zero_position_reports > 0 THEN 'zero_position' END,
    CASE WHEN position_jump THEN 'position_jump' END], lambda x: x IS NOT NULL) AS reasons
FROM r
WHERE fast_reports > 0 OR far_offshore_reports > 0 OR zero_position_reports > 0 OR position_jump
"""
