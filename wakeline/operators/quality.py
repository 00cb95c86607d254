"""Data-quality, skew and activity reports over position reports.

Position data arrives dirty: null keys, NaN measures, AIS "not available"
codes (speed 102.3, course 360), reports at (0, 0), exact repeats and one
vessel id carrying a large share of all rows. These reports count those
cases per gear type or per UTC day, find and remove exact repeats, and
summarize activity per day and per map cell.

Everything is a grouped count or a distinct count. Repeated rows are
collapsed with a partial aggregate before any further grouping, so a row
repeated a huge number of times never lands in one task as separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import (
    count_where,
    grid_floor,
    is_missing,
    safe_ratio,
    utc_date,
    utc_day,
)
from wakeline.operators.features import vessel_cell_summary, vessel_day_features
from wakeline.schema import COURSE_NOT_AVAILABLE, SPEED_NOT_AVAILABLE


def _no_label(c="is_fishing"):
    return F.col(c).isNull() | (F.col(c) == F.lit(-1.0))


def quality_counters(weight=None, with_timestamp: bool = True) -> list:
    """Counters shared by the per-gear and per-day quality reports.

    With ``weight`` (a copy-count column) each condition counts that many rows.
    """

    def n(cond):
        if weight is None:
            return count_where(cond)
        return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long")

    return [
        n(F.col("mmsi").isNull()).alias("null_mmsi"),
        *([n(F.col("timestamp").isNull()).alias("null_timestamp")] if with_timestamp else []),
        n(is_missing("speed")).alias("missing_speed"),
        n(is_missing("course")).alias("missing_course"),
        n(F.col("lat").isNull() | F.col("lon").isNull()).alias("missing_position"),
        n(F.col("speed") == F.lit(SPEED_NOT_AVAILABLE)).alias("speed_code"),
        n(F.col("course") == F.lit(COURSE_NOT_AVAILABLE)).alias("course_code"),
        n((F.col("lat") == F.lit(0.0)) & (F.col("lon") == F.lit(0.0))).alias("zero_position"),
        n(_no_label()).alias("no_fishing_label"),
    ]


def duplicate_groups(positions: DataFrame) -> DataFrame:
    """Each distinct row once, with ``copies``, the number of times it occurs.

    Rows are the same when every column is equal or both null; Spark's
    grouping treats NaN as equal to NaN.
    """
    return positions.groupBy(*positions.columns).agg(F.count("*").alias("copies"))


def duplicate_reports(positions: DataFrame) -> DataFrame:
    """Rows occurring at least twice, with their number of copies."""
    return duplicate_groups(positions).where(F.col("copies") >= 2)


def dedup_positions(positions: DataFrame) -> DataFrame:
    """One copy of each distinct row."""
    return positions.distinct()


def vessel_day_features_dedup(positions: DataFrame) -> DataFrame:
    """Daily features after removing exact repeats, so a report received twice counts once."""
    return vessel_day_features(dedup_positions(positions))


def row_fingerprint(df: DataFrame):
    """A 128-bit fingerprint of a whole row: two independently seeded xxhash64 values.

    A bit mask of the null columns is hashed too, so rows that differ only in
    which column is null differ, and -0.0 is folded into 0.0, so rows that
    compare equal hash equal (NaN already hashes as one value). Two rows
    collide with probability about 2^-128.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cols.append(c + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else c)
    mask = sum(
        (F.when(F.col(f.name).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in
         enumerate(df.schema.fields)),
        F.lit(0),
    )
    return F.struct(
        F.xxhash64(F.lit(1), mask, *cols).alias("h1"), F.xxhash64(F.lit(2), mask, *cols).alias("h2")
    )


def position_quality_report(positions: DataFrame) -> DataFrame:
    """Per gear: rows, missing keys and measures, AIS codes, zero positions, repeats.

    Two aggregates joined on the gear (a handful of rows each): the counters
    are partial aggregates, so one row per gear per partition reaches their
    shuffle; repeated rows are all rows minus the distinct row fingerprints,
    so the only per-row data shuffled is the gear and a 16-byte fingerprint,
    never the row itself.
    """
    counters = positions.groupBy("gear").agg(F.count("*").alias("rows"), *quality_counters())
    distinct = (
        positions.select("gear", row_fingerprint(positions).alias("_fp"))
        .groupBy("gear")
        .agg(F.count_distinct("_fp").alias("_distinct"))
    )
    out = counters.join(distinct, counters["gear"].eqNullSafe(distinct["gear"]), "left")
    names = ["rows", "null_mmsi", "null_timestamp", "missing_speed", "missing_course",
             "missing_position", "speed_code", "course_code", "zero_position", "no_fishing_label"]
    return out.select(
        counters["gear"].alias("gear"),
        *[counters[n] for n in names],
        (counters["rows"] - F.coalesce(distinct["_distinct"], F.lit(0))).alias("repeated_rows"),
    )


def daily_quality_monitor(positions: DataFrame) -> DataFrame:
    """Per UTC day: rows, missing values, AIS codes, zero positions, unlabelled rows."""
    p = positions.where(F.col("timestamp").isNotNull())
    counters = quality_counters(with_timestamp=False)
    return p.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count("*").alias("rows"), *counters
    )


def label_class(c="is_fishing"):
    """Class of a fishing label: no_data, not_fishing, partial, fishing, missing or other."""
    x = F.col(c)
    return (
        F.when(x.isNull(), "missing")
        .when(x == -1.0, "no_data")
        .when(x == 0.0, "not_fishing")
        .when(x == 1.0, "fishing")
        .when((x > 0.0) & (x < 1.0), "partial")
        .otherwise("other")
    )


def fishing_label_breakdown(positions: DataFrame) -> DataFrame:
    """Reports per gear and fishing-label class."""
    return positions.groupBy("gear", label_class().alias("label_class")).agg(
        F.count("*").alias("reports")
    )


def daily_totals(positions: DataFrame) -> DataFrame:
    """Per UTC day: reports, distinct vessels, fishing and unlabelled reports."""
    p = positions.where(F.col("timestamp").isNotNull())
    return p.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count("*").alias("reports"),
        F.count_distinct("mmsi").alias("vessels"),
        count_where(F.col("is_fishing") > 0).alias("fishing_reports"),
        count_where(_no_label()).alias("no_label_reports"),
    )


def approx_daily_vessels(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact reports and approximate distinct vessels."""
    p = positions.where(F.col("timestamp").isNotNull())
    return p.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count("*").alias("reports"), F.approx_count_distinct("mmsi", rsd).alias("vessels")
    )


def _cell_rows(positions: DataFrame) -> DataFrame:
    return positions.where(
        F.col("mmsi").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("mmsi", grid_floor("lat").alias("grid_lat"), grid_floor("lon").alias("grid_lon"))


def approx_cell_activity(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per one-degree cell: exact reports and approximate distinct vessels."""
    return (
        _cell_rows(positions)
        .groupBy("grid_lat", "grid_lon")
        .agg(F.count("*").alias("reports"), F.approx_count_distinct("mmsi", rsd).alias("vessels"))
    )


def cell_activity(positions: DataFrame) -> DataFrame:
    """Per one-degree cell: vessels, reports and vessel-hours, from the vessel-cell rollup."""
    return (
        vessel_cell_summary(positions, 1.0)
        .groupBy("grid_lat", "grid_lon")
        .agg(
            F.count("*").alias("vessels"),
            F.sum("position_count").alias("reports"),
            F.sum("time_in_cell_hours").alias("vessel_hours"),
        )
    )


def single_report_days(daily: DataFrame) -> DataFrame:
    """Vessel-days, those with one report, and those with a null key."""
    return daily.agg(
        F.count("*").alias("vessel_days"),
        count_where(F.col("position_count") == 1).alias("single_report_days"),
        count_where(F.col("mmsi").isNull() | F.col("date_float_ts").isNull()).alias(
            "null_key_days"
        ),
    )


def top_vessels_by_reports(positions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vessels with the most reports and their share of all rows.

    The denominator is a scalar subquery over the same scan; ranking is a
    top-k, so only ``k`` rows per partition meet in the final merge.
    """
    total = positions.select(F.count("*")).scalar()
    counts = (
        positions.where(F.col("mmsi").isNotNull())
        .groupBy("mmsi")
        .agg(F.count("*").alias("reports"))
    )
    order = [F.col("reports").desc(), F.col("mmsi").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "mmsi",
        "reports",
        safe_ratio(F.col("reports"), total).alias("share"),
    )


def gear_summary(positions: DataFrame, gear_types: DataFrame) -> DataFrame:
    """Per gear type (every row of ``gear_types``): reports, vessels, vessel-days, labels, speed."""
    p = positions.select("gear", "mmsi", utc_day("timestamp").alias("_day"), "is_fishing", "speed")
    per_gear = p.groupBy("gear").agg(
        F.count("*").alias("reports"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count_distinct("mmsi", "_day").alias("vessel_days"),
        count_where(F.col("is_fishing") >= 0).alias("labelled_reports"),
        count_where(F.col("is_fishing") > 0).alias("fishing_reports"),
        F.avg(F.nanvl(F.col("speed"), F.lit(None).cast("double"))).alias("avg_speed"),
    )
    g = gear_types.select("gear", "description")
    out = g.join(per_gear, "gear", "left")
    return out.select(
        "gear",
        "description",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "reports", "vessels", "vessel_days", "labelled_reports", "fishing_reports")],
        "avg_speed",
    )


# DuckDB statements stating what the reports return.
DUPLICATE_REPORTS_SQL = """
SELECT *, count(*) AS copies FROM positions GROUP BY ALL HAVING count(*) >= 2
"""

DEDUP_POSITIONS_SQL = "SELECT DISTINCT * FROM positions"

POSITION_QUALITY_REPORT_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM positions GROUP BY ALL)
SELECT gear, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(coalesce(sum(copies) FILTER (WHERE mmsi IS NULL), 0) AS BIGINT) AS null_mmsi,
  CAST(coalesce(sum(copies) FILTER (WHERE timestamp IS NULL), 0) AS BIGINT) AS null_timestamp,
  CAST(coalesce(sum(copies) FILTER (WHERE speed IS NULL OR isnan(speed)), 0) AS BIGINT) AS missing_speed,
  CAST(coalesce(sum(copies) FILTER (WHERE course IS NULL OR isnan(course)), 0) AS BIGINT) AS missing_course,
  CAST(coalesce(sum(copies) FILTER (WHERE lat IS NULL OR lon IS NULL), 0) AS BIGINT) AS missing_position,
  CAST(coalesce(sum(copies) FILTER (WHERE speed = 102.3), 0) AS BIGINT) AS speed_code,
  CAST(coalesce(sum(copies) FILTER (WHERE course = 360), 0) AS BIGINT) AS course_code,
  CAST(coalesce(sum(copies) FILTER (WHERE lat = 0 AND lon = 0), 0) AS BIGINT) AS zero_position,
  CAST(coalesce(sum(copies) FILTER (WHERE is_fishing IS NULL OR is_fishing = -1), 0) AS BIGINT) AS no_fishing_label,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM g GROUP BY gear
"""

DAILY_QUALITY_MONITOR_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS date,
  count(*) AS rows,
  count(*) FILTER (WHERE mmsi IS NULL) AS null_mmsi,
  count(*) FILTER (WHERE speed IS NULL OR isnan(speed)) AS missing_speed,
  count(*) FILTER (WHERE course IS NULL OR isnan(course)) AS missing_course,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS missing_position,
  count(*) FILTER (WHERE speed = 102.3) AS speed_code,
  count(*) FILTER (WHERE course = 360) AS course_code,
  count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_position,
  count(*) FILTER (WHERE is_fishing IS NULL OR is_fishing = -1) AS no_fishing_label
FROM positions WHERE timestamp IS NOT NULL GROUP BY 1
"""

FISHING_LABEL_BREAKDOWN_SQL = """
SELECT gear, CASE WHEN is_fishing IS NULL THEN 'missing'
  WHEN is_fishing = -1 THEN 'no_data' WHEN is_fishing = 0 THEN 'not_fishing'
  WHEN is_fishing = 1 THEN 'fishing' WHEN is_fishing > 0 AND is_fishing < 1 THEN 'partial'
  ELSE 'other' END AS label_class, count(*) AS reports
FROM positions GROUP BY ALL
"""

DAILY_TOTALS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS date,
  count(*) AS reports, count(DISTINCT mmsi) AS vessels,
  count(*) FILTER (WHERE is_fishing > 0) AS fishing_reports,
  count(*) FILTER (WHERE is_fishing IS NULL OR is_fishing = -1) AS no_label_reports
FROM positions WHERE timestamp IS NOT NULL GROUP BY 1
"""

CELL_ACTIVITY_SQL = """
WITH c AS (
  SELECT mmsi, CAST(floor(lat) AS DOUBLE) AS grid_lat, CAST(floor(lon) AS DOUBLE) AS grid_lon,
    count(*) AS n, (max(timestamp) - min(timestamp)) / 3600.0 AS h
  FROM positions WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY ALL)
SELECT grid_lat, grid_lon, count(*) AS vessels, CAST(sum(n) AS BIGINT) AS reports, sum(h) AS vessel_hours
FROM c GROUP BY ALL
"""

SINGLE_REPORT_DAYS_SQL = """
WITH d AS (
  SELECT mmsi, floor(timestamp / 86400) AS day, count(mmsi) AS n
  FROM positions GROUP BY ALL)
SELECT count(*) AS vessel_days,
  count(*) FILTER (WHERE n = 1) AS single_report_days,
  count(*) FILTER (WHERE mmsi IS NULL OR day IS NULL) AS null_key_days
FROM d
"""

TOP_VESSELS_BY_REPORTS_SQL = """
WITH c AS (SELECT mmsi, count(*) AS reports FROM positions WHERE mmsi IS NOT NULL GROUP BY mmsi)
SELECT CAST(row_number() OVER (ORDER BY reports DESC, mmsi) AS INTEGER) AS rank, mmsi, reports,
  reports / (SELECT count(*) FROM positions)::DOUBLE AS share
FROM c ORDER BY reports DESC, mmsi LIMIT 10
"""

GEAR_SUMMARY_SQL = """
WITH s AS (
  SELECT gear, count(*) AS reports, count(DISTINCT mmsi) AS vessels,
    count(DISTINCT CASE WHEN mmsi IS NOT NULL AND timestamp IS NOT NULL
          THEN (mmsi, floor(timestamp / 86400)) END) AS vessel_days,
    count(*) FILTER (WHERE is_fishing >= 0) AS labelled_reports,
    count(*) FILTER (WHERE is_fishing > 0) AS fishing_reports,
    avg(CASE WHEN isnan(speed) THEN NULL ELSE speed END) AS avg_speed
  FROM positions GROUP BY gear)
SELECT g.gear, g.description,
  CAST(coalesce(reports, 0) AS BIGINT) AS reports, CAST(coalesce(vessels, 0) AS BIGINT) AS vessels,
  CAST(coalesce(vessel_days, 0) AS BIGINT) AS vessel_days,
  CAST(coalesce(labelled_reports, 0) AS BIGINT) AS labelled_reports,
  CAST(coalesce(fishing_reports, 0) AS BIGINT) AS fishing_reports, avg_speed
FROM gear_types g LEFT JOIN s USING (gear)
"""
