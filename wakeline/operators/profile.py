"""How big the position data is and how far each grouping shrinks it.

The exploration questions: how many reports and vessels there are, how many
rows a per-vessel, per-vessel-date or per-vessel-cell rollup leaves, how
many map cells are occupied, plus the exact row cap and the five-row
previews saved for a person to read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import grid_floor, safe_ratio, unit_hash, utc_date
from wakeline.functions.lineage import materialize
from wakeline.operators.features import (
    VESSEL_CELL_SUMMARY_SQL,
    VESSEL_DATE_SUMMARY_SQL,
    VESSEL_SUMMARY_SQL,
    vessel_cell_summary,
    vessel_date_summary,
    vessel_summary,
)

GROUPINGS = ["original", "vessel", "vessel_date", "vessel_cell"]


def dataset_profile(positions: DataFrame) -> DataFrame:
    """One row: all rows and distinct non-null vessel ids."""
    return positions.agg(
        F.count("*").alias("rows"), F.count_distinct("mmsi").alias("vessels")
    )


def approx_dataset_profile(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct vessels, one pass."""
    return positions.agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("mmsi", rsd).alias("vessels"),
    )


def _grouping_keys(positions: DataFrame, grid_size: float) -> DataFrame:
    return positions.select(
        "mmsi",
        utc_date("timestamp").alias("date"),
        grid_floor("lat", grid_size).alias("grid_lat"),
        grid_floor("lon", grid_size).alias("grid_lon"),
    )


def _unpivot_groupings(one_row: DataFrame) -> DataFrame:
    """Turn the one-row counts (``original``, ``vessel``, ...) into four rows."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("grouping"), F.col(name).cast("long").alias("row_count"))
            for name in GROUPINGS
        ]
    )
    rows = one_row.select(F.col("original").alias("_total"), F.inline(pairs))
    return rows.select(
        "grouping",
        "row_count",
        safe_ratio(F.col("row_count"), F.nullif(F.col("_total"), F.lit(0))).alias("share"),
    )


def compare_groupings(positions: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Rows left by each grouping and their share of the input rows, in one scan.

    One ``GROUPING SETS`` aggregate counts the input and the distinct keys of
    the vessel, vessel-date and vessel-cell groupings together; each grouping
    drops only its own null keys and the denominator stays all input rows.
    """
    keys = _grouping_keys(positions, grid_size)
    sets = keys.groupingSets(
        [[], ["mmsi"], ["mmsi", "date"], ["mmsi", "grid_lat", "grid_lon"]],
        "mmsi",
        "date",
        "grid_lat",
        "grid_lon",
    ).agg(F.grouping_id().alias("_gid"), F.count("*").alias("_n"))
    gid = F.col("_gid")
    m, d, la, lo = (F.col(c).isNotNull() for c in ("mmsi", "date", "grid_lat", "grid_lon"))
    # grouping_id bits are (mmsi, date, grid_lat, grid_lon), 1 = not grouped
    one_row = sets.agg(
        F.coalesce(F.sum(F.when(gid == 15, F.col("_n"))), F.lit(0)).alias("original"),
        F.count_if((gid == 7) & m).alias("vessel"),
        F.count_if((gid == 3) & m & d).alias("vessel_date"),
        F.count_if((gid == 4) & m & la & lo).alias("vessel_cell"),
    )
    return _unpivot_groupings(one_row)


def approx_compare_groupings(
    positions: DataFrame, grid_size: float = 1.0, rsd: float = 0.01
) -> DataFrame:
    """:func:`compare_groupings` with HyperLogLog++ distinct counts: one scan, no key shuffle."""
    k = _grouping_keys(positions, grid_size)
    m, d = F.col("mmsi"), F.col("date")
    la, lo = F.col("grid_lat"), F.col("grid_lon")
    one_row = k.agg(
        F.count("*").alias("original"),
        F.approx_count_distinct(m, rsd).alias("vessel"),
        F.approx_count_distinct(
            F.when(m.isNotNull() & d.isNotNull(), F.struct(m, d)), rsd
        ).alias("vessel_date"),
        F.approx_count_distinct(
            F.when(m.isNotNull() & la.isNotNull() & lo.isNotNull(), F.struct(m, la, lo)), rsd
        ).alias("vessel_cell"),
    )
    return _unpivot_groupings(one_row)


def compare_groupings_by_file(rows: DataFrame, files: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Per file of ``files``, how far rolling up its ``rows`` by vessel, date and cell shrinks them.

    One ``GROUPING SETS`` aggregate counts the rows and distinct keys of all
    files. Each count leaves out rows that lack one of its own values; a file
    without rows has counts of 0 and no shares.
    """
    known = F.col("mmsi").isNotNull()
    keys = rows.select(
        "file_name",
        "mmsi",
        F.when(known, utc_date("timestamp")).alias("date"),
        *[F.when(known, grid_floor(c, grid_size)).alias(f"grid_{c}") for c in ("lat", "lon")],
    )
    of_file, cell = ["file_name"], ["grid_lat", "grid_lon"]
    sets = [of_file, [*of_file, "mmsi"], [*of_file, "mmsi", "date"], [*of_file, "mmsi", *cell], [*of_file, *cell]]
    grouped = keys.groupingSets(sets, "file_name", "mmsi", "date", *cell).agg(
        F.grouping_id().alias("_gid"), F.count("*").alias("_n")
    )
    m, d, la, lo = (F.col(c).isNotNull() for c in ("mmsi", "date", *cell))
    # grouping_id bits are (file_name, mmsi, date, grid_lat, grid_lon), 1 = not grouped
    gid = F.col("_gid")
    counts = grouped.groupBy("file_name").agg(
        F.sum(F.when(gid == 15, F.col("_n"))).alias("rows"),
        F.count_if((gid == 7) & m).alias("vessels"),
        F.count_if((gid == 3) & d).alias("vessel_dates"),
        F.count_if((gid == 4) & m & la & lo).alias("vessel_cells"),
        F.sum(F.when((gid == 3) & d, F.col("_n"))).alias("_dated"),
        F.count_if((gid == 12) & la & lo).alias("occupied_cells"),
    )
    names = ["rows", "vessels", "vessel_dates", "vessel_cells", "occupied_cells"]
    filled = files.select("file_name").distinct().join(counts, "file_name", "left").fillna(0, names)
    shares = [safe_ratio(F.col(f"{n}s"), F.col("rows")).alias(f"{n}_share") for n in ("vessel", "vessel_date", "vessel_cell")]
    mean = safe_ratio(F.col("_dated"), F.col("vessel_dates")).alias("mean_positions_per_day")
    return filled.select("file_name", *names[:4], *shares, mean, "occupied_cells")


def _cells(positions: DataFrame) -> DataFrame:
    return positions.where(
        F.col("mmsi").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(grid_floor("lat", 1.0).alias("grid_lat"), grid_floor("lon", 1.0).alias("grid_lon"))


def occupied_cell_count(positions: DataFrame) -> DataFrame:
    """One row: distinct one-degree cells with a report from a known vessel."""
    return _cells(positions).agg(F.count_distinct("grid_lat", "grid_lon").alias("cells"))


def approx_occupied_cell_count(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`occupied_cell_count`."""
    return _cells(positions).agg(
        F.approx_count_distinct(F.struct("grid_lat", "grid_lon"), rsd).alias("cells")
    )


def mean_positions_per_day(positions: DataFrame) -> DataFrame:
    """One row: mean reports per vessel and UTC date (NULL when there are none)."""
    return vessel_date_summary(positions).agg(
        F.avg("position_count").alias("mean_positions")
    )


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest keys, ascending (a top-k, one small merge)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def preview_vessel_summary(positions: DataFrame, n: int = 5) -> DataFrame:
    return preview(vessel_summary(positions), ["mmsi"], n)


def preview_vessel_dates(positions: DataFrame, n: int = 5) -> DataFrame:
    return preview(vessel_date_summary(positions), ["mmsi", "date"], n)


def preview_vessel_cells(positions: DataFrame, n: int = 5, grid_size: float = 1.0) -> DataFrame:
    return preview(vessel_cell_summary(positions, grid_size), ["mmsi", "grid_lat", "grid_lon"], n)


def cap_rows(df: DataFrame, n: int = 1_000_000, seed: int = 42, buckets: int = 4096) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement when ``df`` is larger, else all rows.

    Each row gets a seeded hash in [0, 1); the sample is the ``n`` rows with
    the smallest (hash, row) order, so the same input and seed give the same
    rows. The work stays distributed:

    1. count the input; at most ``n`` rows pass through untouched;
    2. keep rows whose hash is under a threshold expected to hold a few
       standard deviations more than ``n`` rows, collapsing identical rows
       into one row with a copy count (a partial aggregate, so a row repeated
       millions of times costs one row per partition), and storing those
       survivors, so the input is scanned twice in all;
    3. a histogram of the survivors over ``buckets`` hash ranges (a bounded
       number of rows on the driver) finds the bucket where the count crosses
       ``n``; buckets below it are taken whole, and only that one bucket is
       ordered to take the remaining rows.
    """
    total = df.count()
    if total <= n:
        return df
    cols = df.columns
    hashed = df.withColumn("_u", unit_hash(seed, *cols))
    p = n / total
    threshold = min(1.0, (n + 8.0 * math.sqrt(n * (1 - p)) + 64.0) / total)
    while True:
        # the survivors (a few more than n rows) are stored once, so the
        # histogram and the final pick do not scan the whole input again
        grouped = materialize(
            hashed.where(F.col("_u") < F.lit(threshold))
            .groupBy(*cols, "_u")
            .agg(F.count("*").alias("_copies"))
            .withColumn(
                "_bucket",
                F.least(
                    F.floor(F.col("_u") / F.lit(threshold) * F.lit(buckets)),
                    F.lit(buckets - 1),
                ).cast("int"),
            )
        )
        hist = sorted(
            (r["_bucket"], r["_c"])
            for r in grouped.groupBy("_bucket").agg(F.sum("_copies").alias("_c")).collect()
        )
        if sum(c for _, c in hist) >= n or threshold >= 1.0:
            break
        threshold = min(1.0, threshold * 2)
    running = 0
    edge, need = None, 0
    for b, c in hist:
        if running + c >= n:
            edge, need = b, n - running
            break
        running += c
    whole = grouped.where(F.col("_bucket") < F.lit(edge)).select(*cols, "_copies")
    w = Window.partitionBy("_bucket").orderBy("_u", *[F.col(c).asc_nulls_first() for c in cols])
    part = (
        grouped.where(F.col("_bucket") == F.lit(edge))
        .withColumn("_before", F.sum("_copies").over(w) - F.col("_copies"))
        .withColumn(
            "_copies",
            F.least(F.col("_copies"), F.greatest(F.lit(need) - F.col("_before"), F.lit(0))),
        )
        .where(F.col("_copies") > 0)
        .select(*cols, "_copies")
    )
    picked = whole.unionByName(part)
    return picked.select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_k")
    ).drop("_k")


def capped_compare_groupings(
    positions: DataFrame, n: int = 1_000_000, seed: int = 42, grid_size: float = 1.0
) -> DataFrame:
    """The grouping comparison over the capped sample, shares relative to the sample."""
    return compare_groupings(cap_rows(positions, n, seed), grid_size)


DATASET_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT mmsi) AS vessels FROM positions
"""

COMPARE_GROUPINGS_SQL = """
WITH t AS (SELECT count(*) AS n FROM positions),
g AS (
  SELECT 'original' AS grouping, (SELECT n FROM t) AS row_count
  UNION ALL SELECT 'vessel', count(DISTINCT mmsi) FROM positions
  UNION ALL SELECT 'vessel_date', count(*) FROM (
    SELECT DISTINCT mmsi, floor(timestamp / 86400) FROM positions
    WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL)
  UNION ALL SELECT 'vessel_cell', count(*) FROM (
    SELECT DISTINCT mmsi, floor(lat), floor(lon) FROM positions
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL))
SELECT grouping, CAST(row_count AS BIGINT) AS row_count,
  CASE WHEN (SELECT n FROM t) = 0 THEN NULL
       ELSE CAST(row_count AS DOUBLE) / (SELECT n FROM t) END AS share
FROM g
"""

OCCUPIED_CELL_COUNT_SQL = """
SELECT count(*) AS cells FROM (
  SELECT DISTINCT floor(lat), floor(lon) FROM positions
  WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
"""

MEAN_POSITIONS_PER_DAY_SQL = """
SELECT avg(c) AS mean_positions FROM (
  SELECT count(*) AS c FROM positions
  WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY mmsi, floor(timestamp / 86400))
"""

PREVIEW_VESSEL_SUMMARY_SQL = f"SELECT * FROM ({VESSEL_SUMMARY_SQL}) ORDER BY mmsi LIMIT 5"
PREVIEW_VESSEL_DATES_SQL = f"SELECT * FROM ({VESSEL_DATE_SUMMARY_SQL}) ORDER BY mmsi, date LIMIT 5"
PREVIEW_VESSEL_CELLS_SQL = (
    f"SELECT * FROM ({VESSEL_CELL_SUMMARY_SQL}) ORDER BY mmsi, grid_lat, grid_lon LIMIT 5"
)
