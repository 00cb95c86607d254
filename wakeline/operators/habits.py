"""How far a vessel's day departs from the vessel's own recent days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.schema import FEATURES

BASELINE_DAYS = 30
LEAST_DAYS = 10
#: Standard deviations from the vessel's mean beyond which a feature has changed.
CHANGED = 3.0


def behaviour_changes(daily: DataFrame, most: int = BASELINE_DAYS, least: int = LEAST_DAYS) -> DataFrame:
    """Vessel-days compared with the vessel's ``most`` latest days before them.

    ``daily`` is the daily feature table; days without vessel or date are left
    out, and so are those with fewer than ``least`` earlier days. A feature's
    deviation is its distance from the mean of those days in their sample
    standard deviations, where at least ``least`` of them have a value and the
    values differ. ``changed_features`` counts deviations beyond
    :data:`CHANGED`; the ``top_`` columns show the largest, null if there is
    none. Features are rounded to six decimals first, so the order in which a
    day's reports were summed cannot make equal days differ.

    The window holds one row per day of a vessel, never its reports.
    """
    used = daily.where("mmsi IS NOT NULL AND date_float_ts IS NOT NULL").select(
        "mmsi", "date_float_ts", *[F.round(F.col(f).cast("double"), 6).alias(f) for f in FEATURES]
    )
    before = Window.partitionBy("mmsi").orderBy("date_float_ts").rowsBetween(-most, -1)
    measures = {"n": F.count, "mean": F.avg, "spread": F.stddev_samp, "least": F.min, "most": F.max}
    baseline = {f"{f}_{name}": measure(f).over(before) for f in FEATURES for name, measure in measures.items()}
    compared = used.withColumns({"baseline_days": F.count(F.lit(1)).over(before), **baseline}).where(
        F.col("baseline_days") >= least
    )

    def deviation(f: str) -> Column:
        defined = (F.col(f"{f}_n") >= least) & (F.col(f"{f}_least") < F.col(f"{f}_most"))
        return F.when(defined, (F.col(f) - F.col(f"{f}_mean")) / F.col(f"{f}_spread"))

    # ordered by size of the deviation, then by the features' order
    deviations = F.array(
        *[
            F.struct(
                F.round(F.abs(deviation(f)), 6).alias("size"),
                F.lit(-i).alias("order"),
                F.lit(f).alias("feature"),
                F.col(f).alias("value"),
                F.col(f"{f}_mean").alias("usual"),
                deviation(f).alias("deviation"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return (
        compared.select("mmsi", "date_float_ts", "baseline_days", deviations.alias("all"))
        .withColumn("defined", F.filter("all", lambda d: d["deviation"].isNotNull()))
        .withColumn("top", F.array_max("defined"))
        .select(
            "mmsi",
            "date_float_ts",
            "baseline_days",
            F.size(F.filter("defined", lambda d: F.abs(d["deviation"]) > CHANGED)).cast("long").alias("changed_features"),
            F.col("top.feature").alias("top_feature"),
            F.col("top.value").alias("top_value"),
            F.col("top.usual").alias("usual_value"),
            F.col("top.deviation").alias("top_deviation"),
        )
    )
