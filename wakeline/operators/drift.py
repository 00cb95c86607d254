"""How far live scoring requests have drifted from the data the forest was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import nan_to_null, utc_date
from wakeline.functions.lineage import materialize
from wakeline.schema import FEATURES


def _values(rows: DataFrame, month: Column, features: Column) -> DataFrame:
    """One row per record and feature: ``month, feature, value``, rounded to six decimals."""
    named = F.posexplode(features).alias("at", "value")
    names = F.array(*map(F.lit, FEATURES))
    return rows.select(month.alias("month"), named).select(
        "month", names[F.col("at")].alias("feature"), F.round(nan_to_null("value"), 6).alias("value")
    )


def request_drift(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Per month of ``records`` and model feature: missing values, means and drift from ``daily``.

    Drift is the largest difference between the two cumulative distributions:
    0 if they are equal, 1 if they don't overlap; null if either has no values.

    Values are counted first, then laid out by ranges. Running totals are taken
    within a range and start from the totals of the ranges before it, so no
    task orders a whole feature. The difference can only be largest at a
    requested value or just before one.
    """
    month = F.trunc(utc_date(F.unix_seconds("received_at")), "month").cast("date")
    features = F.array(*[F.col(c).cast("double") for c in FEATURES])
    requested = _values(records.where("received_at IS NOT NULL"), month, F.col("features"))
    trained = _values(daily, F.lit(None).cast("date"), features)
    counted = requested.unionByName(trained).groupBy("month", "feature", "value").count()
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = materialize(counted.repartitionByRange(parts, "feature", "value").withColumn("range", F.spark_partition_id()))
    known = F.when(F.col("value").isNotNull(), F.col("count"))
    summaries = points.groupBy("month", "feature").agg(
        F.sum("count").alias("records"),
        (F.sum("count") - F.coalesce(F.sum(known), F.lit(0))).alias("missing"),
        (F.sum(F.col("value") * F.col("count")) / F.sum(known)).alias("mean"),
        F.sum(known).alias("all"),
    )

    # totals of whole ranges, at most one row per range, month and feature, give each range its start
    ranged = points.where("value IS NOT NULL")
    of_training = F.when(F.col("month").isNull(), F.col("count"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)

    def starts(keys: list[str], count: Column, name: str) -> DataFrame:
        before = F.sum("total").over(earlier.partitionBy(*keys))
        totals = ranged.groupBy("range", *keys).agg(F.sum(count).alias("total"))
        return totals.select("range", *keys, F.coalesce(before, F.lit(0)).alias(name))

    # equal values are summed together
    upto = Window.partitionBy("range", "feature").orderBy("value")
    own = Window.partitionBy("range", "feature", "month").orderBy("value")
    here = Window.partitionBy("range", "feature", "value")
    running = ranged.withColumns({
        "trained": F.coalesce(F.sum(of_training).over(upto), F.lit(0)),
        "trained_here": F.coalesce(F.sum(of_training).over(here), F.lit(0)),
        "asked": F.sum("count").over(own),
    })
    asked = (
        running.where("month IS NOT NULL")
        .join(starts(["month", "feature"], F.col("count"), "asked_before"), ["range", "month", "feature"])
        .join(starts(["feature"], of_training, "trained_before"), ["range", "feature"])
        .join(summaries.select("month", "feature", "all"), ["month", "feature"])
        .join(summaries.where("month IS NULL").select("feature", F.col("all").alias("all_trained")), "feature")
    )
    share_asked = (F.col("asked") + F.col("asked_before")) / F.col("all")
    share_trained = (F.col("trained") + F.col("trained_before")) / F.col("all_trained")
    apart = F.greatest(
        F.abs(share_asked - share_trained),
        F.abs(share_asked - F.col("count") / F.col("all") - share_trained + F.col("trained_here") / F.col("all_trained")),
    )
    drift = asked.groupBy("month", "feature").agg(F.max(apart).alias("drift"))
    share = F.col("missing") / F.col("records")
    basis = summaries.where("month IS NULL").select(
        "feature", share.alias("training_missing_share"), F.col("mean").alias("training_mean")
    )
    return (
        summaries.where("month IS NOT NULL")
        .join(basis, "feature", "left")
        .join(drift, ["month", "feature"], "left")
        .select(
            "month",
            "feature",
            "records",
            share.alias("missing_share"),
            "training_missing_share",
            F.col("mean").alias("request_mean"),
            "training_mean",
            "drift",
        )
    )
