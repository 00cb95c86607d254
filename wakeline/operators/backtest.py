"""The anomaly model tested month by month, as it would have worked at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.forest.backtest import forest_of, grow_before
from wakeline.functions.columns import count_where, float_ts_date, safe_ratio
from wakeline.functions.lineage import materialize
from wakeline.operators.anomalies import feature_vectors
from wakeline.sources import fs

COLUMNS = (
    "month date, training_days long, scored_days long, flagged long, labelled_positive long, labelled_negative long,"
    " tp long, fp long, precision double, recall double"
)


def monthly_backtest(
    daily: DataFrame, consensus: DataFrame, trees: int = 100, samples: int = 256, seed: int = 42, k: float = 3.0
) -> DataFrame:
    """One row per month with earlier vessel-days: how its flags agree with the settled verdicts.

    Each month's forest and threshold (mean and ``k`` standard deviations of
    the training days' scores) come from the vessel-days before it. The months
    are scored one after the other, each over the whole cluster.
    """
    spark = daily.sparkSession
    day = float_ts_date("date_float_ts")
    dated = feature_vectors(daily.where("date_float_ts IS NOT NULL")).withColumn("day", day)
    days = materialize(dated.withColumn("month", F.trunc("day", "month").cast("date")))
    months = sorted(r.month for r in days.select("month").distinct().collect())[1:]
    if not months:
        return spark.createDataFrame([], COLUMNS)
    # a folder per month, so that each month reads its own forest only
    forests = fs.work_dir(spark, "monthly-forests")
    grow_before(days, months, trees, samples, seed).write.partitionBy("forest_month").parquet(forests)
    nodes = spark.read.parquet(forests)
    verdicts = consensus.select("mmsi", "day", F.col("is_anomaly").alias("verdict"))
    found = []
    for month in months:
        scored = materialize(
            forest_of(nodes, month)
            .transform(days.where(F.col("month") <= month))
            .select("mmsi", "day", "anomaly_score", (F.col("month") < month).alias("training"))
        )
        score = F.when(F.col("training"), F.col("anomaly_score"))
        limit = scored.agg(
            F.count(score).alias("training_days"), (F.avg(score) + k * F.stddev_samp(score)).alias("threshold")
        ).first()
        # without a threshold the comparison is null, which counts as not flagged
        flagged = F.col("anomaly_score") > F.lit(limit.threshold).cast("double")
        verdict = F.col("verdict")
        found.append(
            scored.where("NOT training").join(verdicts, ["mmsi", "day"], "left").agg(
                F.lit(month).alias("month"),
                F.lit(limit.training_days).cast("long").alias("training_days"),
                F.count(F.lit(1)).alias("scored_days"),
                count_where(flagged).alias("flagged"),
                count_where(verdict == 1).alias("labelled_positive"),
                count_where(verdict == 0).alias("labelled_negative"),
                count_where(flagged & (verdict == 1)).alias("tp"),
                count_where(flagged & (verdict == 0)).alias("fp"),
            ).first()
        )
    counts = spark.createDataFrame(found, COLUMNS.partition(", precision")[0])
    hits = F.col("tp")
    return counts.withColumns({
        "precision": safe_ratio(hits, hits + F.col("fp")),
        "recall": safe_ratio(hits, F.col("labelled_positive")),
    })
