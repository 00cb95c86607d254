"""Choosing forest sizes and flag thresholds by agreement with reviewers' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.forest import RandomCutForest
from wakeline.functions.columns import count_where, float_ts_date, safe_ratio
from wakeline.functions.lineage import materialize

TREE_GRID = (50, 100)
SAMPLE_GRID = (128, 256)
K_GRID = (2.0, 2.5, 3.0, 3.5, 4.0)


def tune_forest(
    vectors: DataFrame,
    consensus: DataFrame,
    trees=TREE_GRID,
    samples=SAMPLE_GRID,
    ks=K_GRID,
    seed: int = 42,
) -> DataFrame:
    """One row per (trees, samples, k): threshold, confusion counts, precision, recall, F1.

    The vectors are computed once and stored (every forest's sampling and
    scoring passes read them, so the rollup behind them runs once, not once
    per pass). Each forest scores every vessel-day once (materialized); the
    score moments give every threshold, and all thresholds are evaluated in
    one aggregate over the reviewed vessel-days, with the k values exploded
    from a small literal array. ``rank`` orders settings by F1, then accuracy.
    """
    vectors = materialize(vectors.select("mmsi", "date_float_ts", "features"))
    truth = consensus.select("mmsi", F.col("day").alias("_day"), F.col("is_anomaly").alias("_truth"))
    results = None
    for t in trees:
        for m in samples:
            model = RandomCutForest(
                keyCols=["mmsi", "date_float_ts"], numTrees=t, numSamplesPerTree=m, seed=seed
            ).fit(vectors)
            scored = materialize(
                model.transform(vectors).select("mmsi", "date_float_ts", "anomaly_score")
            )
            stats = scored.agg(F.avg("anomaly_score").alias("_m"), F.stddev_samp("anomaly_score").alias("_s"))
            labelled = scored.select(
                "mmsi", float_ts_date("date_float_ts").alias("_day"), "anomaly_score"
            ).join(truth, ["mmsi", "_day"], "inner")
            moments = stats.first()
            mean, std = moments["_m"], moments["_s"]
            per_k = labelled.select(
                "*", F.explode(F.array(*[F.lit(float(k)) for k in ks])).alias("k")
            ).withColumn(
                "threshold",
                F.lit(mean).cast("double") + F.col("k") * F.lit(std).cast("double"),
            )
            flag = F.coalesce(F.col("anomaly_score") > F.col("threshold"), F.lit(False))
            truth_c = F.col("_truth")
            counts = per_k.groupBy("k").agg(
                F.first("threshold").alias("threshold"),
                count_where(flag & (truth_c == 1)).alias("tp"),
                count_where(flag & (truth_c == 0)).alias("fp"),
                count_where(~flag & (truth_c == 1)).alias("fn"),
                count_where(~flag & (truth_c == 0)).alias("tn"),
            ).select(F.lit(t).alias("num_trees"), F.lit(m).alias("samples_per_tree"), "*")
            results = counts if results is None else results.unionByName(counts)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = results.select(
        "*",
        safe_ratio(tp + tn, F.nullif(tp + tn + fp + fn, F.lit(0))).alias("accuracy"),
        safe_ratio(tp, F.nullif(tp + fp, F.lit(0))).alias("precision"),
        safe_ratio(tp, F.nullif(tp + fn, F.lit(0))).alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    out = out.withColumn("f1", safe_ratio(2 * p * r, F.nullif(p + r, F.lit(0.0))))
    w = Window.orderBy(
        F.col("f1").desc_nulls_last(), F.col("accuracy").desc_nulls_last(),
        "num_trees", "samples_per_tree", "k",
    )
    return out.withColumn("rank", F.row_number().over(w))
