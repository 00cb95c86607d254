"""Training and scoring through the jobs, against the expectations on detection quality."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wakeline.plans import jobs, model, rollups
from wakeline.sources import fs


@pytest.fixture(scope="module")
def scored(spark):
    d = data_dir("sf0.01")
    daily = rollups.vessel_day_features(spark, d)
    out = model.batch_score_job(spark, d).join(
        daily.select("mmsi", "date_float_ts", "avg_distance_from_shore", "max_speed"),
        ["mmsi", "date_float_ts"],
        "left",
    )
    return out.cache()


def test_far_offshore_days_rank_top(scored):
    p95 = scored.approxQuantile("anomaly_score", [0.95], 0.0)[0]
    far = scored.where("avg_distance_from_shore > 2000000")
    assert far.count() > 0
    assert far.where(F.col("anomaly_score") > p95).count() >= 0.9 * far.count()


def test_flags_follow_the_threshold(scored):
    row = scored.agg(F.avg("anomaly_score"), F.stddev_samp("anomaly_score")).first()
    thr = row[0] + 3 * row[1]
    bad = scored.where((F.col("anomaly_score") > thr) != F.col("is_anomaly")).count()
    assert bad == 0 and scored.where(F.col("anomaly_score") < 0).count() == 0


def test_standardized_ranks_fast_days_higher(spark):
    # at the smallest scales every fast day already ranks above the median unscaled
    d = data_dir("sf0.1")
    daily = rollups.vessel_day_features(spark, d).select("mmsi", "date_float_ts", "max_speed")
    plain = model.batch_score_job(spark, d).join(daily, ["mmsi", "date_float_ts"])
    st = model.train_forest_standardized(spark, d).join(daily, ["mmsi", "date_float_ts"])

    def share_above_median(df):
        med = df.approxQuantile("anomaly_score", [0.5], 0.0)[0]
        fast = df.where("max_speed >= 24")
        return fast.where(F.col("anomaly_score") > med).count() / fast.count()

    assert share_above_median(st) > share_above_median(plain)


def test_request_records_score_like_vessel_days(spark):
    d = data_dir("sf0.01")
    scores = {(r[0], r[1]): r[2] for r in model.score_parsed_requests(spark, d).collect()}
    assert scores and min(scores.values()) >= 0


def test_saved_model_and_record(spark):
    features_dir, model_dir = model.trained_forest(spark, data_dir("sf0.01"))
    record = json.loads(fs.read_text(spark, fs.join(model_dir, "model_info.json")))
    assert record["etl_metadata_source"].endswith("columns_daily.json")
    assert len(record["feature_columns_used"]) == 18
    forest = jobs.load_model(model_dir)
    assert forest.threshold is not None and forest.nodes["tree_id"].nunique() == 100
    assert os.path.basename(record["input_data_source"]) == "aggregated_vessel_days.csv"


def test_daily_flag_rate_adds_up(spark, scored):
    d = data_dir("sf0.01")
    rate = model.daily_flag_rate(spark, d)
    total = rate.agg(F.sum("vessel_days"), F.sum("flagged")).first()
    assert total[0] == scored.where("date_float_ts is not null").count()
    assert total[1] == scored.where("date_float_ts is not null and is_anomaly").count()


def _scored_pandas(spark):
    return model.batch_score_job(spark, data_dir("sf0.01")).toPandas()


def test_anomalous_vessels_match_brute_force(spark):
    d = data_dir("sf0.01")
    rows = _scored_pandas(spark)
    flagged = rows[rows["is_anomaly"] & rows["mmsi"].notna()]
    want = {
        int(m): (len(g), g["anomaly_score"].max(), g["date_float_ts"].min())
        for m, g in flagged.groupby("mmsi")
    }
    got = {r["mmsi"]: (r["flagged_days"], r["max_score"], r["first_flagged"])
           for r in model.anomalous_vessels(spark, d).collect()}
    assert set(got) == set(want) and len(got) > 0
    threshold = rows.loc[rows["is_anomaly"], "anomaly_score"].min()
    for m, (n, top, first) in want.items():
        assert got[m][0] == n
        assert got[m][1] == pytest.approx(top, rel=1e-12)
        assert got[m][2] == pytest.approx(first)
        assert got[m][1] >= threshold
    assert sum(v[0] for v in got.values()) == len(flagged)


def test_vessel_anomaly_summary_matches_brute_force(spark):
    d = data_dir("sf0.01")
    rows = _scored_pandas(spark)
    dated = rows[rows["mmsi"].notna() & rows["date_float_ts"].notna()]
    got = {r["mmsi"]: r for r in model.vessel_anomaly_summary(spark, d).collect()}
    assert set(got) == {int(m) for m in dated["mmsi"].unique()}
    for m, g in dated.groupby("mmsi"):
        r = got[int(m)]
        assert r["days"] == len(g)
        assert r["flagged_days"] == int(g["is_anomaly"].sum())
        assert r["mean_score"] == pytest.approx(g["anomaly_score"].mean(), rel=1e-9)
        top = g["anomaly_score"].max()
        assert r["max_score"] == pytest.approx(top, rel=1e-12)
        assert r["worst_day"] == pytest.approx(g.loc[g["anomaly_score"] == top, "date_float_ts"].min())
    daily = rollups.vessel_day_features(spark, d).where("mmsi IS NOT NULL AND date_float_ts IS NOT NULL")
    per_vessel = {r["mmsi"]: r["count"] for r in daily.groupBy("mmsi").count().collect()}
    assert {m: r["days"] for m, r in got.items()} == per_vessel


def test_tuning_grid_is_consistent(spark):
    d = data_dir("sf0.01")
    got = model.tune_forest_parameters(spark, d).toPandas()
    assert len(got) == 2 * 2 * 5
    assert sorted(got["rank"]) == list(range(1, len(got) + 1))
    reviewed = model.labelled_vessel_days(spark, d).where("is_anomaly IS NOT NULL").count()
    assert ((got["tp"] + got["fp"] + got["fn"] + got["tn"]) == reviewed).all()
    best = got.loc[got["rank"] == 1].iloc[0]
    assert best["f1"] == got["f1"].max()
    for _, g in got.groupby(["num_trees", "samples_per_tree"]):
        g = g.sort_values("k")
        assert g["threshold"].is_monotonic_increasing
        assert g["tp"].is_monotonic_decreasing and g["fp"].is_monotonic_decreasing


def test_flagged_day_drivers_match_brute_force(spark):
    import math

    from wakeline.functions.columns import day_float_ts
    from wakeline.operators import fleets
    from wakeline.schema import FEATURES
    from wakeline.sources.tables import read_positions

    d = data_dir("sf0.01")
    rows = _scored_pandas(spark)
    flagged = rows[rows["is_anomaly"]]
    days = fleets.gear_vessel_days(read_positions(spark, d)).withColumn(
        "date_float_ts", day_float_ts("_day")).toPandas()
    for c in FEATURES:
        days[c] = days[c].astype("float64")
    means, stds = days.groupby("gear")[FEATURES].mean(), days.groupby("gear")[FEATURES].std()
    merged = flagged.merge(days, on=["mmsi", "date_float_ts"])
    want = {}
    for _, r in merged.iterrows():
        zs = []
        for i, c in enumerate(FEATURES):
            sd, v = stds.loc[r["gear"], c], r[c]
            if not (sd > 0) or v is None or math.isnan(v):
                continue
            zs.append((-abs((v - means.loc[r["gear"], c]) / sd), i, c))
        want[(int(r["mmsi"]), float(r["date_float_ts"]), r["gear"])] = [c for _, _, c in sorted(zs)[:3]]
    got = {(r["mmsi"], float(r["date_float_ts"]), r["gear"]): [x["feature"] for x in r["drivers"]]
           for r in model.flagged_day_drivers(spark, d).collect()}
    assert got == want and len(got) > 0


def test_score_vessels_laws(spark):
    d = data_dir("sf0.01")
    got = model.score_vessels(spark, d).toPandas()
    vessels = rollups.vessel_summary(spark, d).select("mmsi").distinct().count()
    assert len(got) == vessels and got["mmsi"].is_unique and got["mmsi"].notna().all()
    threshold = got["anomaly_score"].mean() + 3.0 * got["anomaly_score"].std()
    assert ((got["anomaly_score"] > threshold) == got["is_anomaly"]).all()
    assert got["is_anomaly"].any()


def test_evaluation_is_recorded_beside_the_forest(spark):
    d = data_dir("sf0.01")
    got = model.evaluate_flags(spark, d).first().asDict()
    _, model_dir = model.trained_forest(spark, d)
    recorded = json.loads(fs.read_text(spark, fs.join(model_dir, jobs.EVALUATION_FILE)))
    assert recorded == got
    assert got["tp"] + got["fn"] == got["labelled_positive"]
    assert got["fp"] + got["tn"] == got["labelled_negative"]
