from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wakeline.forest import RandomCutForest, RandomCutForestModel
from wakeline.forest.trees import PackedForest, grow_tree
from wakeline.operators import anomalies, features
from wakeline.sources.tables import read_positions


def test_hand_scored_tree():
    nodes = pd.DataFrame(
        [
            [0, 0, 1, 4, 0, 5.0, 3, [0.0], [10.0]],
            [0, 1, 2, 3, 0, 0.5, 2, [0.0], [1.0]],
            [0, 2, None, None, None, None, 1, [0.0], [0.0]],
            [0, 3, None, None, None, None, 1, [1.0], [1.0]],
            [0, 4, None, None, None, None, 1, [10.0], [10.0]],
        ],
        columns=["tree_id", "node_id", "left_id", "right_id", "cut_dim", "cut_value",
                 "n_points", "box_min", "box_max"],
    )
    got = PackedForest(nodes).score(np.array([[0.0], [0.5], [10.0], [20.0], [-10.0]]))
    assert np.allclose(got, [0.5, 1.0, 1.0, 2.0, 27 / 11])


@pytest.fixture(scope="module")
def daily_vectors(spark):
    daily = features.vessel_day_features(read_positions(spark, data_dir("sf0.01")))
    return anomalies.feature_vectors(daily).cache()


@pytest.fixture(scope="module")
def fitted(daily_vectors):
    return RandomCutForest(keyCols=["mmsi", "date_float_ts"], numTrees=20).fit(daily_vectors)


def test_tree_invariants(fitted, daily_vectors):
    nodes = fitted.nodes
    rows = daily_vectors.count()
    assert nodes["tree_id"].nunique() == 20
    roots = nodes[nodes["node_id"] == 0]
    assert (roots["n_points"] == min(256, rows)).all()
    by = {(r.tree_id, r.node_id): r for r in nodes.itertuples()}
    for r in nodes.itertuples():
        if pd.isna(r.left_id):
            assert pd.isna(r.right_id) and pd.isna(r.cut_dim) and pd.isna(r.cut_value)
            continue
        left, right = by[(r.tree_id, int(r.left_id))], by[(r.tree_id, int(r.right_id))]
        assert left.n_points + right.n_points == r.n_points
        for child in (left, right):
            assert np.all(np.asarray(child.box_min) >= np.asarray(r.box_min))
            assert np.all(np.asarray(child.box_max) <= np.asarray(r.box_max))
        d = int(r.cut_dim)
        assert r.box_min[d] <= r.cut_value <= r.box_max[d]


def test_identical_rows_give_one_leaf(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(10)], "k long, features array<double>")
    model = RandomCutForest(keyCols=["k"], numTrees=3, numSamplesPerTree=4).fit(df)
    assert len(model.nodes) == 3 and (model.nodes["n_points"] == 4).all()
    scores = [r[0] for r in model.transform(df).select("anomaly_score").collect()]
    assert all(s >= 0 for s in scores) and len(set(scores)) == 1


def test_same_forest_under_any_partitioning(daily_vectors, fitted):
    other = RandomCutForest(keyCols=["mmsi", "date_float_ts"], numTrees=20).fit(
        daily_vectors.repartition(7)
    )
    pd.testing.assert_frame_equal(
        fitted.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
        other.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
    )


def test_scores_survive_save_load_and_partitioning(spark, fitted, daily_vectors, scratch):
    a = {(r[0], r[1]): r[2] for r in fitted.transform(daily_vectors).select(
        "mmsi", "date_float_ts", "anomaly_score").collect()}
    fitted.write().overwrite().save(scratch + "/m")
    loaded = RandomCutForestModel.load(scratch + "/m")
    b = {(r[0], r[1]): r[2] for r in loaded.transform(daily_vectors.repartition(3)).select(
        "mmsi", "date_float_ts", "anomaly_score").collect()}
    assert a == b
    assert min(a.values()) >= 0


def test_planted_outliers_rank_first(spark):
    daily = features.vessel_day_features(read_positions(spark, data_dir("sf0.01")))
    # planted for the test: three vessel-days moved far beyond any real distance
    far = 50 * daily.agg(F.max("avg_distance_from_port")).first()[0]
    keys = daily.where(F.col("mmsi").isNotNull()).select("mmsi", "date_float_ts").orderBy(
        "mmsi", "date_float_ts").limit(3).collect()
    cond = F.lit(False)
    for k in keys:
        cond = cond | ((F.col("mmsi") == k[0]) & (F.col("date_float_ts") == k[1]))
    shifted = daily.withColumn("_p", cond)
    for c in ("avg_distance_from_shore", "avg_distance_from_port"):
        shifted = shifted.withColumn(c, F.when(F.col("_p"), F.col(c) + F.lit(far)).otherwise(F.col(c)))
    vec = anomalies.feature_vectors(shifted.drop("_p"))
    model = RandomCutForest(keyCols=["mmsi", "date_float_ts"]).fit(vec)
    top = model.transform(vec).orderBy(F.desc("anomaly_score")).limit(3).collect()
    assert {(r[0], r[1]) for r in top} == {(k[0], k[1]) for k in keys}


def test_evaluate_flags_example(spark):
    day = dt.date(2024, 1, 1)
    ts = 1704067200.0
    # made-up flags and verdicts for the test: 2 tp, 1 fp, 2 fn, 5 tn
    flags = [(1, True, 1), (2, True, 1), (3, True, 0), (4, False, 1), (5, False, 1)] + [
        (i, False, 0) for i in range(6, 11)]
    flagged = spark.createDataFrame(
        [(m, ts, f) for m, f, _ in flags], "mmsi long, date_float_ts float, is_anomaly boolean")
    truth = spark.createDataFrame([(m, day, t) for m, _, t in flags], "mmsi long, day date, is_anomaly int")
    r = anomalies.evaluate_flags(flagged, truth).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 1, 2, 5)
    assert r["accuracy"] == pytest.approx(0.7) and r["precision"] == pytest.approx(2 / 3)
    assert r["recall"] == pytest.approx(0.5) and r["f1"] == pytest.approx(4 / 7)
    none = anomalies.evaluate_flags(flagged.withColumn("is_anomaly", F.lit(False)), truth).first()
    assert none["precision"] is None and none["f1"] is None


def test_rows_scored_together_score_as_alone():
    rng = np.random.default_rng(1)
    points = rng.standard_cauchy((300, 18))
    nodes = pd.concat([grow_tree(points[rng.permutation(300)[:64]], rng, tree) for tree in range(3)])
    forest = PackedForest(nodes)
    x = np.concatenate([points, rng.standard_cauchy((5000, 18)), np.zeros((1, 18))])
    x[7, 3], x[8, 3], x[9, 3] = np.nan, np.inf, -np.inf
    some = np.r_[0:40, 290:330, 5300]
    # one row is followed alone; of many, those that share a node are scored together
    alone = np.concatenate([forest.score(x[i : i + 1]) for i in some])
    np.testing.assert_array_equal(forest.score(x)[some], alone)


def followed_to_the_leaf(nodes: pd.DataFrame, x: np.ndarray) -> float:
    """A point's expected displacement in one tree, with every node down to the leaf."""
    by_id = {r.node_id: r for r in nodes.itertuples()}
    node, reach, best, score = by_id[0], 1.0, 0.0, 0.0
    while True:
        low, high = np.array(node.box_min), np.array(node.box_max)
        outside = np.maximum(np.maximum(low - x, x - high) - 1e-9 * (1 + np.abs(x)), 0).sum()
        cut_off = outside / (outside + (high - low).sum()) if outside else 0.0
        score += reach * cut_off * max(best, node.n_points)
        reach *= 1 - cut_off
        if pd.isna(node.left_id):
            return score + reach * best
        left, right = by_id[node.left_id], by_id[node.right_id]
        node, other = (left, right) if x[int(node.cut_dim)] <= node.cut_value else (right, left)
        best = max(best, other.n_points / (node.n_points + 1))


def test_scoring_ends_where_the_score_is_settled():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.standard_normal((60, 4)), np.ones((4, 4))])
    nodes = grow_tree(points, rng)
    forest = PackedForest(nodes)
    x = np.concatenate([points, 2 * rng.standard_normal((20_000, 4))])
    some = np.r_[0:500]
    np.testing.assert_allclose(forest.score(x)[some], [followed_to_the_leaf(nodes, row) for row in x[some]], rtol=1e-9)
    scored = {node for node, *_ in forest._groups(np.ascontiguousarray(x.T), 0)[1]}
    assert len(scored) < len(nodes) / 2


def test_scoring_deals_rows_in_one_task_a_core(spark, fitted, daily_vectors):
    scored = fitted.transform(daily_vectors.repartition(3))
    assert scored.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
