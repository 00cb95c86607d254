from __future__ import annotations

import json
import os

import pytest

from conftest import data_dir
from oracle import assert_same
from wakeline.operators import features
from wakeline.schema import DAILY_COLUMNS, FEATURES
from wakeline.sources import publish
from wakeline.sources.tables import read_positions, read_table


def test_publish_round_trip(spark, scratch):
    d = data_dir("sf0.01")
    daily = features.vessel_day_features(read_positions(spark, d))
    paths = publish.publish_features(daily, scratch)
    assert sorted(os.listdir(scratch)) == ["aggregated_vessel_days.csv", "columns_daily.json"]
    assert json.load(open(paths["manifest"])) == {"aggregated_columns": DAILY_COLUMNS}
    back = publish.read_features(spark, scratch)
    assert_same(back, d, features.VESSEL_DAY_FEATURES_SQL)
    publish.publish_features(daily.limit(3), scratch)
    assert publish.read_features(spark, scratch).count() == 3
    assert sorted(os.listdir(scratch)) == ["aggregated_vessel_days.csv", "columns_daily.json"]


@pytest.mark.parametrize("manifest,source", [
    (json.dumps({"aggregated_columns": ["mmsi", "speed_std", "avg_speed"]}), "manifest"),
    (None, "header"),
    (json.dumps({"aggregated_columns": []}), "header"),
    ('{"aggregated_columns": ["mm', "header"),
])
def test_manifest_fallback(spark, scratch, manifest, source):
    daily = features.vessel_day_features(read_positions(spark, data_dir("sf0.001")))
    publish.publish_features(daily, scratch)
    path = os.path.join(scratch, "columns_daily.json")
    if manifest is None:
        os.remove(path)
    else:
        open(path, "w").write(manifest)
    names, src = publish.resolve_columns(spark, scratch)
    if source == "manifest":
        assert names == ["mmsi", "speed_std", "avg_speed"] and src == path
    else:
        assert names == DAILY_COLUMNS and src == "CSV Header"


def test_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        publish.resolve_columns(spark, scratch)


def test_resolve_feature_columns_table(spark):
    out = {r["manifest_id"]: r for r in publish.resolve_feature_columns(
        read_table(spark, data_dir("sf0.01"), "feature_manifests")).collect()}
    assert out[101]["source"] == "manifest" and out[101]["features"] == FEATURES
    assert out[105]["source"] == "header" and out[105]["features"] == FEATURES
    for mid in (106, 107, 108, 110, 111, 112):
        assert out[mid]["source"] == "header" and out[mid]["ok"]
    assert out[109]["ok"] is False and out[109]["features"] == []
    assert out[104]["features"][-1] == "vessel_class" and "course_range" not in out[104]["features"]


def test_manifests_that_are_not_lists_of_names_fall_back_to_the_header(spark):
    bodies = ['{"aggregated_columns": [1, 2]}', '{"aggregated_columns": ["a", null]}', '{"aggregated_columns": ["a"]} x', None]
    table = spark.createDataFrame([(i, "p", b) for i, b in enumerate(bodies)], "manifest_id long, path string, body string")
    assert [r.source for r in publish.resolve_feature_columns(table).collect()] == ["header"] * 4


def test_parallel_publication_reads_the_same(spark, scratch):
    d = data_dir("sf0.01")
    daily = features.vessel_day_features(read_positions(spark, d))
    publish.publish_features(daily.repartition(4), scratch, single_file=False)
    assert os.path.isdir(os.path.join(scratch, "aggregated_vessel_days.csv"))
    names, src = publish.resolve_columns(spark, scratch)
    assert names == DAILY_COLUMNS and src.endswith("columns_daily.json")
    assert_same(publish.read_features(spark, scratch), d, features.VESSEL_DAY_FEATURES_SQL)


def test_one_file_replaces_part_files(spark, scratch):
    daily = features.vessel_day_features(read_positions(spark, data_dir("sf0.001"))).cache()
    publish.publish_features(daily.repartition(4), scratch, single_file=False)
    publish.publish_features(daily.limit(3), scratch)
    assert publish.read_features(spark, scratch).count() == 3
    assert sorted(os.listdir(scratch)) == ["aggregated_vessel_days.csv", "columns_daily.json"]


def test_publication_after_a_killed_one(spark, scratch):
    daily = features.vessel_day_features(read_positions(spark, data_dir("sf0.001"))).limit(3)
    staging = os.path.join(scratch, "_aggregated_vessel_days.csv.staging")
    os.makedirs(staging)
    open(os.path.join(staging, "part-00000-left-behind.csv"), "w").write("half a row")
    publish.publish_features(daily, scratch)
    assert publish.read_features(spark, scratch).count() == 3
    assert sorted(os.listdir(scratch)) == ["aggregated_vessel_days.csv", "columns_daily.json"]
