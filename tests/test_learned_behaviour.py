"""The fishing detector, fishing events and the gear classifier."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir
from wakeline.functions.holdout import held_out
from wakeline.operators import fishing, gears
from wakeline.plans import jobs
from wakeline.sources.tables import read_positions


def test_a_fifth_of_the_vessels_is_held_out(spark):
    ids = spark.range(2000).toDF("mmsi")
    assert 330 < ids.where(held_out(ids)).count() < 470
    for n in (0, 1, 2, 3, 4, 9):
        few = ids.limit(n)
        out = few.where(held_out(few)).count()
        assert (out == 0) if n < 2 else (0 < out < n)


def test_detector_on_vessels_it_has_not_seen(spark, scratch):
    positions = read_positions(spark, data_dir("sf0.1"))
    found = jobs.train_fishing_detector_job(spark, positions, scratch).cache()
    assert found.count() == positions.count()
    assert found.groupBy("mmsi").agg(F.count_distinct("held_out").alias("n")).where("n > 1").count() == 0
    tried = found.where("held_out AND label IS NOT NULL")
    assert tried.where("label = predicted").count() >= 0.9 * tried.count() > 0
    assert found.where("fishing_score IS NULL OR fishing_score NOT BETWEEN 0 AND 1").count() == 0
    assert os.path.exists(os.path.join(scratch, "fishing_detector.json"))

    # the saved detector gives the same scores, whatever label and source say
    blind = positions.withColumns({"is_fishing": F.lit(0.0), "source": F.lit("other")})
    events = jobs.fishing_events_job(positions, scratch)
    assert events.count() > 0
    again = fishing.detect_fishing(blind, fishing.PipelineModel.load(os.path.join(scratch, "fishing_detector")))
    assert again.agg(F.sum("predicted")).first() == found.agg(F.sum("predicted")).first()


def test_detector_needs_both_labels(spark):
    positions = read_positions(spark, data_dir("sf0.001")).where("is_fishing = 0")
    with pytest.raises(ValueError):
        fishing.train_fishing_detector(fishing.labelled_reports(positions))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_events_equal_a_loop(spark, scale):
    positions = read_positions(spark, data_dir(scale))
    slow = F.coalesce((F.col("speed") < 6).cast("int"), F.lit(0))
    judged = positions.withColumns({"label": fishing.fishing_label(), "predicted": slow}).cache()
    seconds = defaultdict(lambda: defaultdict(list))
    for r in judged.collect():
        if r.mmsi is not None and r.timestamp is not None:
            seconds[r.mmsi][r.timestamp].append(r)
    expected = set()
    for mmsi, times in seconds.items():
        event = []
        for t in [*sorted(times), None]:
            fishes = t is not None and any((r.predicted if r.label is None else r.label) == 1 for r in times[t])
            if event and (not fishes or t - event[-1] > 7200):
                own = [r for s in event for r in times[s]]
                placed = [(r.timestamp, r.lat, r.lon) for r in own if None not in (r.lat, r.lon) and r.lat == r.lat and r.lon == r.lon and (r.lat, r.lon) != (0, 0)]
                place = min(placed)[1:] if placed else (None, None)
                expected.add((mmsi, event[0], event[-1], len(own), sum(r.label is not None for r in own), *place))
                event = []
            if fishes:
                event.append(t)
    found = [tuple(r) for r in fishing.fishing_events(judged).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_gear_of_vessels_not_learned_from(spark, scratch):
    positions = read_positions(spark, data_dir("sf0.1"))
    found = jobs.classify_vessel_gear_job(spark, positions, scratch).collect()
    assert len(found) == positions.where("mmsi IS NOT NULL").select("mmsi").distinct().count()
    tried = [r for r in found if r.held_out]
    assert sum(r.gear == r.predicted_gear for r in tried) >= 0.8 * len(tried) > 0
    assert all(r.predicted_gear != "unknown" and 0 <= r.confidence <= 1 for r in found)
    loaded = gears.PipelineModel.load(os.path.join(scratch, "gear_classifier"))
    renamed = gears.vessel_tracks(positions.withColumn("gear", F.lit("unknown")))
    again = {r.mmsi: r.predicted_gear for r in gears.classify_gear(renamed, loaded).collect()}
    assert again == {r.mmsi: r.predicted_gear for r in found}


def test_a_vessels_gear_is_the_usual_known_one(spark):
    rows = [(1, "b"), (1, "a"), (2, "unknown"), (2, "unknown"), (2, "c"), (3, "unknown"), (None, "a")]
    table = spark.createDataFrame(rows, "mmsi long, gear string").selectExpr(
        "*", "1D speed", "1D distance_from_port", "CAST(NULL AS DOUBLE) distance_from_shore"
    )
    assert {r.mmsi: r.gear for r in gears.vessel_tracks(table).collect()} == {1: "a", 2: "c", 3: "unknown"}


def test_classifiers_work_after_a_metric_was_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).count()
    assert seen.get == {"rows": 3}
    rows = [(v, "ab"[v % 2], 3.0 + 9 * (v % 2), 50_000.0, 50_000.0, 1.0 - v % 2) for v in range(20)]
    reports = spark.createDataFrame(
        rows, "mmsi long, gear string, speed double, distance_from_shore double, distance_from_port double, is_fishing double"
    )
    detector = fishing.train_fishing_detector(reports.withColumn("label", fishing.fishing_label()))
    assert fishing.detect_fishing(reports, detector).where("predicted = is_fishing").count() == 20
    vessels = gears.vessel_tracks(reports)
    found = gears.classify_gear(vessels, gears.train_gear_classifier(vessels))
    assert found.where("gear = predicted_gear").count() == 20
