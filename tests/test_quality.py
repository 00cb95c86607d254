from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
import pytest

from conftest import data_dir
from oracle import assert_same, duck
from wakeline.operators import features, fleets, plausibility, quality, tracks
from wakeline.plans import quality as plans
from wakeline.plans import rollups
from wakeline.sources.tables import read_positions

CASES = [
    (plans.duplicate_reports, quality.DUPLICATE_REPORTS_SQL),
    (plans.dedup_positions, quality.DEDUP_POSITIONS_SQL),
    (plans.position_quality_report, quality.POSITION_QUALITY_REPORT_SQL),
    (plans.daily_quality_monitor, quality.DAILY_QUALITY_MONITOR_SQL),
    (plans.fishing_label_breakdown, quality.FISHING_LABEL_BREAKDOWN_SQL),
    (plans.daily_totals, quality.DAILY_TOTALS_SQL),
    (plans.cell_activity, quality.CELL_ACTIVITY_SQL),
    (plans.single_report_days, quality.SINGLE_REPORT_DAYS_SQL),
    (plans.top_vessels_by_reports, quality.TOP_VESSELS_BY_REPORTS_SQL),
    (plans.gear_summary, quality.GEAR_SUMMARY_SQL),
    (plans.implausible_vessel_days, plausibility.IMPLAUSIBLE_VESSEL_DAYS_SQL),
    (plans.gear_feature_profile, fleets.GEAR_FEATURE_PROFILE_SQL),
    (plans.fishing_effort_by_cell, tracks.FISHING_EFFORT_BY_CELL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    assert_same(query(spark, data_dir(scale)), data_dir(scale), sql)


def _within(approx, exact):
    return abs(approx - exact) <= math.ceil(0.05 * exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = {pd.Timestamp(r[0]).date(): r[2] for r in duck(d, quality.DAILY_TOTALS_SQL).itertuples(index=False)}
    for r in plans.approx_daily_vessels(spark, d).collect():
        assert _within(r["vessels"], exact[r["date"]])
    cells = duck(d, quality.CELL_ACTIVITY_SQL)
    exact = {(a, b): v for a, b, v, *_ in cells.itertuples(index=False)}
    got = plans.approx_cell_activity(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        assert _within(r["vessels"], exact[(r["grid_lat"], r["grid_lon"])])
    prof = rollups.approx_dataset_profile(spark, d).first()
    ex = rollups.dataset_profile(spark, d).first()
    assert prof["rows"] == ex["rows"] and _within(prof["vessels"], ex["vessels"])
    exact_cmp = {r["grouping"]: r["row_count"] for r in rollups.compare_groupings(spark, d).collect()}
    for r in rollups.approx_compare_groupings(spark, d).collect():
        if r["grouping"] == "original":
            assert r["row_count"] == exact_cmp["original"] and r["share"] == 1.0
        assert _within(r["row_count"], exact_cmp[r["grouping"]])
    c = rollups.approx_occupied_cell_count(spark, d).first()["cells"]
    assert _within(c, rollups.occupied_cell_count(spark, d).first()["cells"])


def test_dedup_features_keys_and_counts(spark):
    d = data_dir("odd")
    full = {(r[0], r[1]): r[5] for r in rollups.vessel_day_features(spark, d).collect()}
    dedup = {(r[0], r[1]): r[5] for r in plans.vessel_day_features_dedup(spark, d).collect()}
    assert set(full) == set(dedup)
    assert all(dedup[k] <= full[k] for k in full)
    assert_same(plans.vessel_day_features_dedup(spark, d), d,
                features.VESSEL_DAY_FEATURES_SQL.replace("FROM positions", "FROM (SELECT DISTINCT * FROM positions)"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_track_gaps_match_duckdb(spark, scale):
    from wakeline.operators import tracks

    assert_same(plans.vessel_track_gaps(spark, data_dir(scale)), data_dir(scale),
                tracks.VESSEL_TRACK_GAPS_SQL)


def test_track_gaps_by_hand(spark):
    from wakeline.operators import tracks

    # made-up reports for the test: a repeat, a two-hour silence, a lone report, null keys,
    # a vessel silent from 22:00 to 06:00 and then for five days
    rows = [(1, 0), (1, 0), (1, 60), (1, 7260), (2, 86400), (None, 5), (3, None)]
    rows += [(4, 79200), (4, 108000), (4, 540000)]
    df = spark.createDataFrame(rows, "mmsi long, timestamp long")
    got = sorted(tuple(r) for r in tracks.vessel_track_gaps(df).collect())
    assert [(r[0], r[2], r[3], r[4], r[5]) for r in got] == [
        (1, 4, 7200, 1, 2.0),
        (2, 1, None, 0, 0.0),
        (4, 1, None, 0, 0.0),
        (4, 1, 28800, 1, 8.0),
        (4, 1, 432000, 1, 120.0),
    ]


def test_fingerprint_repeats_follow_row_equality(spark):
    # made-up rows for the test: null placement, signed zero and NaN copies
    rows = [
        ("g", None, 5.0), ("g", 5.0, None),
        ("g", 0.0, 1.0), ("g", -0.0, 1.0),
        ("g", float("nan"), 2.0), ("g", float("nan"), 2.0),
        ("g", None, None), ("g", None, None),
    ]
    df = spark.createDataFrame(rows, "gear string, speed double, course double")
    for c in ("mmsi", "timestamp"):
        df = df.withColumn(c, F.lit(None).cast("long"))
    for c in ("lat", "lon", "is_fishing"):
        df = df.withColumn(c, F.lit(1.0))
    r = quality.position_quality_report(df).first()
    assert r["rows"] == 8 and r["repeated_rows"] == 3
    assert r["repeated_rows"] == 8 - df.distinct().count()


def test_implausible_days_by_hand(spark):
    # made-up reports for the test: mmsi, timestamp, speed, distance_from_shore, lat, lon
    rows = [
        (1, 0, 10.0, 5.0e4, 5.0, 5.0),
        (1, 60, 102.3, 5.0e4, 5.0, 5.0),  # not-available code, not a speed
        (1, 120, 30.0, 5.0e4, 5.0, 5.0),
        (2, 0, 8.0, 5.0e4, 10.0, 5.0),
        (2, 3600, 8.0, 5.0e4, 20.0, 5.0),  # ten degrees north within an hour
        (3, 0, 8.0, 5.0e4, 0.0, 0.0),
        (3, 10, 8.0, 5.0e4, 40.0, 5.0),  # the (0, 0) report does not make a jump
        (4, 0, 8.0, 3.0e6, 5.0, 5.0),
        (5, 0, float("nan"), float("nan"), float("nan"), 5.0),
        (5, 86400 * 3, 12.0, 5.0e4, 5.0, 5.0),
        (None, 0, 50.0, 5.0e4, 5.0, 5.0),
        (6, None, 50.0, 5.0e4, 5.0, 5.0),
    ]
    schema = "mmsi long, timestamp long, speed double, distance_from_shore double, lat double, lon double"
    got = plausibility.implausible_vessel_days(spark.createDataFrame(rows, schema))
    out = {r["mmsi"]: r for r in got.collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert list(out[1]["reasons"]) == ["fast"] and out[1]["fast_reports"] == 1
    assert list(out[2]["reasons"]) == ["position_jump"]
    assert math.isclose(out[2]["lat_span_degrees"], 10.0)
    assert math.isclose(out[2]["reachable_degrees"], 1.5)
    assert list(out[3]["reasons"]) == ["zero_position"] and out[3]["lat_span_degrees"] == 0.0
    assert list(out[4]["reasons"]) == ["far_offshore"]


def test_gear_profile_counts_every_vessel_day(spark):
    base = data_dir("sf0.01")
    prof = plans.gear_feature_profile(spark, base)
    days = fleets.gear_vessel_days(read_positions(spark, base))
    per_gear = {r["gear"]: r["count"] for r in days.groupBy("gear").count().collect()}
    rows = prof.collect()
    assert len(rows) == 18 * len(per_gear)
    for r in rows:
        assert r["vessel_days"] == per_gear[r["gear"]]
        assert r["values"] <= r["vessel_days"]
        if r["values"]:
            assert r["min"] <= r["mean"] + 1e-9 and r["mean"] <= r["max"] + 1e-9


def test_fishing_effort_by_hand(spark):
    # made-up reports for the test: mmsi, timestamp, lat, lon, is_fishing, gear
    rows = [
        (1, 0, 10.5, 20.5, 1.0, "trawlers"),  # 0.5 h fishing credited to (10, 20)
        (1, 0, 10.5, 20.5, 1.0, "trawlers"),  # a repeat adds nothing
        (1, 1800, 11.5, 20.5, 0.0, "trawlers"),  # 0.5 h not fishing
        (1, 3600, 11.5, 20.5, 1.0, "trawlers"),  # starts a gap over two hours: unknown
        (1, 3600 + 9000, 11.5, 20.5, 1.0, "trawlers"),  # 0.5 h fishing in (11, 20)
        (1, 3600 + 9600, 0.0, 0.0, 1.0, "trawlers"),  # (0, 0) is not a position
        (1, 3600 + 10800, 11.5, 20.5, -1.0, "trawlers"),  # no label; last of the day
        (2, 100, 10.2, 20.2, 0.5, "trawlers"),  # 600 s fishing credited to (10, 20)
        (2, 700, 10.3, 20.3, 0.5, "trawlers"),
        (3, 86400 - 600, 10.5, 20.5, 1.0, "trawlers"),  # 900 s across midnight, (10, 20)
        (3, 86400 + 300, 10.5, 20.5, 0.0, "trawlers"),
    ]
    schema = "mmsi long, timestamp long, lat double, lon double, is_fishing double, gear string"
    got = {(r["grid_lat"], r["grid_lon"]): r for r in
           tracks.fishing_effort_by_cell(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(got) == [(10.0, 20.0), (11.0, 20.0)]
    a, b = got[(10.0, 20.0)], got[(11.0, 20.0)]
    assert math.isclose(a["fishing_hours"], 0.5 + 600 / 3600 + 900 / 3600)
    assert (a["fishing_vessels"], a["fishing_intervals"]) == (3, 3)
    assert math.isclose(b["fishing_hours"], 0.5) and b["fishing_intervals"] == 1
    assert str(a["month"]) == "1970-01-01"
