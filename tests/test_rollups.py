from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import assert_same
from wakeline.operators import features, profile
from wakeline.plans import rollups

CASES = [
    (rollups.vessel_day_features, features.VESSEL_DAY_FEATURES_SQL),
    (rollups.vessel_summary, features.VESSEL_SUMMARY_SQL),
    (rollups.vessel_date_summary, features.VESSEL_DATE_SUMMARY_SQL),
    (rollups.vessel_cell_summary, features.VESSEL_CELL_SUMMARY_SQL),
    (rollups.vessel_cell_summary_fine, features.VESSEL_CELL_SUMMARY_FINE_SQL),
    (rollups.positions_enriched, features.POSITIONS_ENRICHED_SQL),
    (rollups.dataset_profile, profile.DATASET_PROFILE_SQL),
    (rollups.compare_groupings, profile.COMPARE_GROUPINGS_SQL),
    (rollups.capped_compare_groupings, profile.COMPARE_GROUPINGS_SQL),
    (rollups.occupied_cell_count, profile.OCCUPIED_CELL_COUNT_SQL),
    (rollups.mean_positions_per_day, profile.MEAN_POSITIONS_PER_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    assert_same(query(spark, data_dir(scale)), data_dir(scale), sql)


# Nine made-up reports: the midnight boundary, course and longitude wrap-around,
# a return to an earlier cell, negative coordinates, a single-report day, null
# measures, a duplicate, the -1 label and null keys.
GOLDEN = [
    (1, 1704067200, 1000.0, 2000.0, 2.0, 350.0, 10.25, 179.5, -1.0, "a"),
    (1, 1704070800, 3000.0, 4000.0, 4.0, 10.0, 10.75, -179.5, 1.0, "a"),
    (1, 1704153599, 2000.0, 6000.0, 6.0, 180.0, 10.5, 179.75, 0.5, "a"),
    (1, 1704153600, 0.0, 0.0, 0.0, 0.0, -0.25, -0.25, 0.0, "a"),
    (2, 1704067200, 500.0, 500.0, None, None, 5.0, 5.0, -1.0, "b"),
    (2, 1704067260, 500.0, 500.0, 8.0, 90.0, 5.0, 5.0, -1.0, "b"),
    (2, 1704067260, 500.0, 500.0, 8.0, 90.0, 5.0, 5.0, -1.0, "b"),
    (None, 1704067200, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, "b"),
    (3, None, 1.0, 1.0, 3.0, 3.0, 3.0, 3.0, 0.0, "b"),
]
GOLDEN_SCHEMA = (
    "mmsi long, timestamp long, distance_from_shore double, distance_from_port double, "
    "speed double, course double, lat double, lon double, is_fishing double, source string"
)


def _r(x):
    return None if x is None else round(x, 6)


def test_golden_daily_rows(spark):
    df = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)
    got = {
        (r["mmsi"], r["date_float_ts"]): (
            r["time_span_seconds_in_day"], r["position_count"], _r(r["avg_speed"]),
            _r(r["speed_std"]), _r(r["avg_course"]), _r(r["course_std"]), _r(r["course_range"]),
            _r(r["avg_fishing_indicator"]), _r(r["avg_lon"]),
        )
        for r in features.vessel_day_features(df).collect()
    }
    assert got == {
        (None, 1704067200.0): (0, 0, 1.0, None, 1.0, None, 0.0, 0.0, 1.0),
        (1, 1704067200.0): (86399, 3, 4.0, 2.0, 180.0, 170.0, 340.0, 0.166667, 59.916667),
        (1, 1704153600.0): (0, 1, 0.0, None, 0.0, None, 0.0, 0.0, -0.25),
        (2, 1704067200.0): (60, 3, 8.0, 0.0, 90.0, 0.0, 0.0, -1.0, 5.0),
        (3, None): (None, 1, 3.0, None, 3.0, None, 0.0, 0.0, 3.0),
    }


def test_golden_cell_rows(spark):
    df = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)
    got = {
        (r["mmsi"], r["grid_lat"], r["grid_lon"]): (
            r["position_count"], _r(r["avg_speed"]), _r(r["speed_std"]), _r(r["avg_course"]),
            _r(r["time_in_cell_hours"]),
        )
        for r in features.vessel_cell_summary(df, 1.0).collect()
    }
    assert got == {
        (1, -1.0, -1.0): (1, 0.0, None, 0.0, 0.0),
        (1, 10.0, -180.0): (1, 4.0, None, 10.0, 0.0),
        (1, 10.0, 179.0): (2, 4.0, 2.828427, 265.0, 23.999722),
        (2, 5.0, 5.0): (3, 8.0, 0.0, 90.0, 0.016667),
        (3, 3.0, 3.0): (1, 3.0, None, 3.0, None),
    }
    cmp = {r["grouping"]: (r["row_count"], _r(r["share"])) for r in profile.compare_groupings(df).collect()}
    assert cmp == {"original": (9, 1.0), "vessel": (3, 0.333333), "vessel_date": (3, 0.333333),
                   "vessel_cell": (5, 0.555556)}
    assert profile.mean_positions_per_day(df).first()[0] == 7 / 3


def test_empty_input_gives_null_shares(spark):
    df = spark.createDataFrame([], GOLDEN_SCHEMA)
    rows = profile.compare_groupings(df).collect()
    assert len(rows) == 4 and all(r["row_count"] == 0 and r["share"] is None for r in rows)
