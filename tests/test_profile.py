"""Row cap, previews, exploration and the small column helpers."""

from __future__ import annotations

import collections
import os

from conftest import data_dir
from wakeline.operators import features, profile
from wakeline.plans import jobs
from wakeline.sources.tables import read_positions


def _multiset(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_cap_above_and_below(spark):
    pos = read_positions(spark, data_dir("odd"))
    full = _multiset(pos)
    capped = profile.cap_rows(pos, 1000, 42)
    got = _multiset(capped)
    assert sum(got.values()) == 1000
    assert all(got[k] <= full[k] for k in got)
    assert got == _multiset(profile.cap_rows(pos.repartition(5), 1000, 42))
    assert got != _multiset(profile.cap_rows(pos, 1000, 7))
    assert profile.cap_rows(pos, 10**9).count() == pos.count()


def test_cap_with_a_huge_group_of_copies(spark):
    # made-up rows for the test: one row repeated as a third of the table
    rows = [(i, i * 10) for i in range(2000)] + [(-1, -1)] * 1000
    df = spark.createDataFrame(rows, "a long, b long")
    got = _multiset(profile.cap_rows(df, 900, 42))
    assert sum(got.values()) == 900
    assert got[(-1, -1)] <= 1000 and all(v == 1 for k, v in got.items() if k != (-1, -1))


def test_previews_are_smallest_keys(spark):
    pos = read_positions(spark, data_dir("odd"))
    prev = [r["mmsi"] for r in profile.preview_vessel_summary(pos).collect()]
    allv = sorted(r["mmsi"] for r in features.vessel_summary(pos).collect())
    assert prev == allv[:5]


def test_exploration_job_writes_previews(spark, scratch):
    pos = read_positions(spark, data_dir("sf0.001"))
    cmp = {r["grouping"]: r["row_count"] for r in jobs.exploration_job(spark, pos, scratch).collect()}
    assert cmp["original"] == pos.count()
    names = sorted(os.listdir(scratch))
    assert names == ["sample_spatial_agg.csv", "sample_time_agg.csv", "sample_vessel_agg.csv"]
    with open(os.path.join(scratch, "sample_vessel_agg.csv")) as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",")[0] == "mmsi" and len(lines) == 6


def test_day_helpers_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704067199,), (1704067200,), (None,)], "timestamp long")
        out = features.with_day(df).collect()
        assert [r["date_float_ts"] for r in out] == [1703980800.0, 1704067200.0, None]
        assert str(out[1]["date"]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert features.drop_source(df).columns == ["timestamp"]
