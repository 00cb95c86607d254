"""Streaming jobs end equal to the batch reports, whatever the batching and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same
from wakeline.operators import features, plausibility, profile, quality
from wakeline.sources.tables import read_table
from wakeline.streaming import jobs as stream
from wakeline.streaming import position_files as stream_files


def _split(spark, scale, table, folder, parts):
    df = read_table(spark, data_dir(scale), table)
    chunks = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    os.makedirs(folder)
    for i in range(parts):
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"tmp{i}"))
    return sorted(os.path.join(folder, f"tmp{i}") for i in range(parts))


def _feed(paths, src, upto):
    """Move the parquet part files of the first ``upto`` chunks into the source folder."""
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(src, f"chunk{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


CASES = [
    (stream.stream_vessel_day_features, stream.read_vessel_day_features, features.VESSEL_DAY_FEATURES_SQL),
    (stream.stream_dataset_profile, stream.read_dataset_profile, profile.DATASET_PROFILE_SQL),
    (stream.stream_daily_totals, stream.read_daily_totals, quality.DAILY_TOTALS_SQL),
    (stream.stream_vessel_cell_summary, stream.read_vessel_cell_summary, features.VESSEL_CELL_SUMMARY_SQL),
    (stream.stream_quality_monitor, stream.read_quality_monitor, quality.DAILY_QUALITY_MONITOR_SQL),
    (stream.stream_implausible_vessel_days, stream.read_implausible_vessel_days,
     plausibility.IMPLAUSIBLE_VESSEL_DAYS_SQL),
]


@pytest.mark.parametrize("run,read,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_with_restart_equals_batch(spark, scratch, run, read, sql):
    scale = "odd"
    paths = _split(spark, scale, "positions", os.path.join(scratch, "parts"), 4)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(paths, src, 2)
    run(spark, src, out, ckpt, max_files_per_trigger=1)
    _feed(paths, src, 4)
    run(spark, src, out, ckpt, max_files_per_trigger=1)
    assert_same(read(spark, out), data_dir(scale), sql)


def test_streamed_lines_equal_batch_reader(spark, scratch):
    from tests_support import batch_lines

    scale = "odd"
    paths = _split(spark, scale, "position_lines", os.path.join(scratch, "parts"), 5)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(paths, src, 3)
    stream_files.stream_read_position_files(spark, src, out, ckpt, max_files_per_trigger=1)
    _feed(paths, src, 5)
    stream_files.stream_read_position_files(spark, src, out, ckpt, max_files_per_trigger=2)
    rows, bad = batch_lines(spark, data_dir(scale))
    got = sorted(tuple(r) for r in stream_files.read_streamed_rows(spark, out).collect())
    assert got == rows
    got_bad = sorted(tuple(r) for r in stream_files.read_streamed_quarantine(spark, out).collect())
    assert got_bad == bad


def test_change_log_snapshots_keep_the_latest_rows(spark, scratch):
    from wakeline.streaming.sinks import KeyedChangeLog

    log = KeyedChangeLog(scratch, ["k"], snapshot_every=2)
    # made-up upserts for the test: key 1 changes in every batch, key 2 once, key 3 late
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(1, 12)], [(3, 30)], [(1, 13)]]
    for n, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, "k long, v long"), n)
    assert sorted(os.listdir(os.path.join(scratch, "snapshots"))) == ["batch_id=1", "batch_id=3"]
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, 13), (2, 20), (3, 30)]
    log.write(spark.createDataFrame([(3, 30)], "k long, v long"), 3)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, 13), (2, 20), (3, 30)]


def test_stream_flags_and_request_scores_equal_batch(spark, scratch):
    from wakeline.plans import jobs, model

    scale = "sf0.01"
    d = data_dir(scale)
    _, model_dir = model.trained_forest(spark, d)
    forest = jobs.load_model(model_dir)

    paths = _split(spark, scale, "positions", os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(paths, src, 1)
    stream.stream_flag_vessel_days(spark, src, out, ckpt, forest, max_files_per_trigger=1)
    _feed(paths, src, 3)
    stream.stream_flag_vessel_days(spark, src, out, ckpt, forest, max_files_per_trigger=1)
    got = {(r[0], r[1]): (r[2], r[3]) for r in stream.read_flagged_vessel_days(spark, out).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in model.batch_score_job(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (score, flag) in want.items():
        assert got[k][1] == flag and got[k][0] == pytest.approx(score, rel=1e-9, abs=1e-12), k

    rpaths = _split(spark, scale, "score_requests", os.path.join(scratch, "rparts"), 3)
    rsrc = os.path.join(scratch, "rsrc")
    os.makedirs(rsrc)
    rout, rckpt = os.path.join(scratch, "rout"), os.path.join(scratch, "rckpt")
    _feed(rpaths, rsrc, 2)
    stream.stream_score_requests(spark, rsrc, rout, rckpt, forest, max_files_per_trigger=1)
    _feed(rpaths, rsrc, 3)
    stream.stream_score_requests(spark, rsrc, rout, rckpt, forest, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in stream.read_scored_requests(spark, rout).collect())
    want = sorted(tuple(r) for r in model.score_parsed_requests(spark, d).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(g[2] == w[2] for g, w in zip(got, want))
    bad = sorted((r[0], r[1] or 0, r[2]) for r in stream.read_rejected_requests(spark, rout).collect())
    want_bad = sorted((r[0], r[1] or 0, r[2]) for r in model.rejected_score_requests(spark, d).collect())
    assert bad == want_bad


def test_screen_drops_a_day_that_stops_jumping(spark, scratch):
    from wakeline.schema import POSITION_SCHEMA

    names = POSITION_SCHEMA.fieldNames()

    def report(t, lat):
        # made-up report for the test: only time and latitude vary
        values = {"mmsi": 7, "timestamp": t, "distance_from_shore": 1.0e4,
                  "distance_from_port": 2.0e4, "speed": 8.0, "course": 90.0,
                  "lat": lat, "lon": 5.0, "is_fishing": 0.0}
        return tuple(values.get(n) for n in names)

    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = [report(0, 10.0), report(3600, 20.0)]
    spark.createDataFrame(first, POSITION_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "a"))
    stream.stream_implausible_vessel_days(spark, os.path.join(src, "*"), out, ckpt)
    got = stream.read_implausible_vessel_days(spark, out).collect()
    assert [list(r["reasons"]) for r in got] == [["position_jump"]]
    later = [report(72000, 15.0)]
    spark.createDataFrame(later, POSITION_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "b"))
    stream.stream_implausible_vessel_days(spark, os.path.join(src, "*"), out, ckpt)
    assert stream.read_implausible_vessel_days(spark, out).count() == 0


def test_bounded_request_state_on_a_time_ordered_feed(spark, scratch):
    from wakeline.plans import jobs, model

    d = data_dir("sf0.01")
    _, model_dir = model.trained_forest(spark, d)
    forest = jobs.load_model(model_dir)
    # the table's rows are in arrival order: feed consecutive ranges of them
    df = read_table(spark, d, "score_requests").coalesce(1)
    ranked = df.withColumn("_n", F.monotonically_increasing_id())
    total = ranked.count()
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(3):
        part = ranked.where((F.col("_n") >= total * i // 3) & (F.col("_n") < total * (i + 1) // 3))
        part.drop("_n").coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        stream.stream_score_requests(
            spark, os.path.join(src, "*"), out, ckpt, forest, max_files_per_trigger=1,
            horizon=stream.REQUEST_HORIZON,
        )
    got = sorted(tuple(r) for r in stream.read_scored_requests(spark, out).collect())
    want = sorted(tuple(r) for r in model.score_parsed_requests(spark, d).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(g[2] == w[2] for g, w in zip(got, want))


def test_watermarked_days_close_once_and_drop_late_reports(spark, scratch):
    from wakeline.schema import POSITION_SCHEMA

    names = POSITION_SCHEMA.fieldNames()
    day0 = 1640995200  # 2022-01-01 UTC

    def report(mmsi, t):
        # made-up report for the test: only vessel and time vary
        values = {"mmsi": mmsi, "timestamp": t, "distance_from_shore": 1.0e4,
                  "distance_from_port": 2.0e4, "speed": 8.0, "course": 90.0,
                  "lat": 10.0, "lon": 5.0, "is_fishing": 0.0}
        return tuple(values.get(n) for n in names)

    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    batches = [
        [report(1, day0 + 100), report(1, day0 + 200), report(2, day0 + 300)],
        [report(3, day0 + 3 * 86400 + 50)],  # moves the watermark past day 0
        [report(1, day0 + 400)],  # too late: day 0 has closed
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, POSITION_SCHEMA).coalesce(1).write.parquet(
            os.path.join(src, f"b{i}"))
        stream.stream_vessel_day_features_watermarked(spark, os.path.join(src, "*"), out, ckpt)
    got = [(r["mmsi"], r["date_float_ts"], r["position_count"])
           for r in stream.read_closed_vessel_days(spark, out).collect()]
    assert sorted(got) == [(1, float(day0), 2), (2, float(day0), 1)]


class _FirstFeature:
    """Stands for a forest: the score is the first feature."""

    def score_column(self, spark, vector):
        return F.element_at(vector, 1)


def test_retries_write_nothing_and_an_earlier_copy_replaces(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    # made-up request copies for the test: second of arrival and first feature
    counts = []
    for i, (second, value) in enumerate([(30, 1.0), (40, 2.0), (10, 3.0)]):
        body = ",".join([str(value)] + ["0"] * 17)
        copy = spark.range(1).selectExpr(
            "7L AS request_id", f"timestamp_seconds({second}) AS received_at", "'text/csv' AS content_type", f"'{body}' AS body"
        )
        copy.write.parquet(os.path.join(src, f"part{i}"))
        stream.stream_score_requests(spark, os.path.join(src, "*"), out, ckpt, _FirstFeature())
        changes = spark.read.schema("request_id long").json(os.path.join(out, "results", "changes", f"batch_id={i}"))
        counts.append((changes.count(), [r.anomaly_score for r in stream.read_scored_requests(spark, out).collect()]))
    assert counts == [(1, [1.0]), (0, [1.0]), (1, [3.0])]


def test_request_state_is_kept_without_a_python_call_for_each_request(spark, scratch):
    requests = stream.file_stream(spark, scratch, stream.REQUEST_SCHEMA)
    plan = stream.earliest_arrivals(requests)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan
