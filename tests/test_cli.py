"""The command line runs the batch jobs end to end on a small made-up folder."""

from __future__ import annotations

import json
import os

from wakeline import cli
from wakeline.schema import DAILY_COLUMNS, DAILY_DATA_FILE, MANIFEST_FILE, MODEL_RECORD_FILE

HEADER = "mmsi,timestamp,distance_from_shore,distance_from_port,speed,course,lat,lon,is_fishing,source"


def _write_raw(folder: str) -> None:
    # made-up reports for the test: four vessels over two days, one line too short
    os.makedirs(os.path.join(folder, "upload_1"))
    lines = [HEADER]
    for v in range(4):
        for i in range(6):
            t = 1325376000 + i * 7200 + (v % 2) * 86400
            lines.append(f"{1000000000000 + v},{t}.0,{1000.0 * (v + 1)},{2000.0 * i},"
                         f"{3.0 + i},{30.0 * i},{10.0 + 0.1 * i},{20.0 + v},0,batch")
    lines.append("1000000000009,1325376000")
    with open(os.path.join(folder, "upload_1", "trawlers.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_features_train_score(spark, scratch):
    raw, agg = os.path.join(scratch, "raw"), os.path.join(scratch, "aggregated")
    models, out = os.path.join(scratch, "models"), os.path.join(scratch, "out")
    _write_raw(raw)
    cli.main(["features", "--input", raw, "--output", agg, "--part-files"])
    assert os.path.isdir(os.path.join(agg, DAILY_DATA_FILE))
    with open(os.path.join(agg, MANIFEST_FILE)) as f:
        assert json.load(f)["aggregated_columns"] == DAILY_COLUMNS
    cli.main(["train", "--features", agg, "--models", models, "--trees", "5", "--samples", "4"])
    with open(os.path.join(models, MODEL_RECORD_FILE)) as f:
        record = json.load(f)
    assert record["etl_metadata_source"].endswith(MANIFEST_FILE)
    assert len(record["feature_columns_used"]) == 18
    cli.main(["score", "--features", agg, "--models", models, "--output", out])
    assert os.path.isdir(os.path.join(out, "anomalies"))
    daily = spark.read.option("header", "true").csv(os.path.join(agg, DAILY_DATA_FILE))
    assert daily.count() == 4

    # made-up scoring requests for the test: one valid record, one too short
    import datetime

    from wakeline.streaming import jobs as stream

    rows = [
        (1, datetime.datetime(2022, 1, 2), "text/csv", ",".join(["1.0"] * 18)),
        (2, datetime.datetime(2022, 1, 2), "text/csv", "1.0,2.0"),
    ]
    req_dir = os.path.join(scratch, "requests")
    spark.createDataFrame(rows, stream.REQUEST_SCHEMA).write.parquet(req_dir)
    scores = os.path.join(scratch, "scores")
    cli.main(["stream-requests", "--input", req_dir, "--models", models, "--output", scores,
              "--checkpoint", os.path.join(scratch, "ckpt-req")])
    got = stream.read_scored_requests(spark, scores).collect()
    assert [(r["request_id"], r["record_no"]) for r in got] == [(1, 1)]
    assert [r["request_id"] for r in stream.read_rejected_requests(spark, scores).collect()] == [2]


def test_report_command_writes_parquet(spark, scratch):
    import pytest

    from conftest import data_dir
    from wakeline.plans import quality

    out = os.path.join(scratch, "daily_totals")
    cli.main(["report", "--name", "quality.daily_totals", "--tables", data_dir("sf0.001"),
              "--output", out])
    got = spark.read.parquet(out)
    want = quality.daily_totals(spark, data_dir("sf0.001"))
    assert got.columns == want.columns and got.count() == want.count() > 0
    with pytest.raises(SystemExit):
        cli.report("sources.fs")
