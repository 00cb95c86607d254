from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from oracle import assert_same
from wakeline.operators import requests as rq
from wakeline.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_duckdb(spark, scale):
    d = data_dir(scale)
    reqs = read_table(spark, d, "score_requests")
    assert_same(rq.parse_requests(reqs), d, rq.PARSE_SCORE_REQUESTS_SQL)
    assert_same(rq.rejected_requests(reqs), d, rq.REJECTED_SCORE_REQUESTS_SQL)


def test_every_record_once(spark):
    # made-up requests for the test: a retry, a JSON body, an empty body and bad records
    t0 = dt.datetime(2024, 1, 1)
    good = ",".join(["1"] * 18)
    rows = [
        (1, t0 + dt.timedelta(seconds=5), "text/csv", good + "\r\n" + good + "\n"),
        (1, t0, "text/csv", good + "\r\n" + good + "\n"),
        (2, t0, "application/json", '{"instances": []}'),
        (3, t0, "TEXT/CSV; charset=utf-8", "\n\n"),
        (4, t0, "text/csv", None),
        (5, t0, "text/csv", ",".join(["1"] * 17) + "\n" + ",".join(["abc"] + [" NaN "] * 17) + "\n"
         + ",".join([""] * 18)),
    ]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, content_type string, body string")
    ok = sorted((r[0], r[1]) for r in rq.parse_requests(df).collect())
    bad = sorted((r[0], r[1] or 0, r[2]) for r in rq.rejected_requests(df).collect())
    assert ok == [(1, 1), (1, 2), (5, 3)]
    assert bad == [(2, 0, "content_type"), (3, 0, "empty_body"), (4, 0, "empty_body"),
                   (5, 1, "field_count"), (5, 2, "not_numeric")]
    first = rq.parse_requests(df).where("request_id = 1").first()
    assert first["received_at"] == t0
