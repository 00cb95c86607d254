"""The monthly backtest against forests fitted one by one, and drift against a sorted comparison."""

from __future__ import annotations

import datetime
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wakeline.forest import RandomCutForest
from wakeline.operators import anomalies, backtest, drift, features, requests
from wakeline.schema import FEATURES
from wakeline.sources.tables import read_positions, read_table


def test_each_month_is_judged_by_a_forest_of_earlier_days(spark):
    positions = read_positions(spark, data_dir("sf0.001")).where("timestamp < 1651363200")
    daily = features.vessel_day_features(positions).where("date_float_ts IS NOT NULL").cache()
    days = [r for r in daily.select("mmsi", "date_float_ts").collect() if r.mmsi is not None]
    # made-up verdicts on every other vessel-day
    verdicts = [(r.mmsi, datetime.date(1970, 1, 1) + datetime.timedelta(r.date_float_ts // 86400), i % 2) for i, r in enumerate(days) if i % 3]
    consensus = spark.createDataFrame(verdicts, "mmsi long, day date, is_anomaly int")
    found = backtest.monthly_backtest(daily, consensus, trees=8, samples=16).orderBy("month").collect()
    assert [r.month.month for r in found] == [2, 3, 4]
    vectors = anomalies.feature_vectors(daily)
    known = {(m, d): v for m, d, v in verdicts}
    for r in found:
        start = datetime.datetime(2022, r.month.month, 1, tzinfo=datetime.timezone.utc).timestamp()
        end = datetime.datetime(2022, r.month.month + 1, 1, tzinfo=datetime.timezone.utc).timestamp()
        past = vectors.where(F.col("date_float_ts") < start)
        forest = RandomCutForest(keyCols=["mmsi", "date_float_ts"], numTrees=8, numSamplesPerTree=16).fit(past)
        threshold = anomalies.score_threshold(forest.transform(past))
        scored = forest.transform(vectors.where((F.col("date_float_ts") >= start) & (F.col("date_float_ts") < end))).collect()
        flags = [(s.anomaly_score > threshold, known.get((s.mmsi, datetime.date(1970, 1, 1) + datetime.timedelta(s.date_float_ts // 86400)))) for s in scored]
        assert (r.training_days, r.scored_days, r.flagged) == (past.count(), len(scored), sum(f for f, _ in flags))
        assert (r.tp, r.fp) == (sum(f and v == 1 for f, v in flags), sum(f and v == 0 for f, v in flags))
        assert r.labelled_positive == sum(v == 1 for _, v in flags)
    assert backtest.monthly_backtest(daily.limit(0), consensus).count() == 0


def plain_drift(asked: list[float], trained: list[float]) -> float | None:
    if not asked or not trained:
        return None
    asked, trained = np.sort(asked), np.sort(trained)
    at = np.concatenate([asked, trained])
    return float(np.abs(np.searchsorted(asked, at, "right") / len(asked) - np.searchsorted(trained, at, "right") / len(trained)).max())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_drift_equals_a_sorted_comparison(spark, scale):
    records = requests.parse_requests(read_table(spark, data_dir(scale), "score_requests"))
    daily = features.vessel_day_features(read_positions(spark, data_dir(scale))).cache()
    asked, trained = defaultdict(list), {f: [] for f in FEATURES}

    def rounded(v):
        return None if v is None or v != v else round(v, 6)

    for r in records.select(F.date_format("received_at", "yyyy-MM"), "features").collect():
        for name, value in zip(FEATURES, r.features):
            asked[r[0], name].append(rounded(value))
    for r in daily.collect():
        for name in FEATURES:
            trained[name].append(rounded(r[name]))
    found = drift.request_drift(records, daily).collect()
    assert {(r.month.strftime("%Y-%m"), r.feature) for r in found} == set(asked) and len(found) == len(asked)
    for r in found:
        values, basis = asked[r.month.strftime("%Y-%m"), r.feature], trained[r.feature]
        given, known = [v for v in values if v is not None], [v for v in basis if v is not None]
        assert r.records == len(values)
        assert math.isclose(r.missing_share, 1 - len(given) / len(values), abs_tol=1e-9)
        assert math.isclose(r.training_missing_share, 1 - len(known) / len(basis), abs_tol=1e-9)
        assert math.isclose(r.request_mean, statistics.fmean(given), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.drift, plain_drift(given, known), abs_tol=1e-5), r
    assert drift.request_drift(records.limit(0), daily).count() == 0
    assert {r.drift for r in drift.request_drift(records, daily.limit(0)).collect()} == {None}
