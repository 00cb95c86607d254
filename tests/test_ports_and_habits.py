"""Ports and changed habits against plain loops, on the tables and on made-up reports."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import data_dir
from wakeline.operators import features, habits, ports
from wakeline.plans.jobs import discover_ports_job
from wakeline.schema import FEATURES
from wakeline.sources.tables import read_positions

SCHEMA = "mmsi long, timestamp long, lat double, lon double, distance_from_port double"


def plain_ports(rows) -> set[tuple]:
    cells = defaultdict(list)
    for r in rows:
        values = (r.mmsi, r.timestamp, r.lat, r.lon, r.distance_from_port)
        if any(v is None or v != v for v in values) or (r.lat, r.lon) == (0, 0):
            continue
        if abs(r.lat) <= 90 and abs(r.lon) <= 180 and r.distance_from_port <= 1000:
            lon = -180.0 if r.lon == 180 else r.lon
            cells[math.floor(100 * r.lat), math.floor(100 * lon)].append((r.mmsi, r.timestamp // 86400))
    found, left = set(), set(cells)
    while left:
        port, waiting = set(), [left.pop()]
        while waiting:
            y, x = waiting.pop()
            port.add((y, x))
            near = {(y + i, (x + j + 18000) % 36000 - 18000) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            waiting += near
        name = min(port, key=lambda c: (-len({m for m, _ in cells[c]}), c))
        own = [v for c in port for v in cells[c]]
        found.add((*name, len(port), len({m for m, _ in own}), len(set(own)), len(own)))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ports_equal_a_flood_fill(spark, scratch, scale):
    positions = read_positions(spark, data_dir(scale))
    found = [tuple(r) for r in discover_ports_job(spark, positions, scratch).collect()]
    assert set(found) == plain_ports(positions.collect()) and len(found) == len(set(found))


def test_made_up_ports_wind_and_cross_the_antimeridian(spark, scratch):
    rng = random.Random(4)
    winding = [(y, x) for y in range(0, 40, 2) for x in range(20)] + [(y, 19 if y % 4 == 1 else 0) for y in range(1, 39, 2)]
    places = [(10 + y / 100 + 0.005, 179.9 + x / 100 + 0.005) for y, x in winding]
    places += [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(300)] + [(5.0, 180.0), (5.0, -180.0), (0.0, 0.0), (90.0, 0.0)]
    rows = [
        (rng.randint(1, 9), rng.randint(0, 300_000), lat, lon - 360 if lon > 180 else lon, rng.choice([10.0] * 5 + [1000.0]))
        for lat, lon in places
    ]
    table = spark.createDataFrame(rows + rows[:50] + [(None, 1, 1.0, 1.0, 1.0), (1, 1, 1.0, 1.0, float("nan"))], SCHEMA)
    found = {tuple(r) for r in discover_ports_job(spark, table, scratch).collect()}
    assert found == plain_ports(table.collect()) and max(r[2] for r in found) >= 419
    named = spark.read.parquet(f"{scratch}/port_cells")
    assert named.count() == sum(r[2] for r in found) and named.columns[2:] == ["port_lat_cell", "port_lon_cell"]
    assert ports.port_cells(ports.vessel_days_in_port(table.limit(0))).count() == 0


def rounded(value: float) -> float:
    """Six decimals, with halves of the decimal number rounded away from zero."""
    return float(Decimal(repr(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def plain_changes(daily) -> dict:
    vessels = defaultdict(list)
    for r in daily:
        if r.mmsi is not None and r.date_float_ts is not None:
            vessels[r.mmsi].append(r)
    found = {}
    for mmsi, days in vessels.items():
        days.sort(key=lambda r: r.date_float_ts)
        for i, day in enumerate(days):
            before = days[max(0, i - 30) : i]
            if len(before) < 10:
                continue
            deviations = []
            for f in FEATURES:
                usual = [rounded(d[f]) for d in before if d[f] is not None]
                if day[f] is not None and len(usual) >= 10 and min(usual) < max(usual):
                    deviations.append(((rounded(day[f]) - statistics.fmean(usual)) / statistics.stdev(usual), f))
            top = max(deviations, key=lambda d: round(abs(d[0]), 6), default=(None, None))
            found[mmsi, day.date_float_ts] = (len(before), sum(abs(d) > 3 for d, _ in deviations), top[1], top[0])
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_changed_habits_equal_a_loop(spark, scale):
    # cached, since another run may sum a day's reports in another order and round differently
    daily = features.vessel_day_features(read_positions(spark, data_dir(scale))).cache()
    found = {(r.mmsi, r.date_float_ts): r for r in habits.behaviour_changes(daily).collect()}
    expected = plain_changes(daily.collect())
    assert found.keys() == expected.keys()
    for key, (days, changed, feature, deviation) in expected.items():
        r = found[key]
        assert (r.baseline_days, r.changed_features, r.top_feature) == (days, changed, feature), key
        assert r.top_deviation == pytest.approx(deviation, rel=1e-6), key


def test_made_up_habits(spark):
    blank = {f: None for f in FEATURES}
    rows = [{"mmsi": 1, "date_float_ts": 86400.0 * d, **blank, "avg_speed": 5.0 + d % 2, "avg_lat": 1.0} for d in range(12)]
    rows[11] |= {"avg_speed": 50.0, "avg_lat": 9.0}
    rows += [{**r, "mmsi": 2, "avg_speed": None} for r in rows[:11]] + [{**rows[0], "mmsi": None}]
    table = spark.createDataFrame(rows, ", ".join(["mmsi long, date_float_ts float", *[f"{f} double" for f in FEATURES]]))
    found = {(r.mmsi, r.date_float_ts / 86400): r for r in habits.behaviour_changes(table).collect()}
    assert found.keys() == {(1, 10), (1, 11), (2, 10)}
    assert (found[1, 11].changed_features, found[1, 11].top_feature, found[1, 11].top_value) == (1, "avg_speed", 50.0)
    assert found[2, 10].changed_features == 0 and found[2, 10].top_feature is None
    assert habits.behaviour_changes(table.limit(0)).count() == 0
