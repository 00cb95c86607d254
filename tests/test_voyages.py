"""Encounters, trips and tracks against plain loops, on the tables and on made-up reports."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from conftest import data_dir
from wakeline.operators import encounters, transponders, trips
from wakeline.sources.tables import read_positions

SCHEMA = "mmsi long, timestamp long, lat double, lon double, distance_from_port double, is_fishing double, band string"


def missing(v) -> bool:
    return v is None or v != v


def distance(a, b) -> float:
    la, lb = math.radians(a[0]), math.radians(b[0])
    north, east = math.sin((lb - la) / 2), math.sin(math.radians(b[1] - a[1]) / 2)
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, north**2 + math.cos(la) * math.cos(lb) * east**2)))


def located(rows) -> set:
    return {
        (r.mmsi, r.timestamp, r.lat, r.lon)
        for r in rows
        if not any(map(missing, (r.mmsi, r.timestamp, r.lat, r.lon)))
        and abs(r.lat) <= 90 and abs(r.lon) <= 180 and (r.lat, r.lon) != (0, 0)
    }


def plain_encounters(rows) -> list[tuple]:
    used = sorted(located(r for r in rows if not missing(r.distance_from_port) and r.distance_from_port > 10_000), key=lambda r: r[1])
    contacts, start = defaultdict(list), 0
    for i, b in enumerate(used):
        while used[start][1] < b[1] - 600:
            start += 1
        for a in used[start:i]:
            if a[0] != b[0] and (d := distance(a[2:], b[2:])) <= 500:
                contacts[min(a[0], b[0]), max(a[0], b[0])].append((b[1], a[1], d))
    found = []
    for pair, all_contacts in contacts.items():
        group = []
        for contact in sorted(all_contacts) + [(math.inf, 0, 0)]:
            if group and contact[0] - group[-1][0] > 7200:
                found.append((*pair, min(c[1] for c in group), group[-1][0], len(group), round(min(c[2] for c in group), 3)))
                group = []
            group.append(contact)
    return sorted(found)


def invented_meetings() -> list[tuple]:
    """Made-up reports around the antimeridian, near a pole and in one crowded place."""
    rng = random.Random(5)
    rows = []
    for lat, lon, spread in [(10, 180, 0.01), (-84.99, 20, 0.05), (89.9985, 0, 180), (0.001, 0.001, 0.006), (50, -30, 0.001)]:
        for _ in range(150):
            at = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            where = min(90.0, lat + rng.uniform(-0.004, 0.004))
            rows.append((rng.randint(1, 6), rng.randint(0, 40_000), where, at, rng.choice([20_000.0] * 9 + [9000.0]), None, "x"))
    return rows + rows[:20] + [(1, 5, None, 1.0, 2e4, 0.0, "x"), (None, 5, 1.0, 1.0, 2e4, 0.0, "x"), (2, 5, 1.0, 1.0, float("nan"), 0.0, "x")]


@pytest.mark.parametrize("most", [4096, 5])
def test_made_up_encounters(spark, most):
    table = spark.createDataFrame(invented_meetings(), SCHEMA)
    found = encounters.vessel_encounters(table, most=most).collect()
    expected = plain_encounters(table.collect())
    assert expected and sorted((*r[:5], round(r[5], 3)) for r in found) == expected
    assert encounters.vessel_encounters(table.limit(0)).count() == 0


def test_reports_are_not_moved_to_find_crowded_cells(spark):
    table = spark.createDataFrame(invented_meetings(), SCHEMA)
    plan = encounters.vessel_encounters(table)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join LeftOuter" in line and "rightHint=(strategy=broadcast)" in line for line in plan.splitlines()) == 2


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_encounters_of_the_tables(spark, scale):
    positions = read_positions(spark, data_dir(scale))
    found = encounters.vessel_encounters(positions).collect()
    assert sorted((*r[:5], round(r[5], 3)) for r in found) == plain_encounters(positions.collect())


def plain_trips(rows) -> set[tuple]:
    seconds = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if not any(map(missing, (r.mmsi, r.timestamp, r.distance_from_port))):
            seconds[r.mmsi][r.timestamp].append(r)
    found = set()
    for mmsi, times in seconds.items():
        left, trip = None, []
        for t in [*sorted(times), None]:
            if t is not None and min(r.distance_from_port for r in times[t]) > 1000:
                trip.append(t)
                continue
            if trip:
                own = [r for s in trip for r in times[s]]
                fishing = sum(1 for r in own if not missing(r.is_fishing) and r.is_fishing > 0)
                found.add((mmsi, trip[0], trip[-1], left, t, len(own), fishing, max(r.distance_from_port for r in own)))
            left, trip = t, []
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_trips_equal_a_loop(spark, scale):
    positions = read_positions(spark, data_dir(scale))
    found = [tuple(r) for r in trips.vessel_trips(positions).collect()]
    assert set(found) == plain_trips(positions.collect()) and len(found) == len(set(found))
    assert trips.vessel_trips(positions.limit(0)).count() == 0


def plain_tracks(rows) -> set[tuple]:
    latest, found = defaultdict(list), set()
    for mmsi, t, lat, lon in sorted(located(rows)):
        reachable = []
        for k, (last, *place) in enumerate(latest[mmsi]):
            d = distance(place, (lat, lon))
            if d <= 55_560 * (t - last) / 3600:
                reachable.append((d, k))
        k = min(reachable)[1] if reachable else len(latest[mmsi])
        latest[mmsi][k : k + 1] = [(t, lat, lon)]
        found.add((mmsi, t, lat, lon, k + 1))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tracks_equal_a_loop_over_several_batches(spark, scale):
    positions = read_positions(spark, data_dir(scale))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    try:
        found = [tuple(r) for r in transponders.split_shared_vessel_ids(positions).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert set(found) == plain_tracks(positions.collect()) and len(found) == len(set(found))
    assert transponders.split_shared_vessel_ids(positions.limit(0)).count() == 0


def test_made_up_ships_on_one_id_are_told_apart(spark):
    rng = random.Random(3)
    ships = [(float(k), 179.9) for k in range(4)]
    rows = []
    for t in range(0, 200_000, 300):
        k = rng.randrange(4)
        ships[k] = (ships[k][0] + rng.uniform(-0.01, 0.01), (ships[k][1] + rng.uniform(0, 0.01) + 180) % 360 - 180)
        rows.append((t % 2, t - t % 900, *ships[k], None, None, "x"))
    table = spark.createDataFrame(rows + rows[:9], SCHEMA)
    found = {tuple(r) for r in transponders.split_shared_vessel_ids(table).collect()}
    assert found == plain_tracks(table.collect()) and max(r[4] for r in found) >= 4
