"""Vessel ids that several transponders share, separated into possible tracks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wakeline.functions.geo import EARTH_RADIUS_M, located_reports
from wakeline.session import ship_package

MAX_KNOTS = 30.0
_METRES_PER_KNOT_SECOND = 1852 / 3600


def _distance_m(lat, lon, to_lat, to_lon) -> np.ndarray:
    """Great-circle distances in metres between positions in radians."""
    north, east = np.sin((to_lat - lat) / 2), np.sin((to_lon - lon) / 2)
    part = north * north + np.cos(lat) * np.cos(to_lat) * east * east
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(part, 1)))


def _numbered(batches: Iterator[pd.DataFrame], knots: float) -> Iterator[pd.DataFrame]:
    """Give each report its track; reports come sorted by vessel, time and position.

    Only the latest report of each track of one vessel is kept, as a column of
    ``latest``: time, latitude, longitude.
    """
    speed = knots * _METRES_PER_KNOT_SECOND
    vessel, latest = None, np.empty((3, 0))
    for batch in batches:
        ids = batch["mmsi"].to_numpy()
        points = np.stack([batch["timestamp"].to_numpy(float), *np.radians(batch[["lat", "lon"]].to_numpy().T)])
        track = np.ones(len(batch), np.int32)
        # reports that cannot follow the one before them; all others of a single track need no search
        reached = _distance_m(*points[1:, :-1], *points[1:, 1:]) <= speed * np.diff(points[0])
        breaks = np.append(np.flatnonzero((ids[1:] != ids[:-1]) | ~reached) + 1, len(batch))
        at = 0
        while at < len(batch):
            if ids[at] != vessel:
                vessel, latest = ids[at], np.empty((3, 0))
            point = points[:, at]
            distance = _distance_m(*latest[1:], *point[1:])
            distance[distance > speed * (point[0] - latest[0])] = np.inf
            if distance.size and np.isfinite(distance.min()):
                own = int(distance.argmin())
                latest[:, own] = point
            else:
                own = latest.shape[1]
                latest = np.column_stack([latest, point])
            track[at] = own + 1
            at += 1
            if latest.shape[1] == 1:
                at = int(breaks[np.searchsorted(breaks, at)]) if at < len(batch) else at
                latest[:, 0] = points[:, at - 1]
        yield batch.assign(track_no=track)


def split_shared_vessel_ids(positions: DataFrame, knots: float = MAX_KNOTS) -> DataFrame:
    """Every distinct located report with the number of its track within its vessel id.

    A report joins the nearest track whose latest report it can follow at
    ``knots`` or less (ties: the lower number), or starts the next track. Which
    track takes a report depends on all reports before it, so a vessel's
    reports stream through one task in order, sorted on disk if need be.
    """
    ship_package(positions.sparkSession)
    reports = located_reports(positions).select("mmsi", "timestamp", "lat", "lon").distinct()
    ordered = reports.repartition("mmsi").sortWithinPartitions("mmsi", "timestamp", "lat", "lon")
    return ordered.mapInPandas(
        lambda batches: _numbered(batches, knots), "mmsi long, timestamp long, lat double, lon double, track_no int"
    )
