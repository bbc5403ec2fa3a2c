"""Resampling and encounters near the poles and the 180th meridian, on made-up
positions, against plain loops over all pairs."""

import datetime as dt
import math
import random

from skytraffic.plans.encounters import aircraft_proximity_pairs
from skytraffic.plans.resample import resampled_tracks
from skytraffic.sources import schemas

START = dt.datetime(2026, 5, 4, 10, 0)


def _positions(spark, rows):
    names = ["flight_id", "poll_id", "reported_at", "latitude", "longitude", "altitude"]
    filled = [{**dict.fromkeys(schemas.POSITION_COLUMNS), **dict(zip(names, r)), "on_ground": 0, "ingested_at": START}
              for r in rows]
    return spark.createDataFrame(filled, schemas.FLIGHT_POSITIONS)


def _metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[3], a[4], b[3], b[4]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def test_encounters_match_a_loop_over_all_pairs(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        lat, lon = draw.choice([(89.95, draw.uniform(-180, 180)), (-10.0, 179.98), (-10.0, -179.98), (50.0, 8.0)])
        rows.append((f"f{i % 90:02}", i, START + dt.timedelta(seconds=draw.randrange(240)),
                     min(90.0, lat + draw.uniform(-0.1, 0.1)), max(-180.0, min(180.0, lon + draw.uniform(-0.1, 0.1))),
                     draw.randrange(3000, 6000)))
    want = {}
    for a in rows:
        for b in rows:
            near = abs((a[2] - b[2]).total_seconds()) <= 30 and abs(a[5] - b[5]) < 1000 and _metres(a, b) <= 9260
            if a[0] < b[0] and near:
                first, last, least = want.get((a[0], b[0]), (a[2], a[2], math.inf))
                want[a[0], b[0]] = min(first, a[2], b[2]), max(last, a[2], b[2]), min(least, _metres(a, b))
    found = aircraft_proximity_pairs(_positions(spark, rows + rows[:50])).collect()
    got = {(r[0], r[1]): (r[2], r[3], round(r[4], 3)) for r in found}
    assert len(want) > 50 and len(found) == len(want)
    assert got == {pair: (first, last, round(least, 3)) for pair, (first, last, least) in want.items()}


def test_tracks_take_the_shorter_way_round(spark):
    rows = [("a", 1, START, 10.0, 179.0, 1000), ("a", 2, START + dt.timedelta(minutes=10), 20.0, -179.0, 3000),
            ("a", 3, START + dt.timedelta(minutes=12), 0.0, 0.0, 0),
            ("b", 1, START + dt.timedelta(minutes=1), 5.0, 5.0, 100)]
    got = sorted(tuple(r) for r in resampled_tracks(_positions(spark, rows)).collect())
    assert got == [("a", START, 10.0, 179.0, 1000.0, 0.0),
                   ("a", START + dt.timedelta(minutes=5), 15.0, -180.0, 2000.0, 600.0),
                   ("a", START + dt.timedelta(minutes=10), 20.0, -179.0, 3000.0, 0.0)]
