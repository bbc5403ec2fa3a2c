"""Simplified tracks against every choice of points on short tracks, and against
the error bound on whole tables."""

import datetime as dt
import math
import os
import random
from itertools import combinations

import numpy as np
import pytest

from skytraffic import jobs
from skytraffic.plans import simplify
from skytraffic.plans.simplify import TOLERANCE_M, fewest_points


def miss_m(a, b, point):
    """Distance of a point (ts, lat, lng) from the place between a and b at its time."""
    share = (point[0] - a[0]) / (b[0] - a[0])
    turn = (b[2] - a[2] + 180) % 360 - 180
    lat, lng = map(math.radians, (a[1] + share * (b[1] - a[1]), a[2] + share * turn))
    own = math.radians(point[1]), math.radians(point[2])
    h = math.sin((own[0] - lat) / 2) ** 2 + math.cos(lat) * math.cos(own[0]) * math.sin((own[1] - lng) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(h, 1)))


def fits(track, kept):
    return all(miss_m(track[a], track[b], track[k]) <= TOLERANCE_M for a, b in zip(kept, kept[1:]) for k in range(a + 1, b))


@pytest.mark.parametrize("seed", range(40))
def test_fewest_points_match_every_choice(seed):
    draw = random.Random(seed)
    track, lat, lng = [], draw.uniform(-80, 80), draw.choice([0, 179.99, -179.99])
    for i in range(draw.randint(1, 10)):
        lat, lng = lat + draw.uniform(-0.006, 0.006), (lng + draw.uniform(-0.006, 0.006) + 180) % 360 - 180
        track.append((i * 10 + draw.randint(0, 9), lat, lng))
    last = len(track) - 1
    choices = ((0, *inner, last) for size in range(last) for inner in combinations(range(1, last), size))
    want = next(kept for kept in choices if fits(track, kept)) if last else (0,)
    assert tuple(fewest_points(*np.array(track, float).T)) == want


def test_long_track_takes_few_distances(monkeypatch):
    """A made-up straight flight with some noise: its pairs of points have ten million points between them."""
    draw, distance, taken = np.random.default_rng(1), simplify._miss_m, []
    monkeypatch.setattr(simplify, "_miss_m", lambda *args: taken.append(distance(*args)) or taken[-1])
    ts = np.arange(400.0) * 10
    kept = fewest_points(ts, 50 + ts / 4000 + draw.normal(0, 0.001, 400), 8 + ts / 3000)
    assert kept[0] == 0 and kept[-1] == 399 and sum(found.size for found in taken) < 400 * 400


def test_tracks_are_sorted_once(spark, data_root):
    plan = jobs.simplified_tracks(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_sort(") == 1


def test_odd_tracks_give_what_is_left_of_them(spark):
    """Made-up tracks: missing, empty, with missing points, with repeated times and without a real position."""
    at = [dt.datetime(2024, 5, 1, 12, minute, tzinfo=dt.timezone.utc) for minute in range(3)]
    tracks = {"a": None, "b": [], "c": [None], "d": [(at[0], 0.0, 0.0, 1), (None, 1.0, 1.0, 1), (at[1], 91.0, 1.0, 1)],
              "e": [(at[2], 1.0, 1.0, 5), None, (at[0], 2.0, 2.0, None), (at[2], 3.0, 3.0, 7)], None: [(at[1], 4.0, 4.0, 8)]}
    rows = spark.createDataFrame(list(tracks.items()), "flight_id string, trail array<struct<ts: timestamp, lat: double, lng: double, alt: int>>")
    found = simplify.simplified_tracks(rows).collect()
    assert sorted(((r.flight_id or "", r.ts.astimezone(dt.timezone.utc).minute, r.lat, r.lng, r.alt, r.n_dropped) for r in found), key=str) == [
        ("", 1, 4.0, 4.0, 8, 0), ("e", 0, 2.0, 2.0, None, 0), ("e", 2, 1.0, 1.0, 5, 0)]


def test_bounds_end_where_no_point_can_follow(monkeypatch):
    """A made-up flight in wide circles: a kept point is never far from the next one."""
    bounds, pairs = simplify._within_slopes, []
    monkeypatch.setattr(simplify, "_within_slopes", lambda *args: pairs.append(max(np.size(part) for part in args)) or bounds(*args))
    ts = np.arange(2000.0) * 10
    kept = fewest_points(ts, 50 + np.sin(ts / 200) / 10, 8 + np.cos(ts / 200) / 10)
    assert max(np.diff(kept)) < 20 and sum(pairs) < 2000 * 2000 / 2


@pytest.mark.parametrize("around", [0.0, 179.9, -180.0])
def test_long_tracks_match_every_pair_of_points(around):
    """Made-up flights with straight and curved parts, some across the 180th meridian."""
    draw = np.random.default_rng(7)
    ts = np.cumsum(draw.integers(1, 20, 300)).astype(float)
    turns = np.repeat(draw.normal(0, 0.02, 6), 50)
    lat, lng = 60 + np.cumsum(np.sin(np.cumsum(turns))) / 500, (around + np.cumsum(np.cos(np.cumsum(turns))) / 300 + 180) % 360 - 180
    track, after, follows = list(zip(ts, lat, lng)), [0] * 300, [0] * 300
    for first in range(298, -1, -1):
        after[first], follows[first] = min((after[last] + 1, last) for last in range(first + 1, 300) if fits(track, [first, last]))
    want = [0]
    while want[-1] < 299:
        want.append(follows[want[-1]])
    assert fewest_points(ts, lat, lng) == want and max(np.diff(want)) > 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dropped_points_are_within_the_bound(spark, data_root, folder):
    data_dir, latest, kept = os.path.join(data_root, folder), {}, {}
    for r in spark.read.parquet(f"{data_dir}/flight_tracks.parquet").collect():
        if r.flight_id not in latest or r.fetched_at > latest[r.flight_id].fetched_at:
            latest[r.flight_id] = r
    for r in jobs.simplified_tracks(spark, data_dir).collect():
        kept.setdefault(r.flight_id, []).append((r.ts.timestamp(), r.lat, r.lng, r.alt, r.n_dropped))
    for flight_id, row in latest.items():
        points = {}
        for p in row.trail or []:
            if p and p.ts and p.lat is not None and p.lng is not None and abs(p.lat) <= 90 and abs(p.lng) <= 180 and (p.lat or p.lng):
                points.setdefault(p.ts.timestamp(), (p.ts.timestamp(), p.lat, p.lng, p.alt))
        track, own = [points[ts] for ts in sorted(points)], sorted(kept.pop(flight_id, []))
        places = [track.index(point[:4]) for point in own]
        assert (places[:1], places[-1:]) == (([0], [len(track) - 1]) if track else ([], [])) and fits(track, places)
        assert [point[4] for point in own] == [b - a - 1 for a, b in zip(places, places[1:])] + [0] * bool(own)
    assert not kept
