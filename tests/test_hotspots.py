"""Hotspots against a direct comparison of all pairs of observations."""

import os
import random
import time

import numpy as np
import pytest

from skytraffic.plans import hotspots
from skytraffic.plans.hotspots import flights_near, traffic_hotspots
from skytraffic.sources import FlightSources

from compare import bag, spark_rows


def direct(rows, share):
    """The same answer from the full table of distances."""
    first = {}
    for r in sorted(rows, key=lambda r: r.ingested_at):
        first.setdefault((r.flight_id, r.poll_id), r)
    kept = [r for r in first.values() if r.on_ground == 0 and abs(r.latitude) <= 90 and abs(r.longitude) <= 180
            and (r.latitude or r.longitude)]
    lat, lon = np.radians([r.latitude for r in kept]), np.radians([r.longitude for r in kept])
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(h, 1))) <= 20_000
    flights = np.array([r.flight_id for r in kept])
    crowd = [len(set(flights[row])) for row in near]
    dense = {i for i, n in enumerate(crowd) if n * share >= len(set(flights))}
    found = []
    while dense:
        spot, edge = set(), {dense.pop()}
        while edge:
            spot |= edge
            edge = {int(j) for i in edge for j in np.flatnonzero(near[i])} & dense
            dense -= edge
        best = min(spot, key=lambda i: (-crowd[i], kept[i].flight_id, kept[i].poll_id))
        r = kept[best]
        found.append((r.flight_id, r.poll_id, r.latitude, r.longitude, crowd[best], len(spot), len({kept[i].flight_id for i in spot})))
    return bag(found)


def test_matches_all_pairs_on_the_feed(spark, data_root):
    positions = FlightSources(spark, os.path.join(data_root, "sf0.001")).flight_positions()
    want = direct(positions.collect(), 200)
    assert bag(spark_rows(traffic_hotspots(positions))) == want and want


@pytest.mark.parametrize("seed", range(2))
def test_matches_all_pairs_on_chains(spark, seed):
    """Made-up reports in rows with gaps around 20 km, across the 180th meridian and a pole."""
    draw, rows = random.Random(seed), []
    for lat, lon in ((0.0, 179.0), (89.5, 10.0), (50.0, 0.0)):
        for _ in range(60):
            lat, lon = lat + draw.choice([0, 0, 0.172, 0.1795, 0.1805]), lon + draw.choice([0, 0, 0.05, 0.17])
            lat, lon = (lat, lon) if lat <= 90 else (180 - lat, lon + 180)
            rows.append((f"f{draw.randrange(40)}", len(rows), lat, (lon + 180) % 360 - 180, draw.choice([0, 0, 0, 1]), draw.randrange(5)))
    rows += rows[:20] + [("f1", 998, 0.0, 0.0, 0, 1), ("f1", 999, 95.0, 0.0, 0, 1)]
    positions = spark.createDataFrame(rows, "flight_id string, poll_id long, latitude double, longitude double, on_ground int, ingested_at int")
    want = direct(positions.collect(), 15)
    assert bag(spark_rows(traffic_hotspots(positions, flights_per_dense=15))) == want and len(want) > 3


def test_no_airborne_rows(spark, data_root):
    positions = FlightSources(spark, os.path.join(data_root, "sf0.001")).flight_positions()
    assert traffic_hotspots(positions.where("on_ground = 1")).count() == 0


def test_crowded_place_is_counted_in_several_groups(spark, data_root, monkeypatch):
    monkeypatch.setattr(hotspots, "GROUP_ROWS", 5)
    positions = FlightSources(spark, os.path.join(data_root, "sf0.001")).flight_positions()
    assert bag(spark_rows(traffic_hotspots(positions))) == direct(positions.collect(), 200)


def test_flights_of_a_crowd_are_counted_without_comparing_all_pairs():
    """Made-up places: 60,000 around one airport would be 3.6 billion pairs."""
    draw = np.random.default_rng(1)
    places, flight = draw.normal(0, 9_000, (60_000, 3)), draw.integers(0, 20_000, 60_000)
    places[:, 2] /= 1_000
    start = time.process_time()
    found = flights_near(places, places, flight, 20_000.0)
    assert time.process_time() - start < 60
    for i in range(0, 60_000, 1_999):
        near = ((places - places[i]) ** 2).sum(1) <= 20_000.0**2
        assert found[i] == len(set(flight[near]))
