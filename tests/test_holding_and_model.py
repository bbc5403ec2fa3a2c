"""Holding detection on made-up trails; the models beat their baselines."""

import datetime as dt
import math
import os

from skytraffic import jobs
from skytraffic.plans.holding import holding_detection


def _trail_rows(flight, points):
    start = dt.datetime(2026, 5, 4, 10, 0)
    return [(flight, i, lat, lng, 3000, 200, start + dt.timedelta(minutes=i), hd)
            for i, (lat, lng, hd) in enumerate(points)]


def test_circuits_near_destination_are_holds(spark):
    # Made-up trails: one flight circles twice 20 km from its destination,
    # the other flies straight in.
    circle = [(0.18 * math.cos(math.radians(a)), 0.18 * math.sin(math.radians(a)), (a + 90) % 360)
              for a in range(0, 760, 30)]
    straight = [(0.0, -0.4 + 0.05 * i, 90) for i in range(8)]
    points = spark.createDataFrame(
        _trail_rows("c1", circle) + _trail_rows("s1", straight),
        "flight_id string, point_index int, lat double, lng double, alt int, spd int, ts timestamp, hd int")
    latest = spark.createDataFrame([("c1", "HLD"), ("s1", "HLD")], "flight_id string, destination_iata string")
    flights = spark.createDataFrame([("c1", "HLD"), ("s1", "HLD")],
                                    "flight_id string, destination_airport_iata string")
    airports = spark.createDataFrame([("HLD", 0.0, 0.0)], "iata string, lat double, lon double")
    got = {r.flight_id: r for r in holding_detection(points, latest, flights, airports).collect()}
    assert got["c1"].holding and got["c1"].circuits == 2
    assert not got["s1"].holding


def test_sparse_tracks_leave_holding_open(spark):
    # Made-up trail: headings six minutes apart could hide a whole circuit.
    start = dt.datetime(2026, 5, 4, 10, 0)
    points = spark.createDataFrame(
        [("g1", i, 0.1, 0.1 + i / 100, 3000, 200, start + dt.timedelta(minutes=6 * i), 90) for i in range(3)],
        "flight_id string, point_index int, lat double, lng double, alt int, spd int, ts timestamp, hd int")
    latest = spark.createDataFrame([("g1", "N/A")], "flight_id string, destination_iata string")
    flights = spark.createDataFrame([("g1", "HLD")], "flight_id string, destination_airport_iata string")
    airports = spark.createDataFrame([("HLD", 0.0, 0.0)], "iata string, lat double, lon double")
    found = holding_detection(points, latest, flights, airports).first()
    assert found.holding is None and found.open_s == 720 and found.net_turn_deg == 0


def test_landing_time_model_beats_distance_over_speed(spark, data_root):
    for folder in ("sf0.01", "odd"):
        err = jobs.time_to_landing_error(spark, os.path.join(data_root, folder)).first()
        assert err.n_held_out > 0
        assert err.mae_model < err.mae_baseline
