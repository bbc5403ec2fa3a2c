"""Route-distance queries, the report and the model's error row, each against
a brute-force pandas version over the sf0.01 tables.

The typed airport list and airport dimension are taken from their own jobs,
which are checked against reference SQL elsewhere; everything after them
(snapshot, known codes, joins with every matching row, float32 rounding,
per-group picks) is recomputed here row by row.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from skytraffic import jobs
from skytraffic.functions.geodesy import geodesic_numpy
from skytraffic.plans.reference import REPORTED_CONTINENTS

from compare import bag, spark_rows


def _known(s: pd.Series) -> pd.Series:
    return s.notna() & (s != "N/A")


@pytest.fixture(scope="module")
def world(spark, sf001):
    pos = pd.read_parquet(os.path.join(sf001, "flight_positions.parquet"))
    snap = pos.sort_values(["reported_at", "ingested_at", "poll_id"], ascending=False)
    snap = snap.drop_duplicates("flight_id")
    airports = jobs.load_airports(spark, sf001).toPandas()
    dim = jobs.airport_dimension(spark, sf001).toPandas()
    return {"dir": sf001, "snap": snap, "airports": airports, "dim": dim}


def _routed(snap, origin_rows, dest_rows, extra=()):
    need = _known(snap["origin_airport_iata"]) & _known(snap["destination_airport_iata"])
    for c in extra:
        need &= _known(snap[c])
    f = snap[need]
    o = origin_rows.add_prefix("o_")
    d = dest_rows[["iata", "lat", "lon", "alt"]].add_prefix("d_")
    m = f.merge(o, left_on="origin_airport_iata", right_on="o_iata")
    m = m.merge(d, left_on="destination_airport_iata", right_on="d_iata")
    surface = geodesic_numpy(m["o_lat"].astype(float), m["o_lon"].astype(float),
                             m["d_lat"].astype(float), m["d_lon"].astype(float))
    surface = surface.astype(np.float32).astype(np.float64)
    dz = m["d_alt"].astype(float).to_numpy() - m["o_alt"].astype(float).to_numpy()
    m["surface_m"] = surface
    m["distance_m"] = np.sqrt(surface * surface + dz * dz)
    return m


def _none(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def test_route_distance(spark, world):
    a = world["airports"][["iata", "lat", "lon", "alt"]]
    m = _routed(world["snap"], a, a)
    want = [(r.flight_id, r.origin_airport_iata, r.destination_airport_iata, _none(r.surface_m),
             _none(r.distance_m)) for r in m.itertuples()]
    got = spark_rows(jobs.route_distance(spark, world["dir"]))
    assert len(want) > 0
    assert bag(got) == bag(want)


def test_longest_route_by_continent(spark, world):
    origin = world["dim"][["iata", "lat", "lon", "alt", "continent"]]
    m = _routed(world["snap"], origin, world["airports"], extra=["callsign"])
    m = m[m["o_continent"].isin(REPORTED_CONTINENTS) & m["distance_m"].notna()]
    m = m.sort_values(["distance_m", "callsign", "origin_airport_iata", "destination_airport_iata"],
                      ascending=[False, True, True, True])
    best = m.drop_duplicates("o_continent")
    want = [(r.o_continent, r.callsign, r.origin_airport_iata, r.destination_airport_iata, r.distance_m)
            for r in best.itertuples()]
    got = spark_rows(jobs.longest_route_by_continent(spark, world["dir"]))
    assert len(want) > 0
    assert bag(got) == bag(want)


def test_airline_mean_route_distance(spark, world):
    a = world["airports"][["iata", "lat", "lon", "alt"]]
    m = _routed(world["snap"], a, a, extra=["airline_icao"])
    m = m[m["distance_m"].notna()]
    g = m.groupby("airline_icao")["distance_m"].agg(["count", "mean", "max"]).reset_index()
    want = [(r.airline_icao, r.count, r.mean, r.max) for r in g.itertuples()]
    got = spark_rows(jobs.airline_mean_route_distance(spark, world["dir"]))
    assert len(want) > 0
    assert bag(got) == bag(want)


def test_report_gathers_the_ten_answers(spark, world):
    d = world["dir"]
    parts = [
        ("Q1", jobs.busiest_airline, lambda r: ("world", 1, r.airline_icao, r.n_flights)),
        ("Q2", jobs.regional_airline_leaders, lambda r: (r.continent, 1, r.airline_icao, r.n_flights)),
        ("Q3", jobs.longest_route, lambda r: ("world", 1, r.callsign, r.distance_m)),
        ("Q4", jobs.mean_distance_by_continent, lambda r: (r.continent, 1, None, r.avg_distance_m)),
        ("Q5.1", jobs.top_manufacturer, lambda r: ("world", 1, r.manufacturer, r.n_flights)),
        ("Q5.2", jobs.top_model_by_continent, lambda r: (r.continent, 1, r.aircraft_code, r.n_flights)),
        ("Q6", jobs.top_model_country_pairs, lambda r: (r.country, r.rank, r.aircraft_code, r.n_flights)),
        ("Q7.1", jobs.top_destination_by_continent,
         lambda r: (r.continent, 1, r.airport_name, r.n_flights)),
        ("Q7.2", jobs.airport_imbalance_extremes, lambda r: (r.extreme, 1, r.iata, r.net_inbound)),
        ("Q8", jobs.mean_speed_by_continent, lambda r: (r.continent, 1, None, r.avg_ground_speed)),
    ]
    want = []
    for question, job, shape in parts:
        for r in job(spark, d).collect():
            scope, rank, subject, value = shape(r)
            want.append((question, scope, rank, None if subject is None else str(subject),
                         None if value is None else float(value)))
    got = spark_rows(jobs.traffic_report(spark, d))
    assert bag(got) == bag(want)


def test_model_error_row(spark, world):
    preds = jobs.arrival_delay_model(spark, world["dir"]).toPandas()
    train_mean = preds.loc[~preds["held_out"], "label_min"].mean()
    held = preds[preds["held_out"]]
    want = ((held["predicted_min"] - held["label_min"]).abs().mean(),
            (train_mean - held["label_min"]).abs().mean(), len(held))
    got = jobs.arrival_delay_model_error(spark, world["dir"]).first()
    assert got.n_held_out == want[2] > 0
    assert math.isclose(got.mae_model, want[0], rel_tol=1e-9)
    assert math.isclose(got.mae_mean_baseline, want[1], rel_tol=1e-9)
