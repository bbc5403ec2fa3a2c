"""Route-network algorithms against brute force, estimates against exact counts."""

import math
import os
import tempfile
from collections import defaultdict, deque

import numpy as np
import pytest

from skytraffic import jobs
from skytraffic.plans import network

from compare import duck, norm, spark_rows

EDGES_SQL = """
WITH flights AS (
  SELECT * FROM flight_positions
  QUALIFY row_number() OVER (PARTITION BY flight_id
                             ORDER BY reported_at DESC, ingested_at DESC, poll_id DESC) = 1)
SELECT origin_airport_iata, destination_airport_iata, count(*) FROM flights
WHERE origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
  AND destination_airport_iata IS NOT NULL AND destination_airport_iata <> 'N/A'
GROUP BY 1, 2
"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def edges(data_dir):
    return duck(data_dir).execute(EDGES_SQL).fetchall()


def test_pagerank_matches_power_iteration(spark, data_dir, edges):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[idx[s]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        inflow = np.zeros(n)
        for s, d, w in edges:
            inflow[idx[d]] += rank[idx[s]] * w / out[idx[s]]
        new = 0.15 / n + 0.85 * (inflow + rank[out == 0].sum() / n)
        done = np.abs(new - rank).max() < 1e-15
        rank = new
        if done:
            break
    got = {r.iata: r.rank for r in jobs.route_network_pagerank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], rank[idx[v]], rel_tol=1e-8)


def test_components_match_union_find(spark, data_dir, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.iata: (r.component, r.component_size)
           for r in jobs.route_network_components(spark, data_dir).collect()}
    assert got == want


def test_hops_match_breadth_first_search(spark, data_dir, edges):
    out = defaultdict(int)
    adj = defaultdict(set)
    for s, d, w in edges:
        out[s] += w
        adj[s].add(d)
    hub = min(out, key=lambda v: (-out[v], v))
    hops = {hub: 0}
    queue = deque([hub])
    while queue:
        v = queue.popleft()
        for d in adj[v]:
            if d not in hops:
                hops[d] = hops[v] + 1
                queue.append(d)
    got = {r.iata: r.hops for r in jobs.hops_from_hub(spark, data_dir).collect()}
    assert got == hops


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_aircraft_estimate_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(duck(data_dir).execute("""
        SELECT airline_icao, count(DISTINCT icao_24bit) FROM flight_positions
        WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A'
          AND icao_24bit IS NOT NULL AND icao_24bit <> '' AND icao_24bit <> 'N/A'
        GROUP BY 1""").fetchall())
    got = {r.airline_icao: r.n_aircraft_est
           for r in jobs.approx_distinct_aircraft_by_airline(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n


def test_speed_quantiles_within_rank_error(spark, data_dir):
    con = duck(data_dir)
    rows = con.execute("""
        WITH flights AS (
          SELECT * FROM flight_positions
          QUALIFY row_number() OVER (PARTITION BY flight_id
                                     ORDER BY reported_at DESC, ingested_at DESC, poll_id DESC) = 1)
        SELECT d.continent, f.ground_speed FROM flights f
        JOIN (SELECT dim.iata, dim.continent FROM (""" + _dim_sql() + """) dim) d
          ON d.iata = f.origin_airport_iata
        WHERE f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
          AND f.on_ground = 0 AND f.ground_speed IS NOT NULL
          AND d.continent IN ('Europe','Asia','North America','South America','Africa','Oceania')
    """).fetchall()
    values = defaultdict(list)
    for c, v in rows:
        values[c].append(v)
    got = jobs.approx_speed_quantiles_by_continent(spark, data_dir).collect()
    assert {r.continent for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.continent])
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, "estimate must be a ground speed"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _dim_sql():
    from skytraffic.plans.sql import prelude
    return prelude() + " SELECT * FROM dim"


def test_heavy_routes_exact_enough(spark, data_dir, edges):
    total = sum(w for _, _, w in edges)
    got = {(r.origin_iata, r.destination_iata): r.n_flights_est
           for r in jobs.approx_heavy_routes(spark, data_dir).collect()}
    for s, d, w in edges:
        if w / total >= 0.005:
            assert (s, d) in got
        if w / total < 0.004:
            assert (s, d) not in got
        if (s, d) in got:
            assert abs(got[(s, d)] - w) <= 0.001 * total


def test_chain_of_more_than_five_hundred_airports(spark):
    names = [f"A{i:03d}" for i in range(520)]
    edges = spark.createDataFrame([(a, b, 2 if a == "A000" else 1) for a, b in zip(names, names[1:])],
                                  "src string, dst string, w bigint")
    components = network.connected_components(edges).collect()
    assert {(r.component, r.component_size) for r in components} == {("A000", 520)} and len(components) == 520
    assert {r.iata: r.hops for r in network.hops_from_hub(edges, 16).collect()} == {n: i for i, n in enumerate(names)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_aircraft_of_any_span_of_hours(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = {norm(r[:2]): r[2] for r in duck(data_dir).execute("""
        WITH seen AS (SELECT DISTINCT date_trunc('hour', reported_at) AS h, icao_24bit AS a FROM flight_positions
                      WHERE icao_24bit NOT IN ('', 'N/A')), hours AS (SELECT DISTINCT h FROM seen)
        SELECT f.h, l.h, count(DISTINCT a) FROM hours f JOIN hours l ON f.h <= l.h JOIN seen ON seen.h BETWEEN f.h AND l.h
        GROUP BY f.h, l.h""").fetchall()}
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/summaries"
    for _ in range(2):  # added again, the same rows change nothing
        got = {norm(r[:2]): r[2] for r in spark_rows(jobs.daily_aircraft_estimate(spark, data_dir, table))}
        assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
