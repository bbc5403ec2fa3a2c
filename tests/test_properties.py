"""Properties over generated feeds: results do not depend on row order or
partitioning, and doubling the flights doubles counts and keeps means.

The feeds, airport codes and airlines are made up by Hypothesis for the test.
"""

import datetime as dt
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skytraffic.plans import reference, snapshot, traffic
from skytraffic.sources import schemas

CODES = ["AAA", "BBB", "CCC", "N/A", "", None]
AIRLINES = ["RED", "BLU", "N/A", None]
START = dt.datetime(2024, 5, 1)

AIRPORTS = [("Alpha", "AAA", None, "0", "0", "France", "0"),
            ("Beta", "BBB", None, "10", "10", "Japan", "5"),
            ("Gamma", "CCC", None, "-20", "30", "Kenya", "7")]
GEOGRAPHY = [("Europe", "France"), ("Asia", "Japan"), ("Africa", "Kenya")]

report = st.tuples(
    st.integers(0, 7),                    # flight
    st.integers(0, 5),                    # poll
    st.sampled_from(CODES),               # origin
    st.sampled_from(CODES),               # destination
    st.sampled_from(AIRLINES),            # airline
    st.one_of(st.none(), st.integers(0, 600)),  # ground speed
    st.integers(0, 3),                    # ingest delay (minutes)
)


def _rows(reports, suffix=""):
    rows = []
    for f, p, o, d, a, speed, delay in reports:
        at = START + dt.timedelta(minutes=5 * p)
        rows.append((f"f{f}{suffix}", None, 1.0, 2.0, 0, 1000, speed, None, "A320", None, at, o, d,
                     None, None, 0, 0, None, a, p, at + dt.timedelta(minutes=delay)))
    return rows


def _frame(spark, rows, parts):
    shuffled = list(rows)
    random.Random(parts).shuffle(shuffled)
    return spark.createDataFrame(shuffled, schemas.FLIGHT_POSITIONS).repartition(parts)


def _dim(spark):
    airports = reference.load_airports(spark.createDataFrame(AIRPORTS, schemas.AIRPORTS_RAW))
    geography = reference.conformed_geography(
        spark.createDataFrame(GEOGRAPHY, schemas.COUNTRY_CONTINENT))
    return airports, reference.airport_dimension(airports, geography)


def _bag(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=1, max_size=30))
def test_order_and_partitioning_do_not_matter(spark, reports):
    rows = _rows(reports)
    airports, dim = _dim(spark)
    results = []
    for parts in (1, 3, 7):
        flights = snapshot.active_flights(_frame(spark, rows, parts))
        results.append((_bag(flights), _bag(traffic.airport_flows(flights)),
                        _bag(traffic.mean_speed_by_continent(flights, dim)),
                        _bag(traffic.airport_imbalance_extremes(flights, airports))))
    assert results[0] == results[1] == results[2]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=1, max_size=30))
def test_doubling_flights_doubles_counts_and_keeps_means(spark, reports):
    airports, dim = _dim(spark)
    once = snapshot.active_flights(_frame(spark, _rows(reports), 2))
    twice = snapshot.active_flights(_frame(spark, _rows(reports) + _rows(reports, "x"), 3))

    def counts(flights):
        return {r.airline_icao: r.n_flights for r in traffic.airline_flight_counts(
            flights, spark.createDataFrame([], "name string, code string, icao string")).collect()}

    assert {k: 2 * v for k, v in counts(once).items()} == counts(twice)
    means = {r.continent: r.avg_ground_speed for r in traffic.mean_speed_by_continent(once, dim).collect()}
    means2 = {r.continent: r.avg_ground_speed for r in traffic.mean_speed_by_continent(twice, dim).collect()}
    assert means.keys() == means2.keys()
    for k, v in means.items():
        assert (v is None and means2[k] is None) or abs(v - means2[k]) <= 1e-9 * max(1.0, abs(v))
