"""The ten traffic analyses on a small hand-made snapshot whose answers were
worked out by hand. Every airport is on the equator, so surface distances are
the equatorial radius times the longitude difference. The codes, names and
countries below are made up for the test."""

import pytest

from skytraffic.plans import reference, routes, traffic

GEOGRAPHY = [
    ("Europe", "France"), ("Europe", "Germany"), ("Europe", "CZ"), ("Europe", "Cyprus"),
    ("Europe", "Bosnia and Herzegovina"), ("Asia", "Japan"), ("Asia", "Korea, South"),
    ("Asia", "Russian Federation"), ("North America", "US"), ("North America", "Canada"),
    ("North America", "Trinidad and Tobago"), ("South America", "Brazil"), ("South America", "Chile"),
    ("Africa", "Kenya"), ("Africa", "Burkina"), ("Africa", "Egypt"), ("Oceania", "Australia"),
    ("Oceania", "Fiji"), ("Asia", "India"),
]
AIRPORTS = [
    ("Alpha", "AAA", None, "0", "0", "France", "0"),
    ("Twin", "BBB", None, "0", "1", "Czechia", "0"),
    ("Twin", "CCC", None, "0", "2", "France", "0"),
    ("Delta", "DDD", None, "0", "90", "United States", "1000"),
    ("Echo", "EEE", None, "0", "120", "Hong Kong", "0"),
    ("Kilo", "KKK", None, "0", "3", "Kosovo", "0"),
]
AIRLINES = [("Red", None, "RED"), ("Blue", None, "BLU")]
REGISTRY = [(1, "Red", None, None, "RED", None, "France", "Y"),
            (2, "Blue", None, None, "BLU", None, "United States", "Y"),
            (3, "Blue", None, None, "BLU", None, "Canada", "Y"),
            (4, "Ghost", None, None, "GHO", None, "Brazil", "Y"),
            (5, "Unknown", None, None, "N/A", None, "Chile", "Y"),
            (6, "Null", None, None, None, None, "Kenya", "Y")]
FLIGHTS = [
    ("1", "R1", "RED", "A320", "AAA", "BBB", 400),
    ("2", "R2", "RED", "A320", "AAA", "CCC", 420),
    ("3", "R3", "RED", "AT76", "AAA", "DDD", 0),
    ("4", "B1", "BLU", "B738", "BBB", "AAA", 380),
    ("5", "N/A", "BLU", "B738", "AAA", "EEE", 500),
    ("6", "G1", "GHO", "E190", "DDD", "EEE", 450),
    ("7", "G2", "GHO", "E190", "DDD", "EEE", None),
    ("8", "G3", "GHO", "N/A", "KKK", "BBB", 300),
    ("9", "G4", "GHO", "C172", "N/A", "N/A", 100),
    ("10", "X1", "N/A", None, "ZZZ", None, 90),
]


@pytest.fixture(scope="module")
def world(spark):
    from skytraffic.sources import schemas
    geo = reference.conformed_geography(spark.createDataFrame(GEOGRAPHY, schemas.COUNTRY_CONTINENT))
    airports = reference.load_airports(spark.createDataFrame(AIRPORTS, schemas.AIRPORTS_RAW))
    airlines = reference.load_airlines(spark.createDataFrame(AIRLINES, schemas.AIRLINES_RAW))
    registry = reference.load_airline_registry(
        spark.createDataFrame(REGISTRY, schemas.AIRLINE_REGISTRY_RAW))
    flights = spark.createDataFrame(
        FLIGHTS, "flight_id string, callsign string, airline_icao string, aircraft_code string, "
                 "origin_airport_iata string, destination_airport_iata string, ground_speed bigint")
    flights = flights.withColumn("icao_24bit", flights["flight_id"])
    dim = reference.airport_dimension(airports, geo)
    return dict(geo=geo, airports=airports, airlines=airlines, registry=registry, flights=flights, dim=dim)


def rows(df, digits=2):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_busiest_airline(world):
    assert rows(traffic.busiest_airline(world["flights"], world["airlines"])) == [("RED", "Red", 3)]


def test_regional_leaders(world):
    got = dict((r[0], r[1:]) for r in rows(traffic.regional_airline_leaders(
        world["flights"], world["dim"], world["airlines"])))
    assert got["Europe"] == ("RED", "Red", 2)
    assert len(got) == 6
    assert all(v == (None, None, 0) for k, v in got.items() if k != "Europe")


def test_longest_route(world):
    assert rows(routes.longest_route(world["flights"], world["airports"])) == [
        ("R3", "AAA", "DDD", 10018754.05)]


def test_mean_distance(world):
    assert rows(routes.mean_distance_by_continent(world["flights"], world["airports"], world["dim"])) == [
        ("Europe", 4764474.2), ("North America", 3339584.9)]


def test_top_manufacturer(world):
    assert rows(traffic.top_manufacturer(world["flights"])) == [("Airbus", 3)]


def test_top_model_by_continent(world):
    assert rows(traffic.top_model_by_continent(world["flights"], world["dim"])) == [
        ("Europe", "A320", 2), ("North America", "E190", 2)]


def test_top_model_country_pairs(world):
    got = rows(traffic.top_model_country_pairs(world["flights"], world["airlines"], world["registry"]))
    assert got == [(1, "A320", "France", 2), (2, "B738", "Canada", 2), (3, "B738", "United States", 2)]


def test_top_models_by_country(world):
    got = rows(traffic.top_models_by_country(world["flights"], world["airlines"], world["registry"]))
    assert got == [("Canada", 1, "B738", 2), ("France", 1, "A320", 2), ("France", 2, "AT76", 1),
                   ("United States", 1, "B738", 2)]


def test_top_destination(world):
    assert rows(traffic.top_destination_by_continent(world["flights"], world["dim"])) == [
        ("Asia", "Echo", 3), ("Europe", "Twin", 3), ("North America", "Delta", 1)]


def test_imbalance_extremes(world):
    assert rows(traffic.airport_imbalance_extremes(world["flights"], world["airports"])) == [
        ("max", "BBB", "Twin", 2, 1, 1), ("min", "AAA", "Alpha", 1, 4, -3)]


def test_mean_speed(world):
    assert rows(traffic.mean_speed_by_continent(world["flights"], world["dim"])) == [
        ("Europe", 340.0), ("North America", 450.0)]


def test_unmapped_countries(world):
    assert rows(traffic.unmapped_countries(world["flights"], world["airports"], world["geo"])) == [
        ("origin", "Kosovo", 1)]


def test_no_flights(world):
    empty = world["flights"].limit(0)
    leaders = rows(traffic.regional_airline_leaders(empty, world["dim"], world["airlines"]))
    assert len(leaders) == 6 and all(r[1:] == (None, None, 0) for r in leaders)
    assert rows(traffic.busiest_airline(empty, world["airlines"])) == []
    assert rows(routes.longest_route(empty, world["airports"])) == []
