"""Lookups that arrive as CSV or JSON: each table of the sf0.01 folder is
written in that format to a fresh folder and read back with the package's
reader, which must give back the same rows."""

import os
import tempfile

from skytraffic.sources import files

from compare import bag, spark_rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _parquet(spark, sf001, name):
    return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))


def test_geography_csv_round_trip(spark, sf001):
    table = _parquet(spark, sf001, "country_continent")
    path = _fresh() + "/geo"
    table.write.option("header", True).csv(path)
    got = files.read_geography_csv(spark, path)
    assert got.columns == ["continent", "country"]
    assert bag(spark_rows(got)) == bag(spark_rows(table.select("continent", "country")))


def test_geography_csv_keeps_quoted_commas(spark):
    path = _fresh() + "/geo.csv"
    with open(path, "w") as f:
        f.write('continent,country\nAfrica,"Congo, Democratic Republic of"\nEurope,France\n')
    got = {tuple(r) for r in files.read_geography_csv(spark, path).collect()}
    assert got == {("Africa", "Congo, Democratic Republic of"), ("Europe", "France")}


def test_registry_csv_is_read_by_header_name(spark, sf001):
    table = _parquet(spark, sf001, "airline_registry")
    # Columns written in another order: the reader picks them by name.
    shuffled = table.select("Country", "ICAO", "Active", "airline_id", "Callsign", "IATA", "Name", "Alias")
    path = _fresh() + "/registry"
    shuffled.write.option("header", True).csv(path)
    got = files.read_registry_csv(spark, path)
    assert got.columns == table.columns
    assert bag(spark_rows(got)) == bag(spark_rows(table))


def test_airports_json_round_trip(spark, sf001):
    table = _parquet(spark, sf001, "airports")
    path = _fresh() + "/airports"
    table.write.json(path)
    got = files.read_airports_json(spark, path)
    assert bag(spark_rows(got)) == bag(spark_rows(table.select(*got.columns)))


def test_airports_json_numbers_land_as_text(spark):
    path = _fresh() + "/airports.json"
    with open(path, "w") as f:
        # Made-up airport records: numbers as JSON numbers and as text.
        f.write('{"name": "Alpha", "iata": "AAA", "lat": 12.5, "lon": "-3.25", "alt": 100}\n')
        f.write('{"name": "Beta", "iata": "BBB", "lat": "n/a", "lon": null}\n')
    rows = {r.name: r for r in files.read_airports_json(spark, path).collect()}
    assert (rows["Alpha"].lat, rows["Alpha"].lon, rows["Alpha"].alt) == ("12.5", "-3.25", "100")
    assert (rows["Beta"].lat, rows["Beta"].lon, rows["Beta"].alt) == ("n/a", None, None)


def test_airlines_json_round_trip(spark, sf001):
    table = _parquet(spark, sf001, "airlines")
    path = _fresh() + "/airlines"
    table.write.json(path)
    got = files.read_airlines_json(spark, path)
    assert got.columns == ["Name", "Code", "ICAO"]
    assert bag(spark_rows(got)) == bag(spark_rows(table.select("Name", "Code", "ICAO")))


def test_registry_csv_edge_cases_load(spark):
    from skytraffic.plans.reference import load_airline_registry
    path = _fresh() + "/registry.csv"
    with open(path, "w") as f:
        # Made-up registry: extra columns before ICAO and Country, an empty
        # (NULL) code, an 'N/A' code and a quoted empty code.
        f.write("Extra,airline_id,Name,Alias,IATA,ICAO,Callsign,Country,Active\n")
        f.write("x,1,Red,,RD,RED,REDS,France,Y\n")
        f.write("x,2,Hollow,,,,HOL,Chile,N\n")
        f.write("x,3,Nada,,,N/A,NAD,Peru,Y\n")
        f.write('x,4,Blank,,,"",BLK,Fiji,Y\n')
    got = load_airline_registry(files.read_registry_csv(spark, path))
    assert {tuple(r) for r in got.collect()} == {(1, "RED", "France", "Y"), (4, "", "Fiji", "Y")}


def test_json_lookups_load_typed(spark):
    from skytraffic.plans.reference import load_airlines, load_airports
    airlines = _fresh() + "/airlines.json"
    with open(airlines, "w") as f:
        # Made-up airline record in the feed's key spelling.
        f.write('{"Name": "Red Air", "Code": "RD", "ICAO": "RED"}\n')
    assert [tuple(r) for r in load_airlines(files.read_airlines_json(spark, airlines)).collect()] == [
        ("Red Air", "RD", "RED")]
    airports = _fresh() + "/airports.json"
    with open(airports, "w") as f:
        # Made-up airports: lat as a number and as text, and a NULL alt.
        f.write('{"name": "Alpha", "iata": "AAA", "lat": 12.5, "lon": 3, "country": "France", "alt": 100}\n')
        f.write('{"name": "Beta", "iata": "BBB", "lat": "-7.25", "lon": "4", "country": "Japan"}\n')
    rows = {r.iata: r for r in load_airports(files.read_airports_json(spark, airports)).collect()}
    assert (rows["AAA"].lat, rows["AAA"].lon, rows["AAA"].alt) == (12.5, 3.0, 100.0)
    assert (rows["BBB"].lat, rows["BBB"].lon, rows["BBB"].alt) == (-7.25, 4.0, None)
