"""The enriched flight table: one wide row per active flight and airport match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.codes import manufacturer

ORIGIN, DEST = "origin_airport_iata", "destination_airport_iata"


def enriched_flights(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Active flights with both airports' countries and continents and the
    manufacturer. Airports and lookup rows are left-joined, so every flight
    keeps at least one row; each combination of matches is one row."""
    o = dim.select(F.col("iata").alias("__o_iata"), F.col("country").alias("origin_country"),
                   F.col("continent").alias("origin_continent"))
    d = dim.select(F.col("iata").alias("__d_iata"), F.col("country").alias("destination_country"),
                   F.col("continent").alias("destination_continent"))
    base = flights.select("flight_id", "callsign", "airline_icao", "aircraft_code", "ground_speed",
                          ORIGIN, DEST)
    joined = base.join(o, base[ORIGIN] == o["__o_iata"], "left")
    joined = joined.join(d, joined[DEST] == d["__d_iata"], "left")
    return joined.select(
        "flight_id", "callsign", "airline_icao", "aircraft_code",
        manufacturer("aircraft_code").alias("manufacturer"), "ground_speed",
        F.col(ORIGIN).alias("origin_iata"), "origin_country", "origin_continent",
        F.col(DEST).alias("destination_iata"), "destination_country", "destination_continent")
