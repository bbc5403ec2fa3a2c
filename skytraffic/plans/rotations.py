"""Airport sequences that several airframes fly in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.codes import present
from skytraffic.operators.sequence import hour_bucket, with_previous
from skytraffic.plans.snapshot import CURRENT_ORDER
from skytraffic.session import landed

# Airframes that must fly a sequence for it to count.
LEAST_AIRFRAMES = 2


def airport_stops(positions: DataFrame) -> DataFrame:
    """Every airframe's airports in the order it came to them: icao_24bit, code,
    `at` (the place in the order), and the same of the stop before as prev_*."""
    route = ["icao_24bit", "origin_airport_iata", "destination_airport_iata"]
    flights = positions.groupBy("flight_id").agg(
        F.max(F.struct(*CURRENT_ORDER, *route)).alias("last"), F.min("reported_at").alias("first_seen"))
    codes = F.posexplode(F.array("last.origin_airport_iata", "last.destination_airport_iata")).alias("side", "code")
    stops = flights.select("last.icao_24bit", "first_seen", "flight_id", codes).where(present("icao_24bit") & present("code"))
    stops = stops.withColumn("at", F.struct("first_seen", "flight_id", "side"))
    order, hour = ["first_seen", "flight_id", "side"], hour_bucket("first_seen")
    moved = with_previous(stops, ["icao_24bit"], order, hour, ["code"]).where(~F.col("code").eqNullSafe(F.col("prev_code")))
    return with_previous(moved.drop("prev_code"), ["icao_24bit"], order, hour, ["code", "at"]).select(
        "icao_24bit", "code", "at", "prev_code", "prev_at")


def frequent_rotations(stops: DataFrame, least_airframes: int = LEAST_AIRFRAMES) -> DataFrame:
    """Sequences of two or more airports that at least `least_airframes` fly.

    A sequence can only be frequent if it is without its first and without its
    last airport, so each step joins frequent sequences that overlap in all but
    one airport, place by place, and stops when none is left.
    """
    places = stops.where(F.col("prev_code").isNotNull()).select(
        "icao_24bit", "at", "prev_at", F.array("prev_code", "code").alias("airports"))
    found = None
    while True:
        places = landed(places, "rotation_places")
        counts = places.groupBy("airports", "icao_24bit").agg(F.count("*").alias("n")).groupBy("airports").agg(
            F.count("*").alias("n_aircraft"), F.sum("n").alias("n_times"))
        frequent = landed(counts.where(F.col("n_aircraft") >= least_airframes), "rotations")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        kept = places.join(frequent.select("airports"), "airports", "left_semi")
        before = kept.select("icao_24bit", F.col("at").alias("prev_at"), F.col("airports").alias("begin"))
        places = kept.join(before, ["icao_24bit", "prev_at"]).select(
            "icao_24bit", "at", "prev_at", F.concat("begin", F.slice("airports", -1, 1)).alias("airports"))
