"""Route analyses: distances between airports and route-level counts.

The route distance of a flight is the WGS-84 geodesic between its two
airports, rounded to 32-bit float, combined with the elevation difference as
sqrt(surface^2 + (destination alt - origin alt)^2). Elevation is used in its
unconverted unit.

Wherever the answer is per route rather than per flight, flights are first
counted per (origin code, destination code) and the distance is computed once
per route and airport-row combination, not once per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.codes import all_known
from skytraffic.functions.geodesy import add_geodesic_distance
from skytraffic.operators.ranking import asc, desc, top_k
from skytraffic.plans.reference import REPORTED_CONTINENTS, reported

ORIGIN, DEST = "origin_airport_iata", "destination_airport_iata"


def _ends(airports: DataFrame, role: str, extra=()) -> DataFrame:
    return airports.select(F.col("iata").alias(f"__{role}_iata"),
                           *[F.col(c).alias(f"{role}_{c}") for c in ("lat", "lon", "alt", *extra)])


def _join_ends(df: DataFrame, origin: DataFrame, dest: DataFrame) -> DataFrame:
    joined = df.join(origin, df[ORIGIN] == origin["__o_iata"]).drop("__o_iata")
    return joined.join(dest, joined[DEST] == dest["__d_iata"]).drop("__d_iata")


def add_route_distance(df: DataFrame) -> DataFrame:
    """Add ``surface_m`` and ``distance_m`` from o_/d_ lat, lon and alt columns."""
    with_surface = add_geodesic_distance(df, "o_lat", "o_lon", "d_lat", "d_lon", out="__surface")
    surface = F.col("__surface").cast("float").cast("double")
    dz = F.col("d_alt") - F.col("o_alt")
    return with_surface.withColumn("surface_m", surface).withColumn(
        "distance_m", F.sqrt(F.col("surface_m") * F.col("surface_m") + dz * dz)).drop("__surface")


def route_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Surface and 3-D distance of every active flight with both airports found,
    one row per matching airport-row combination. The distance is computed once
    per route and joined back to its flights."""
    pop = flights.where(all_known(ORIGIN, DEST)).select("flight_id", ORIGIN, DEST)
    routes = _join_ends(pop.select(ORIGIN, DEST).distinct(), _ends(airports, "o"), _ends(airports, "d"))
    measured = add_route_distance(routes).select(ORIGIN, DEST, "surface_m", "distance_m")
    return pop.join(measured, [ORIGIN, DEST]).select("flight_id", F.col(ORIGIN).alias("origin_iata"),
                         F.col(DEST).alias("destination_iata"), "surface_m", "distance_m")


def _routes_with_callsign(flights: DataFrame) -> DataFrame:
    """Distinct routes of flights with a known callsign, with the smallest
    callsign flying each (the tie-break among equally long flights)."""
    pop = flights.where(all_known("callsign", ORIGIN, DEST))
    return pop.groupBy(ORIGIN, DEST).agg(F.min("callsign").alias("callsign"))


def longest_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The active flight with the greatest route distance."""
    routes = _routes_with_callsign(flights)
    routed = add_route_distance(_join_ends(routes, _ends(airports, "o"), _ends(airports, "d")))
    cands = routed.where(F.col("distance_m").isNotNull())
    best = top_k(cands, [desc("distance_m"), asc("callsign"), asc(ORIGIN), asc(DEST)], 1)
    return best.select("callsign", F.col(ORIGIN).alias("origin_iata"),
                       F.col(DEST).alias("destination_iata"), "distance_m")


def longest_route_by_continent(flights: DataFrame, airports: DataFrame, dim: DataFrame,
                               continents=REPORTED_CONTINENTS) -> DataFrame:
    """Per origin continent, the active flight with the greatest route distance."""
    routes = _routes_with_callsign(flights)
    origin = _ends(dim.where(reported("continent", continents)), "o", ["continent"])
    routed = add_route_distance(_join_ends(routes, origin, _ends(airports, "d")))
    cands = routed.where(F.col("distance_m").isNotNull())
    best = top_k(cands, [desc("distance_m"), asc("callsign"), asc(ORIGIN), asc(DEST)], 1,
                 per=["o_continent"])
    return best.select(F.col("o_continent").alias("continent"), "callsign",
                       F.col(ORIGIN).alias("origin_iata"), F.col(DEST).alias("destination_iata"),
                       "distance_m")


def _weighted_mean(n: str, value: str):
    known_value = F.col(value).isNotNull()
    total = F.sum(F.when(known_value, F.col(n) * F.col(value)))
    weight = F.sum(F.when(known_value, F.col(n)))
    return F.try_divide(total, weight.cast("double"))


def mean_distance_by_continent(flights: DataFrame, airports: DataFrame, dim: DataFrame,
                               continents=REPORTED_CONTINENTS) -> DataFrame:
    """Mean route distance per origin continent, each flight-and-match
    combination once, NULL distances skipped."""
    routes = flights.where(all_known(ORIGIN, DEST)).groupBy(ORIGIN, DEST).agg(
        F.count(F.lit(1)).alias("__n"))
    origin = _ends(dim.where(reported("continent", continents)), "o", ["continent"])
    routed = add_route_distance(_join_ends(routes, origin, _ends(airports, "d")))
    return routed.groupBy(F.col("o_continent").alias("continent")).agg(
        _weighted_mean("__n", "distance_m").alias("avg_distance_m"))


def airline_mean_route_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airline: routed flight combinations, their mean and longest distance."""
    routes = flights.where(all_known("airline_icao", ORIGIN, DEST)).groupBy(
        "airline_icao", ORIGIN, DEST).agg(F.count(F.lit(1)).alias("__n"))
    routed = add_route_distance(_join_ends(routes, _ends(airports, "o"), _ends(airports, "d")))
    routed = routed.where(F.col("distance_m").isNotNull())
    return routed.groupBy("airline_icao").agg(
        F.sum("__n").alias("n_routed"),
        (F.sum(F.col("__n") * F.col("distance_m")) / F.sum("__n")).alias("avg_distance_m"),
        F.max("distance_m").alias("max_distance_m"))


def route_frequency(flights: DataFrame) -> DataFrame:
    """Active flights per directed (origin, destination) code pair."""
    return flights.where(all_known(ORIGIN, DEST)).groupBy(
        F.col(ORIGIN).alias("origin_iata"), F.col(DEST).alias("destination_iata")).agg(
        F.count(F.lit(1)).alias("n_flights"))


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed routes."""
    top = top_k(route_frequency(flights),
                [desc("n_flights"), asc("origin_iata"), asc("destination_iata")], k, rank_col="rank")
    return top.select("rank", "origin_iata", "destination_iata", "n_flights")


def _route_counts(flights: DataFrame, *keys: str) -> DataFrame:
    return flights.where(all_known(*keys, ORIGIN, DEST)).groupBy(*keys, ORIGIN, DEST).agg(
        F.count(F.lit(1)).alias("__n"))


def _attr(dim: DataFrame, role: str, column: str) -> DataFrame:
    return dim.select(F.col("iata").alias(f"__{role}_iata"), F.col(column).alias(f"{role}_{column}"))


def country_pair_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight-and-match combinations per (origin country, destination country)."""
    joined = _join_ends(_route_counts(flights), _attr(airports, "o", "country"),
                        _attr(airports, "d", "country"))
    return joined.groupBy(F.col("o_country").alias("origin_country"),
                          F.col("d_country").alias("destination_country")).agg(
        F.sum("__n").alias("n_flights"))


def continent_pair_matrix(flights: DataFrame, dim: DataFrame, continents=REPORTED_CONTINENTS) -> DataFrame:
    """Flight-and-match combinations per (origin continent, destination continent)."""
    rep = dim.where(reported("continent", continents))
    joined = _join_ends(_route_counts(flights), _attr(rep, "o", "continent"), _attr(rep, "d", "continent"))
    return joined.groupBy(F.col("o_continent").alias("origin_continent"),
                          F.col("d_continent").alias("destination_continent")).agg(
        F.sum("__n").alias("n_flights"))


def domestic_share_by_airline(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airline, the share of flight-and-match combinations within one country."""
    joined = _join_ends(_route_counts(flights, "airline_icao"), _attr(airports, "o", "country"),
                        _attr(airports, "d", "country"))
    domestic = F.col("o_country").isNotNull() & (F.col("o_country") == F.col("d_country"))
    out = joined.groupBy("airline_icao").agg(
        F.sum("__n").alias("n_flights"),
        F.coalesce(F.sum(F.when(domestic, F.col("__n"))), F.lit(0)).cast("bigint").alias("n_domestic"))
    return out.withColumn("domestic_share", F.col("n_domestic") / F.col("n_flights"))


def busiest_route_by_airline(flights: DataFrame) -> DataFrame:
    """Per airline code, its most flown directed route among active flights
    with both codes known, and that route's share of the airline's flights
    with both codes known (ties to the smaller origin, then destination)."""
    counts = _route_counts(flights, "airline_icao").select(
        "airline_icao", F.col(ORIGIN).alias("origin_iata"), F.col(DEST).alias("destination_iata"),
        F.col("__n").alias("n_flights"))
    totals = counts.groupBy("airline_icao").agg(F.sum("n_flights").alias("airline_flights"))
    best = top_k(counts, [desc("n_flights"), asc("origin_iata"), asc("destination_iata")], 1,
                 per=["airline_icao"])
    return best.join(totals, "airline_icao").select(
        "airline_icao", "origin_iata", "destination_iata", "n_flights", "airline_flights",
        (F.col("n_flights") / F.col("airline_flights")).alias("share"))


def airline_continent_reach(flights: DataFrame, dim: DataFrame,
                            continents=REPORTED_CONTINENTS) -> DataFrame:
    """Per airline code, over flight-and-match combinations whose two airports
    lie on reported continents: how many there are, how many continents they
    touch and how many cross from one continent to another."""
    rep = dim.where(reported("continent", continents))
    joined = _join_ends(_route_counts(flights, "airline_icao"), _attr(rep, "o", "continent"),
                        _attr(rep, "d", "continent"))
    per_pair = joined.groupBy("airline_icao", "o_continent", "d_continent").agg(
        F.sum("__n").alias("__n"))
    touched = F.array_union(F.collect_set("o_continent"), F.collect_set("d_continent"))
    return per_pair.groupBy("airline_icao").agg(
        F.sum("__n").alias("n_flights"),
        F.size(touched).cast("bigint").alias("n_continents"),
        F.coalesce(F.sum(F.when(F.col("o_continent") != F.col("d_continent"), F.col("__n"))),
                   F.lit(0)).alias("n_intercontinental"))
