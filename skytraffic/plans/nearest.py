"""Nearest airport to every take-off and landing, by an exact grid search.

Airports are bucketed into grid cells. An event is first matched against the
airports of its own cell (an equi-join on the cell). Its best candidate is
accepted only when it is strictly closer than any point outside the searched
cells can be (the distance to their nearest parallel or meridian edge).
Otherwise the event moves on to the cells around it, and then to coarser grids,
so it is copied nine times at most. The few events with no airport within a
third of the globe, or next to a pole, meet the whole airport list at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.geodesy import MEAN_EARTH_RADIUS_M, haversine_m

# Successive searches: cell size in degrees (a divisor of 180), and how many
# cells on each side of the event's own are searched. One cell holds everything.
SEARCHES = ((2, 0), (2, 1), (6, 1), (18, 1), (60, 1))
EVERYTHING = (360, 0)


def _lat_cell(lat: Column, size: int) -> Column:
    return F.least(F.floor((lat + 90.0) / size), F.lit(max(180 // size, 1) - 1))


def _lon_cell(lon: Column, size: int) -> Column:
    return F.pmod(F.floor((lon + 180.0) / size), F.lit(360 // size))


def candidate_airports(airports: DataFrame) -> DataFrame:
    """Airports with a usable code and position."""
    usable = airports.where(F.col("iata").isNotNull() & (F.col("iata") != F.lit(""))
                            & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return usable.select("iata", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))


def _outside_bound(lat: Column, lon: Column, size: int, around: int) -> Column:
    """Lower bound (m) on the distance from the event to any point outside the
    searched cells."""
    ci, cj = _lat_cell(lat, size), F.floor((lon + 180.0) / size)
    lo = (ci - around) * size - 90.0
    hi = (ci + around + 1) * size - 90.0
    inf = F.lit(float("inf"))
    to_lo = F.when(lo > -90.0, F.radians(lat - lo)).otherwise(inf)
    to_hi = F.when(hi < 90.0, F.radians(hi - lat)).otherwise(inf)
    west = (cj - around) * size - 180.0
    east = (cj + around + 1) * size - 180.0
    dlon = F.radians(F.least(lon - west, east - lon))
    phi = F.radians(lat)
    to_meridian = F.when(dlon < math.pi / 2, F.asin(F.cos(phi) * F.sin(dlon))).otherwise(
        F.lit(math.pi / 2) - F.abs(phi))
    return F.lit(MEAN_EARTH_RADIUS_M) * F.least(to_lo, to_hi, to_meridian)


def nearest_airport(events: DataFrame, airports: DataFrame, keys: list[str],
                    lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """For each event row: ``iata`` and ``distance_m`` of the nearest candidate
    airport by haversine distance, ties to the smallest code."""
    candidates = candidate_airports(airports).checkpoint(eager=True)
    pending = events.select(*keys, F.col(lat).alias("e_lat"), F.col(lon).alias("e_lon")).checkpoint(eager=True)
    answered = []
    for size, around in [*SEARCHES, EVERYTHING]:
        if pending.isEmpty():
            break
        steps = F.sequence(F.lit(-around), F.lit(around))
        cells = pending.withColumn("__di", F.explode(steps)).withColumn("__dj", F.explode(steps)).select(
            *keys, "e_lat", "e_lon", (_lat_cell(F.col("e_lat"), size) + F.col("__di")).alias("ci"),
            F.pmod(_lon_cell(F.col("e_lon"), size) + F.col("__dj"), F.lit(360 // size)).alias("cj"))
        placed = candidates.withColumns({"ci": _lat_cell(F.col("a_lat"), size), "cj": _lon_cell(F.col("a_lon"), size)})
        matched = cells.join(placed, ["ci", "cj"]).select(
            *keys, "e_lat", "e_lon", "iata",
            haversine_m(F.col("e_lat"), F.col("e_lon"), F.col("a_lat"), F.col("a_lon")).alias("d"))
        best = matched.groupBy(*keys, "e_lat", "e_lon").agg(
            F.min(F.struct("d", "iata")).alias("b"))
        if (size, around) != EVERYTHING:
            best = best.where(F.col("b.d") < _outside_bound(F.col("e_lat"), F.col("e_lon"), size, around))
        best = best.select(*keys, F.col("b.iata").alias("iata"), F.col("b.d").alias("distance_m"))
        best = best.checkpoint(eager=True)
        answered.append(best)
        pending = pending.join(best.select(*keys), keys, "left_anti").checkpoint(eager=True)
    if not answered:
        return events.select(*keys, F.lit(None).cast("string").alias("iata"),
                             F.lit(None).cast("double").alias("distance_m")).limit(0)
    out = answered[0]
    for part in answered[1:]:
        out = out.unionByName(part)
    return out
