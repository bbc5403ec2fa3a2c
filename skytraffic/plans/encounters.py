"""Airborne flights that came closer than the usual separation.

Positions become points in space around the Earth's centre, so the 180th
meridian and the poles need no special case. Space and time are cut into cells
a few separations wide. Each observation lies in one cell and is also listed in
the neighbouring cells within its reach, so an equi-join on the cell finds
every encounter once, however many rows the feed has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.geodesy import MEAN_EARTH_RADIUS_M, haversine_m
from skytraffic.functions.numbers import valid_position
from skytraffic.plans.snapshot import observations

# Five nautical miles, 1,000 feet, and the time within which two reports count
# as simultaneous.
SEPARATION_M = 9260.0
SEPARATION_FT = 1000
SIMULTANEOUS_S = 30
# Cell width in units of the reach.
CELL_REACHES = 4


def _cell(value: Column, reach: float) -> Column:
    return F.floor(value / (reach * CELL_REACHES))


def aircraft_proximity_pairs(positions: DataFrame, distance_m: float = SEPARATION_M,
                             altitude_ft: int = SEPARATION_FT, seconds: int = SIMULTANEOUS_S) -> DataFrame:
    """One row per pair of flights with an encounter: its first and last report
    and the smallest distance."""
    obs = observations(positions, ["reported_at", "latitude", "longitude", "altitude", "on_ground"])
    obs = obs.where((F.col("on_ground") == 0) & valid_position("latitude", "longitude"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # A straight line is shorter than the arc; the margin covers rounding.
    reach = distance_m + 1
    axes = {
        "x": (MEAN_EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), reach),
        "y": (MEAN_EARTH_RADIUS_M * F.cos(lat) * F.sin(lon), reach),
        "z": (MEAN_EARTH_RADIUS_M * F.sin(lat), reach),
        "t": (F.unix_micros("reported_at") / 1e6, seconds + 1),
    }
    points = obs.select("flight_id", "reported_at", "latitude", "longitude", "altitude",
                        *[value.alias(axis) for axis, (value, _) in axes.items()])
    values = ["flight_id", "reported_at", "latitude", "longitude", "altitude"]
    cells = [f"cell_{axis}" for axis in axes]
    own = points.select(*[F.col(v).alias(f"{v}_a") for v in values],
                        *[_cell(F.col(axis), r).alias(f"cell_{axis}") for axis, (_, r) in axes.items()])
    listed = points
    for axis, (_, r) in axes.items():
        listed = listed.withColumn(f"cell_{axis}", F.explode(F.sequence(_cell(F.col(axis) - r, r), _cell(F.col(axis) + r, r))))
    listed = listed.select(*[F.col(v).alias(f"{v}_b") for v in values], *cells)

    apart = F.abs(F.unix_micros("reported_at_a") - F.unix_micros("reported_at_b"))
    pairs = own.join(listed, cells).where(
        (F.col("flight_id_a") < F.col("flight_id_b")) & (apart <= seconds * 1_000_000)
        & (F.abs(F.col("altitude_a") - F.col("altitude_b")) < altitude_ft))
    pairs = pairs.withColumn("distance_m", haversine_m("latitude_a", "longitude_a", "latitude_b", "longitude_b"))
    return pairs.where(F.col("distance_m") <= distance_m).groupBy("flight_id_a", "flight_id_b").agg(
        F.min(F.least("reported_at_a", "reported_at_b")).alias("first_at"),
        F.max(F.greatest("reported_at_a", "reported_at_b")).alias("last_at"),
        F.min("distance_m").alias("min_distance_m"))
