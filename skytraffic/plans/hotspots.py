"""Areas where airborne traffic concentrates, whatever their shape.

Positions become points in space, so the 180th meridian and the poles divide
nothing. An observation is dense if enough flights came near it, and dense
observations that are near each other form one hotspot. Two steps keep the work
small where traffic is heavy: only places with enough observations around are
looked at, and observations close together are compared with a flight at once.
Hotspots are joined through blocks so small that all points in one are near each
other; there are never more of those than fit on the Earth.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skytraffic.functions.geodesy import MEAN_EARTH_RADIUS_M
from skytraffic.functions.numbers import valid_position
from skytraffic.operators.components import component_roots
from skytraffic.plans.snapshot import observations
from skytraffic.session import landed

NEAR_M = 20_000.0
# An observation is dense if one in this many flights came near it.
FLIGHTS_PER_DENSE = 200
AXES = ("x", "y", "z")
CELL = [f"cell_{axis}" for axis in AXES]
# Edges of a block that are cut to get its parts, each of which is compared through one point.
PARTS = 4
# A block's number changes by one of these to that of the block itself or one around it.
AROUND = [(x * 2**20 + y) * 2**20 + z for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
# Observations that one group compares with about as many others.
GROUP_ROWS = 50_000
# Observations that are compared one by one once they can't be told apart from the edges of their box.
LEAF_ROWS = 32


def _cell(value: Column, reach: float) -> Column:
    return F.floor(value / (2 * reach))


def _own_cell(points: DataFrame, reach: float) -> DataFrame:
    return points.withColumns({f"cell_{a}": _cell(F.col(a), reach) for a in AXES})


def _cells_in_reach(points: DataFrame, reach: float) -> DataFrame:
    """Each point once for every cell that holds places within its reach."""
    for a in AXES:
        points = points.withColumn(f"cell_{a}", F.explode(F.sequence(_cell(F.col(a) - reach, reach), _cell(F.col(a) + reach, reach))))
    return points


def _square(a, b) -> Column:
    """Squared straight distance of two points."""
    return sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES[1:]), (a["x"] - b["x"]) * (a["x"] - b["x"]))


def _number(side: float) -> Column:
    """One number for the block of the given side that a point lies in."""
    steps = [F.floor((F.col(a) + MEAN_EARTH_RADIUS_M) / side) for a in AXES]
    return (steps[0] * 2**20 + steps[1]) * 2**20 + steps[2]


def flights_near(at: np.ndarray, places: np.ndarray, flight: np.ndarray, straight: float) -> np.ndarray:
    """For each point, the number of flights with a place within a straight distance.

    `flight` numbers the flight of each place from 0. Points are halved into ever
    smaller boxes. Flights near the whole of a box are counted for all its points
    at once, and places out of its reach are left out.
    """
    order = np.argsort(flight, kind="stable")
    places, flight = places[order], flight[order]
    found, limit = np.zeros(len(at), np.int64), straight**2
    boxes = [(np.arange(len(at)), np.arange(len(places)), 0)] if len(at) else []
    while boxes:
        rows, others, sure = boxes.pop()
        low, high = at[rows].min(0), at[rows].max(0)
        below, above = low - places[others], places[others] - high
        # One square metre is far more than the rounding of these sums.
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1) <= limit + 1
        whole = (np.maximum(high - places[others], places[others] - low) ** 2).sum(1) <= limit - 1
        settled = np.zeros(flight[-1] + 1 if len(flight) else 0, bool)
        settled[flight[others[whole]]] = True
        sure += int(settled.sum())
        others = others[nearest & ~settled[flight[others]]]
        if not len(others):
            found[rows] = sure
        elif len(rows) > LEAF_ROWS:
            rows = rows[np.argsort(at[rows, np.argmax(high - low)], kind="stable")]
            boxes += [(half, others, sure) for half in np.array_split(rows, 2)]
        else:
            x, y, z = (at[rows, i, None] - places[others, i] for i in range(3))
            starts = np.flatnonzero(np.diff(flight[others], prepend=-1))
            found[rows] = sure + np.logical_or.reduceat(x * x + y * y + z * z <= limit, starts, axis=1).sum(1)
    return found


def _crowds(points: DataFrame, straight: float, least: float) -> DataFrame:
    """The points near which at least `least` flights came, with their number.

    Only blocks with enough observations in and around them are looked at. A
    crowded one is dealt to several groups, by the flights around it and by its
    own observations, so no group grows with the crowd.
    """
    numbered = points.withColumn("block", _number(straight + 1))
    around = F.explode(F.array(*(F.col("block") + step for step in AROUND))).alias("block")
    sizes = landed(numbered.groupBy("block").agg(F.count(F.lit(1)).alias("own")), "hotspot_sizes")
    totals = sizes.select(around, "own").groupBy("block").agg(F.sum("own").alias("total"))
    busy = landed(totals.where(F.col("total") >= least).join(sizes, "block").select(
        "block", F.ceil(F.col("total") / GROUP_ROWS).alias("shares"), F.ceil(F.col("own") / GROUP_ROWS).alias("slices")), "hotspot_busy")

    def dealt(column: str, into: str) -> Column:
        return F.pmod(F.xxhash64(column), into)

    def each(into: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(into) - 1))

    own = numbered.join(busy, "block").withColumns({"slice": dealt("poll_id", "slices"), "share": each("shares")})
    reached = busy.select(F.col("block").alias("near"), "shares", "slices", around)
    others = numbered.join(reached, "block").select(
        F.col("near").alias("block"), dealt("flight_id", "shares").alias("share"), each("slices").alias("slice"),
        *(F.col(c).alias(c) for c in ("flight_id", *AXES)))

    group = ["block", "share", "slice"]

    def count(own: pa.Table, others: pa.Table) -> pa.Table:
        at, places = (np.column_stack([rows[a].to_numpy() for a in AXES]) for rows in (own, others))
        flight = others["flight_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        return own.drop_columns(group).append_column("met", pa.array(flights_near(at, places, flight, straight)))

    met = own.select(*group, *points.columns).groupBy(*group).cogroup(others.groupBy(*group)).applyInArrow(
        count, StructType([*points.schema, StructField("met", LongType())]))
    return met.groupBy(*points.columns).agg(F.sum("met").alias("crowd")).where(F.col("crowd") >= least)


def _links(dense: DataFrame, straight: float) -> DataFrame:
    """Links (a, b) between blocks that connect all blocks of a hotspot.

    One point of each part is compared first. Parts that may still hold nearer
    points are compared whole, if their blocks are not connected by then.
    """
    def side(name, rows):
        return rows.select(F.col("block").alias(name), F.col("part").alias(f"part_{name}"), F.struct(*AXES).alias(f"at_{name}"), *CELL)

    # A point is at most a quarter of the distance from its part's chosen one.
    reach = straight * (1 + 2 / PARTS) + 1
    chosen = dense.groupBy("block", "part").agg(F.min(F.struct(*AXES)).alias("at")).select("block", "part", "at.*")
    square = _square(F.col("at_a"), F.col("at_b"))
    pairs = landed(side("a", _own_cell(chosen, reach)).join(side("b", _cells_in_reach(chosen, reach)), CELL)
                   .where((F.col("a") < F.col("b")) & (square <= reach**2))
                   .select("a", "b", "part_a", "part_b", (square <= straight**2).alias("near")), "hotspot_parts")
    links = pairs.where("near").select("a", "b").distinct()
    roots = landed(component_roots(links), "hotspot_roots")
    for end in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    unsure = pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b", "part_a", "part_b")
    places = dense.select("part", F.struct(*AXES).alias("at")).distinct()
    for end in ("a", "b"):
        unsure = unsure.join(places.select(F.col("part").alias(f"part_{end}"), F.col("at").alias(f"at_{end}")), f"part_{end}")
    return links.unionByName(unsure.where(square <= straight**2).select("a", "b").distinct())


def traffic_hotspots(positions: DataFrame, near_m: float = NEAR_M, flights_per_dense: int = FLIGHTS_PER_DENSE) -> DataFrame:
    """One row per hotspot: its most crowded observation and its size."""
    obs = observations(positions, ["latitude", "longitude", "on_ground"])
    obs = obs.where((F.col("on_ground") == 0) & valid_position("latitude", "longitude"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = landed(obs.select("flight_id", "poll_id", "latitude", "longitude",
                               (MEAN_EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
                               (MEAN_EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
                               (MEAN_EARTH_RADIUS_M * F.sin(lat)).alias("z")), "hotspot_points")
    least = points.agg(F.count_distinct("flight_id")).first()[0] / flights_per_dense
    straight = 2 * MEAN_EARTH_RADIUS_M * math.sin(near_m / (2 * MEAN_EARTH_RADIUS_M))
    block = straight / math.sqrt(3)
    dense = landed(_crowds(points, straight, least).withColumns({"block": _number(block), "part": _number(block / PARTS)}), "hotspot_dense")
    roots = component_roots(_links(dense, straight)).withColumnRenamed("node", "block")
    best = F.min(F.struct((-F.col("crowd")).alias("less"), "flight_id", "poll_id", "latitude", "longitude"))
    spots = dense.join(roots, "block", "left").groupBy(F.coalesce("root", "block").alias("spot")).agg(
        best.alias("best"), F.count(F.lit(1)).alias("n_observations"), F.count_distinct("flight_id").alias("n_flights"))
    return spots.select("best.flight_id", "best.poll_id", "best.latitude", "best.longitude",
                        (-F.col("best.less")).alias("crowd"), "n_observations", "n_flights")
