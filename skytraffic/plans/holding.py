"""Holding patterns near the destination, from dense arrival tracks.

A holding aircraft flies closed circuits near its destination, so its heading
keeps turning the same way. For every flight, the airborne points of its latest
track within HOLD_RADIUS_M of the destination are ordered in time, and the
signed heading changes between consecutive points are summed. A net turn of at
least one full circle is a hold.

Headings more than MAX_STEP_S apart don't tell which way the aircraft turned in
between. Such steps add no turn; where they last long enough to hide a circuit
and no hold was seen otherwise, the answer is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytraffic.functions.codes import known
from skytraffic.functions.geodesy import haversine_m
from skytraffic.functions.numbers import valid_position
from skytraffic.functions.timeutil import seconds_between

# Distance from the destination within which turning counts as holding.
HOLD_RADIUS_M = 50_000.0
# Net heading change (degrees) that makes one full circuit.
FULL_TURN_DEG = 360.0
# At the standard rate of 3 degrees a second, half a circle takes a minute.
MAX_STEP_S = 60
# A standard circuit: two half circles and two legs of a minute each.
CIRCUIT_S = 240


def holding_detection(trail_points: DataFrame, latest: DataFrame, flights: DataFrame,
                      airports: DataFrame, radius_m: float = HOLD_RADIUS_M) -> DataFrame:
    """Per flight with airborne track points near its destination: the net and
    absolute turn there, the circuits flown, the seconds that the track leaves
    open, and whether it held."""
    dest = latest.select("flight_id", F.col("destination_iata").alias("__dd")).join(
        flights.select("flight_id", F.col("destination_airport_iata").alias("__fd")), "flight_id", "left")
    dest = dest.select("flight_id", F.when(known("__dd"), F.col("__dd"))
                       .when(known("__fd"), F.col("__fd")).alias("destination_iata"))
    coords = airports.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("iata").alias("destination_iata"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    pts = trail_points.where((F.col("alt") > 0) & F.col("hd").isNotNull() & F.col("ts").isNotNull()
                             & valid_position("lat", "lng"))
    near = pts.join(dest, "flight_id").join(coords, "destination_iata").where(
        haversine_m("lat", "lng", "d_lat", "d_lon") <= radius_m)
    # One airport code may be listed twice; each listing is judged on its own.
    # A window partition is the near part of one flight's track, which is one
    # array of one row, so it is never larger than a single input row.
    seq = Window.partitionBy("flight_id", "destination_iata", "d_lat", "d_lon").orderBy("ts", "point_index")
    steps = near.withColumn("__prev", F.lag("hd").over(seq)).withColumn(
        "step_s", seconds_between(F.col("ts"), F.lag("ts").over(seq)))
    turn = F.when(F.col("step_s") <= MAX_STEP_S, F.pmod(F.col("hd") - F.col("__prev") + 180, F.lit(360)) - 180)
    out = steps.withColumn("turn", turn).groupBy("flight_id", "destination_iata", "d_lat", "d_lon").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("turn"), F.lit(0)).cast("double").alias("net_turn_deg"),
        F.coalesce(F.sum(F.abs("turn")), F.lit(0)).cast("double").alias("abs_turn_deg"),
        F.coalesce(F.sum(F.when(F.col("step_s") > MAX_STEP_S, F.col("step_s"))), F.lit(0)).alias("open_s"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    circuits = F.floor(F.abs(F.col("net_turn_deg")) / FULL_TURN_DEG).cast("int")
    held = F.when(circuits >= 1, F.lit(True)).when(F.col("open_s") < CIRCUIT_S, F.lit(False))
    return out.select("flight_id", "destination_iata", "n_points", "net_turn_deg", "abs_turn_deg",
                      circuits.alias("circuits"), "open_s", held.alias("holding"), "first_ts", "last_ts")
