"""Journeys with changes of aircraft, from the timetable of fetched details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.codes import present
from skytraffic.session import landed

# Least and greatest time between arrival and the next departure.
MIN_CHANGE_S = 45 * 60
MAX_CHANGE_S = 6 * 3600
# Further legs that are tried between two looks at whether any arrival improved.
LEGS_PER_CHECK = 4


def scheduled_legs(latest: DataFrame) -> DataFrame:
    """Flights between two different known airports that arrive after they depart."""
    usable = (present("origin_iata") & present("destination_iata") & (F.col("origin_iata") != F.col("destination_iata"))
              & (F.col("scheduled_arrival") > F.col("scheduled_departure")))
    return latest.where(usable).select("flight_id", "origin_iata", "destination_iata",
                                       F.unix_micros("scheduled_departure").alias("departs"),
                                       F.unix_micros("scheduled_arrival").alias("arrives"))


def one_stop_connections(legs: DataFrame, min_change_s: int = MIN_CHANGE_S, max_change_s: int = MAX_CHANGE_S) -> DataFrame:
    """The fastest connection of every airport pair that no leg serves directly.

    Legs meet per airport and span of time as long as the longest change, so a
    hub's timetable is split however many days it covers. Connections are
    reduced to one row per airport pair before they leave the task.
    """
    least, most = min_change_s * 1_000_000, max_change_s * 1_000_000
    onward = legs.select(F.col("origin_iata").alias("via_iata"), F.floor(F.col("departs") / most).alias("span"),
                         F.col("flight_id").alias("second_flight_id"), F.col("destination_iata").alias("final_iata"),
                         F.col("departs").alias("leaves"), F.col("arrives").alias("ends"))
    spans = F.sequence(F.floor((F.col("arrives") + least) / most), F.floor((F.col("arrives") + most) / most))
    inbound = legs.select("origin_iata", F.col("destination_iata").alias("via_iata"), F.explode(spans).alias("span"),
                          F.col("flight_id").alias("first_flight_id"), "departs", "arrives")
    found = inbound.join(onward, ["via_iata", "span"]).where(
        (F.col("leaves") - F.col("arrives")).between(least, most) & (F.col("final_iata") != F.col("origin_iata")))
    fastest = F.min(F.struct((F.col("ends") - F.col("departs")).alias("takes"), "first_flight_id", "second_flight_id",
                             "via_iata", "departs", "ends"))
    pairs = found.groupBy("origin_iata", F.col("final_iata").alias("destination_iata")).agg(
        fastest.alias("best"), F.count(F.lit(1)).alias("n_connections"))
    direct = legs.select("origin_iata", "destination_iata").distinct()
    return pairs.join(direct, ["origin_iata", "destination_iata"], "left_anti").select(
        "origin_iata", "destination_iata", "best.via_iata", "best.first_flight_id", "best.second_flight_id",
        F.timestamp_micros("best.departs").alias("departs_at"), F.timestamp_micros("best.ends").alias("arrives_at"),
        "n_connections")


def earliest_arrivals(legs: DataFrame, min_change_s: int = MIN_CHANGE_S) -> DataFrame:
    """The soonest arrival at every airport from the one with the most legs,
    with any number of changes and any wait.

    Who arrives first can take every later leg too, so an airport needs only its
    earliest arrival, and a step offers all legs that leave after it. The steps end
    when no arrival improves. Only one row per airport is carried between them;
    the legs are written once and never shuffled if Spark can send them that table.
    """
    legs = landed(legs, "timetable")
    least = min_change_s * 1_000_000
    hub = legs.groupBy("origin_iata").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "origin_iata").limit(1)
    # The hub itself can be left at any time, as if one had been there forever.
    start = landed(hub.select(F.col("origin_iata").alias("iata"), F.lit(True).alias("is_hub"), F.struct(
        F.lit(None).cast("bigint").alias("arrives"), F.lit("").alias("flight_id"), F.lit("").alias("via_iata"),
        F.lit(None).cast("bigint").alias("departs")).alias("leg")), "hub")
    reached, before = start, None
    while True:
        state = reached.agg(F.count("*"), F.sum(F.col("leg.arrives").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        for _ in range(LEGS_PER_CHECK):
            left = reached.select(F.col("iata").alias("origin_iata"), (F.col("leg.arrives") + least).alias("ready"))
            taken = legs.join(left, "origin_iata").where(F.col("ready").isNull() | (F.col("departs") >= F.col("ready")))
            leg = F.struct("arrives", "flight_id", F.col("origin_iata").alias("via_iata"), "departs")
            found = taken.groupBy(F.col("destination_iata").alias("iata")).agg(F.min(leg).alias("leg"))
            reached = start.unionByName(found.join(start, "iata", "left_anti").withColumn("is_hub", F.lit(False)))
        reached = landed(reached, "arrivals")
    return reached.where("not is_hub").select(
        "iata", F.timestamp_micros("leg.arrives").alias("arrives_at"), "leg.flight_id", "leg.via_iata",
        F.timestamp_micros("leg.departs").alias("departs_at"))
