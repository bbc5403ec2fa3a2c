"""Per-flight track analytics over the observation sequence.

An observation is one (flight_id, poll_id) pair, taken from its first
delivery; a flight's observations are ordered by report time, then poll id.
Sequence logic (previous observation) goes through ``with_previous``, which
sequences each flight per hour of report time and stitches the hours
together, so a flight id that holds a large share of the feed is still spread
over many tasks. Observations are one per (flight, poll), so one (flight,
hour) window partition holds at most the polls of that hour, however many
rows share the flight id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytraffic.functions.codes import EMERGENCY_SQUAWKS, known, present
from skytraffic.functions.geodesy import haversine_m
from skytraffic.functions.numbers import valid_position
from skytraffic.functions.timeutil import exact_seconds_between, seconds_between, utc_hour_start
from skytraffic.operators.ranking import asc, desc, top_k
from skytraffic.operators.sequence import hour_bucket, with_previous
from skytraffic.plans.reference import REPORTED_CONTINENTS, reported
from skytraffic.plans.snapshot import observations

# Implied ground speed (knots) above which a jump between two reports is
# physically impossible.
IMPOSSIBLE_KNOTS = 1000.0
METRES_PER_NM = 1852.0


def _with_previous(obs: DataFrame, values) -> DataFrame:
    """Observations with ``prev_<v>`` from the flight's previous observation
    in report order (report time, then poll id)."""
    return with_previous(obs, ["flight_id"], ["reported_at", "poll_id"], hour_bucket("reported_at"),
                         values)


def position_jumps(positions: DataFrame, max_knots: float = IMPOSSIBLE_KNOTS) -> DataFrame:
    """Consecutive observations (NULL positions skipped) too far apart for
    the time between them."""
    obs = observations(positions, ["reported_at", "latitude", "longitude"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    prev = _with_previous(obs, ["poll_id", "reported_at", "latitude", "longitude"]).select(
        "flight_id", F.col("poll_id").alias("to_poll_id"),
        F.col("prev_poll_id").alias("from_poll_id"),
        seconds_between(F.col("reported_at"), F.col("prev_reported_at")).alias("seconds"),
        haversine_m(F.col("prev_latitude"), F.col("prev_longitude"),
                    F.col("latitude"), F.col("longitude")).alias("distance_m"))
    pairs = prev.where(F.col("seconds") > 0).withColumn(
        "implied_knots", F.col("distance_m") / F.col("seconds") * 3600.0 / METRES_PER_NM)
    return pairs.where(F.col("implied_knots") > max_knots).select(
        "flight_id", "from_poll_id", "to_poll_id", "distance_m", "seconds", "implied_knots")


def stale_positions(positions: DataFrame) -> DataFrame:
    """Per flight, observations that repeat the previous report's time."""
    obs = observations(positions, ["reported_at"])
    flagged = _with_previous(obs, ["reported_at"]).select(
        "flight_id", (F.col("reported_at") == F.col("prev_reported_at")).alias("stale"))
    return flagged.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_obs"), F.count_if(F.col("stale")).alias("n_stale"))


def flight_legs(positions: DataFrame) -> DataFrame:
    """One summary row per flight over all its landed rows."""
    return positions.groupBy("flight_id").agg(
        F.min("reported_at").alias("first_seen"),
        F.max("reported_at").alias("last_seen"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.max("altitude").alias("max_altitude"),
        F.max("ground_speed").alias("max_ground_speed"),
        F.coalesce(F.bool_or(F.col("on_ground") == 0), F.lit(False)).alias("ever_airborne"))


def takeoff_landing_events(positions: DataFrame, extra=()) -> DataFrame:
    """Changes of the on-ground flag between consecutive observations
    (observations with a NULL flag skipped)."""
    return ground_changes(observations(positions, ["reported_at", "on_ground", "latitude", "longitude", *extra]), extra)


def ground_changes(observed: DataFrame, extra=()) -> DataFrame:
    """Take-offs and landings among observations that hold each (flight_id, poll_id) once."""
    prev = _with_previous(observed.where(F.col("on_ground").isNotNull()), ["on_ground"])
    events = prev.where(F.col("prev_on_ground").isNotNull()
                        & (F.col("prev_on_ground") != F.col("on_ground")))
    return events.select(
        "flight_id",
        F.when(F.col("on_ground") == 0, F.lit("takeoff")).otherwise(F.lit("landing")).alias("event"),
        F.col("reported_at").alias("event_at"), "poll_id", "latitude", "longitude", *extra)


def aircraft_turnarounds(positions: DataFrame) -> DataFrame:
    """How long each airframe stood on the ground: one row per landing that the
    airframe's next event, on whatever flight, follows with a take-off."""
    events = takeoff_landing_events(positions, ["icao_24bit"]).where(present("icao_24bit"))
    landing = ["event", "flight_id", "poll_id", "event_at", "latitude", "longitude"]
    pairs = with_previous(events, ["icao_24bit"], ["event_at", "flight_id", "poll_id"], hour_bucket("event_at"), landing)
    pairs = pairs.where((F.col("event") == "takeoff") & (F.col("prev_event") == "landing"))
    moved = haversine_m(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    return pairs.select(
        "icao_24bit", F.col("prev_flight_id").alias("landing_flight_id"), F.col("prev_poll_id").alias("landing_poll_id"),
        F.col("flight_id").alias("takeoff_flight_id"), F.col("prev_event_at").alias("landed_at"),
        F.col("event_at").alias("took_off_at"),
        (exact_seconds_between("event_at", "prev_event_at") / 60).alias("ground_min"), moved.alias("moved_m"))


def flight_plan_history(positions: DataFrame) -> DataFrame:
    """Each flight's versions of callsign, origin and destination with their
    periods. A flight has one observation per poll at most, so its window stays
    small however many rows share its id."""
    plan = ["callsign", "origin_airport_iata", "destination_airport_iata"]
    order = Window.partitionBy("flight_id").orderBy("reported_at", "poll_id")
    changed = F.row_number().over(order) == 1
    for column in plan:
        changed = changed | ~F.col(column).eqNullSafe(F.lag(column).over(order))
    rows = observations(positions, ["reported_at", *plan]).withColumn("__new", changed.cast("bigint"))
    rows = rows.withColumn("version", F.sum("__new").over(order))
    versions = rows.groupBy("flight_id", "version", *plan).agg(
        F.min("reported_at").alias("valid_from"), F.count(F.lit(1)).alias("n_observations"))
    after = F.lead("valid_from").over(Window.partitionBy("flight_id").orderBy("version"))
    return versions.select("flight_id", "version", *plan, "valid_from", after.alias("valid_to"), "n_observations")


def airport_hourly_movements(positions: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code and UTC hour, from events."""
    events = takeoff_landing_events(positions, ["origin_airport_iata", "destination_airport_iata"])
    moves = events.select(
        utc_hour_start("event_at").alias("hour_start"),
        F.when(F.col("event") == "takeoff", F.col("origin_airport_iata"))
         .otherwise(F.col("destination_airport_iata")).alias("iata"),
        (F.col("event") == "takeoff").alias("departure"))
    return moves.where(known("iata")).groupBy("iata", "hour_start").agg(
        F.count_if(F.col("departure")).alias("departures"),
        F.count_if(~F.col("departure")).alias("arrivals"))


def track_distance_flown(positions: DataFrame) -> DataFrame:
    """Great-circle length of each flight's observed track."""
    obs = observations(positions, ["reported_at", "latitude", "longitude"])
    kept = obs.where(valid_position("latitude", "longitude"))
    legs = _with_previous(kept, ["latitude", "longitude"]).select("flight_id", haversine_m(
        F.col("prev_latitude"), F.col("prev_longitude"),
        F.col("latitude"), F.col("longitude")).alias("leg"))
    return legs.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("leg"), F.lit(0.0)).alias("distance_m"))


def aircraft_utilization(positions: DataFrame) -> DataFrame:
    """Flights, airlines and active span of each airframe."""
    airline = F.when(known("airline_icao"), F.col("airline_icao")).alias("airline")
    # One row per flight first, so that the distinct counts repeat few rows.
    flights = positions.where(present("icao_24bit")).groupBy("icao_24bit", "flight_id", airline).agg(
        F.min("reported_at").alias("first_seen"), F.max("reported_at").alias("last_seen"))
    return flights.groupBy("icao_24bit").agg(
        F.count_distinct("flight_id").alias("n_flights"), F.count_distinct("airline").alias("n_airlines"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def squawk_alerts(positions: DataFrame, codes=EMERGENCY_SQUAWKS) -> DataFrame:
    """Flights that broadcast an emergency code: when, how long, callsign."""
    rows = positions.where(F.col("squawk").isin(list(codes)))
    groups = rows.groupBy("flight_id", "squawk").agg(
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("last_at"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.min(F.struct("reported_at", "ingested_at", "poll_id", "callsign")).alias("__first"))
    return groups.select("flight_id", "squawk", F.col("__first.callsign").alias("callsign"),
                         "first_at", "last_at", "n_polls")


def airborne_count_per_poll(positions: DataFrame) -> DataFrame:
    """Distinct flights and distinct airborne flights per poll."""
    seen = positions.where(F.col("poll_id").isNotNull()).groupBy("poll_id", "flight_id").agg(
        F.max(F.col("on_ground") == 0).alias("airborne"))
    return seen.groupBy("poll_id").agg(
        F.count("flight_id").alias("n_flights"),
        F.count_if(F.col("airborne") & F.col("flight_id").isNotNull()).alias("n_airborne"))


def busiest_airline_per_poll(positions: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per poll, the listed airline with the most distinct flights."""
    counts = positions.where(known("airline_icao")).groupBy("poll_id", "airline_icao").agg(
        F.count_distinct("flight_id").alias("n_flights"))
    names = airlines.select(F.col("icao").alias("airline_icao"), F.col("name").alias("airline_name"))
    named = counts.join(names, "airline_icao")
    best = top_k(named, [desc("n_flights"), asc("airline_icao"), asc("airline_name")], 1,
                 per=["poll_id"])
    return best.select("poll_id", "airline_icao", "airline_name", "n_flights")


def hourly_active_flights_by_continent(positions: DataFrame, dim: DataFrame,
                                       continents=REPORTED_CONTINENTS) -> DataFrame:
    """Distinct flights per UTC hour and origin continent."""
    seen = positions.where(known("origin_airport_iata")).select(
        utc_hour_start("reported_at").alias("hour_start"), "origin_airport_iata", "flight_id").distinct()
    o = dim.where(reported("continent", continents)).select(
        F.col("iata").alias("origin_airport_iata"), "continent").distinct()
    joined = seen.join(o, "origin_airport_iata")
    return joined.groupBy("hour_start", "continent").agg(
        F.count_distinct("flight_id").alias("n_flights"))


def callsign_collisions(positions: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Callsigns used by two flights whose observed spans overlap.

    Spans are compared only within (callsign, time bucket) groups: each span
    is listed in every bucket it touches, and a pair is reported from the
    bucket holding the start of its overlap, so it appears exactly once.
    """
    rows = positions.where(present("callsign"))
    spans = rows.groupBy("callsign", "flight_id").agg(
        F.min("reported_at").alias("start"), F.max("reported_at").alias("end"))
    b0 = F.floor(F.unix_seconds("start") / bucket_s)
    b1 = F.floor(F.unix_seconds("end") / bucket_s)
    bucketed = spans.withColumn("bucket", F.explode(F.sequence(b0, b1)))
    a = bucketed.select(*[F.col(c).alias(f"a_{c}") for c in bucketed.columns])
    b = bucketed.select(*[F.col(c).alias(f"b_{c}") for c in bucketed.columns])
    pairs = a.join(b, (F.col("a_callsign") == F.col("b_callsign"))
                   & (F.col("a_bucket") == F.col("b_bucket"))
                   & (F.col("a_flight_id") < F.col("b_flight_id")))
    start = F.greatest("a_start", "b_start")
    end = F.least("a_end", "b_end")
    overlapping = pairs.where(start <= end).where(
        F.floor(F.unix_seconds(start) / bucket_s) == F.col("a_bucket"))
    return overlapping.select(
        F.col("a_callsign").alias("callsign"), F.col("a_flight_id").alias("flight_id_a"),
        F.col("b_flight_id").alias("flight_id_b"), start.alias("overlap_start"),
        end.alias("overlap_end"))
