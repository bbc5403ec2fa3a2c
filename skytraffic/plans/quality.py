"""Feed quality: placeholders, copies, unknown codes and conflicting lookups.

These read every landed row, repeats included, because they describe the feed
as it arrives rather than the flights it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.codes import UNKNOWN, known
from skytraffic.functions.timeutil import seconds_between, utc_hour_start

# Text columns of the feed that the quality profile covers, in table order.
PROFILED_COLUMNS = ("flight_id", "icao_24bit", "squawk", "aircraft_code", "registration",
                    "origin_airport_iata", "destination_airport_iata", "number", "airline_iata",
                    "callsign", "airline_icao")

# A landed row that arrives more than this many seconds after its report is late.
LATE_AFTER_S = 600


def feed_quality_profile(positions: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Per text column: rows, NULLs, 'N/A', '', whitespace-only and distinct values.

    The columns are unpivoted into (column_name, value) so one aggregation
    handles them all; the distinct count is planned as a two-level
    aggregation on (column_name, value), which spreads a large column over
    all tasks instead of one.
    """
    cells = positions.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    v = F.col("value")
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v == F.lit(UNKNOWN)).alias("n_na"),
        F.count_if(v == F.lit("")).alias("n_empty"),
        F.count_if(v.rlike(r"^\s+$")).alias("n_blank"),
        F.count_distinct(v).alias("n_distinct"))


def duplicate_observations(positions: DataFrame) -> DataFrame:
    """(flight_id, poll_id) observations landed more than once."""
    groups = positions.groupBy("flight_id", "poll_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ingested_at").alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return groups.where(F.col("n_rows") > 1)


def unknown_airport_codes(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Known airport codes of the feed that match no airport's iata exactly."""
    ends = positions.select("flight_id", F.inline(F.array(
        F.struct(F.lit(True).alias("as_origin"), F.col("origin_airport_iata").alias("code")),
        F.struct(F.lit(False).alias("as_origin"), F.col("destination_airport_iata").alias("code")))))
    listed = airports.select(F.col("iata").alias("code")).where(F.col("code").isNotNull()).distinct()
    unknown = ends.where(known("code")).join(listed, "code", "left_anti")
    return unknown.groupBy("code").agg(
        F.count_distinct("flight_id").alias("n_flights"),
        F.bool_or("as_origin").alias("as_origin"),
        F.bool_or(~F.col("as_origin")).alias("as_destination"))


def unlisted_airline_codes(positions: DataFrame, airlines_raw: DataFrame,
                           registry_raw: DataFrame) -> DataFrame:
    """Known airline codes of the feed missing from the airline list, and
    whether the registry has them."""
    listed = airlines_raw.select(F.col("ICAO").alias("airline_icao")).where(
        F.col("airline_icao").isNotNull()).distinct()
    unlisted = positions.where(known("airline_icao")).join(listed, "airline_icao", "left_anti")
    counts = unlisted.groupBy("airline_icao").agg(F.count_distinct("flight_id").alias("n_flights"))
    registered = registry_raw.select(F.col("ICAO").alias("__reg")).where(
        F.col("__reg").isNotNull()).distinct()
    joined = counts.join(registered, counts["airline_icao"] == registered["__reg"], "left")
    return joined.select("airline_icao", "n_flights", F.col("__reg").isNotNull().alias("in_registry"))


def registry_conflicts(registry_raw: DataFrame) -> DataFrame:
    """ICAO codes with several registrations, their countries and activity."""
    usable = registry_raw.where(known("ICAO"))
    groups = usable.groupBy(F.col("ICAO").alias("icao")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Active") == F.lit("Y")).alias("n_active"),
        F.array_sort(F.collect_set("Country")).alias("countries"),
        F.bool_or(F.col("Country").isNull()).alias("has_null_country"))
    return groups.where(F.col("n_rows") > 1)


def airport_code_conflicts(airports_raw: DataFrame) -> DataFrame:
    """IATA codes claimed by more than one row of the airport list."""
    coded = airports_raw.where(F.col("iata").isNotNull() & (F.col("iata") != F.lit("")))
    groups = coded.groupBy("iata").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count_distinct("country").alias("n_countries"))
    return groups.where(F.col("n_rows") > 1)


def poll_row_counts(polls: DataFrame, positions: DataFrame) -> DataFrame:
    """Every poll id of the log or of the landed rows, with its distinct flights."""
    landed = positions.where(F.col("poll_id").isNotNull()).groupBy("poll_id").agg(
        F.count_distinct("flight_id").alias("__n"))
    log = polls.select("poll_id", "zone", "polled_at", "http_status", F.lit(True).alias("__logged"))
    joined = log.join(landed, "poll_id", "full")
    return joined.select(
        "poll_id", "zone", "polled_at", "http_status",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_flights"),
        F.coalesce(F.col("__logged"), F.lit(False)).alias("logged"))


def ingest_lag_by_hour(positions: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Landing lag per UTC hour of the report time, every landed row counted."""
    lagged = positions.select(utc_hour_start("reported_at").alias("hour_start"),
                              seconds_between("ingested_at", "reported_at").alias("lag"))
    return lagged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > late_after_s).alias("n_late"),
        F.max("lag").alias("max_lag_s"),
        F.avg("lag").alias("avg_lag_s"))
