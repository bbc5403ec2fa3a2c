"""Estimates: distinct counts, quantiles, heavy routes and sampled shares.

The sketches are Spark's mergeable aggregates (HyperLogLog for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx``), so every
task folds its rows into a small summary and only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytraffic.functions.codes import all_known, known, present
from skytraffic.functions.timeutil import utc_hour_start
from skytraffic.plans.reference import REPORTED_CONTINENTS, reported

# Size of the distinct-count sketch: 2^14 registers. Small groups are counted
# almost exactly, large ones with a standard error under 1%.
DISTINCT_SKETCH_BITS = 14
# Rank accuracy of the quantile summary: a rank error of at most n / 10000.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)
# Share of active flights from which a route counts as heavy.
HEAVY_SHARE = 0.005
# One flight in SAMPLE_MODULUS is sampled: those whose hexadecimal id is a
# multiple of it.
SAMPLE_MODULUS = 10


def approx_distinct_aircraft_by_airline(positions: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Estimated distinct airframes per airline over all landed rows."""
    rows = positions.where(known("airline_icao") & present("icao_24bit"))
    return rows.groupBy("airline_icao").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("icao_24bit", sketch_bits)).cast("double").alias("n_aircraft_est"))


def approx_speed_quantiles_by_continent(flights: DataFrame, dim: DataFrame,
                                        accuracy: int = QUANTILE_ACCURACY,
                                        continents=REPORTED_CONTINENTS) -> DataFrame:
    """Estimated median, 90th and 99th percentile ground speed of airborne
    flights per origin continent (every airport/lookup match counts)."""
    pop = flights.where(known("origin_airport_iata") & (F.col("on_ground") == 0)
                        & F.col("ground_speed").isNotNull())
    origin = dim.where(reported("continent", continents)).select(
        F.col("iata").alias("origin_airport_iata"), "continent")
    joined = pop.select("origin_airport_iata", "ground_speed").join(origin, "origin_airport_iata")
    q = F.percentile_approx("ground_speed", list(QUANTILES), accuracy)
    agg = joined.groupBy("continent").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select("continent", *[F.col("q")[i].cast("double").alias(name)
                                     for i, name in enumerate(("p50", "p90", "p99"))], "n")


def approx_heavy_routes(flights: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Directed routes carrying at least ``share`` of the flights with both
    codes known. Counts are partial-aggregated map-side in the single pass
    over the flights; the total is a scalar subquery over the same counts."""
    pop = flights.where(all_known("origin_airport_iata", "destination_airport_iata"))
    routes = pop.groupBy(F.col("origin_airport_iata").alias("origin_iata"),
                         F.col("destination_airport_iata").alias("destination_iata")).agg(
        F.count(F.lit(1)).alias("n_flights_est"))
    total = routes.agg(F.sum("n_flights_est")).scalar()
    return routes.where(F.col("n_flights_est") >= F.lit(share) * total)


def hex_mod(col: str, modulus: int) -> "F.Column":
    """``int(col, 16) % modulus`` for hexadecimal text of any length (NULL when
    the text is not hexadecimal). Ids of up to 15 digits fit in a number; longer
    ones go digit by digit (Horner's rule)."""
    whole = F.conv(F.col(col), 16, 10).cast("long") % modulus
    digits = F.split(F.lower(F.col(col)), "")
    value = F.aggregate(digits, F.lit(0).cast("long"),
                        lambda acc, d: (acc * 16 + F.conv(d, 16, 10).cast("long")) % modulus)
    return F.when(F.col(col).rlike("^[0-9a-fA-F]+$"), F.when(F.length(col) <= 15, whole).otherwise(value))


def sampled_airline_share(flights: DataFrame, modulus: int = SAMPLE_MODULUS) -> DataFrame:
    """Airline shares estimated from the reproducible sample of flights whose
    hexadecimal id is a multiple of ``modulus``."""
    sample = flights.where(hex_mod("flight_id", modulus) == 0).where(known("airline_icao"))
    counts = sample.groupBy("airline_icao").agg(F.count(F.lit(1)).alias("n_sampled"))
    total = counts.agg(F.sum("n_sampled")).scalar()
    return counts.withColumn("share_est", F.col("n_sampled") / total)


def aircraft_summaries(positions: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """A small summary of the airframes seen in each hour of report time.

    Append it to a stored table to add hours: summaries of the same hour are
    united when they are read, so late and repeated rows do no harm and older
    rows are never read again.
    """
    return positions.where(present("icao_24bit")).groupBy(utc_hour_start("reported_at").alias("hour")).agg(
        F.hll_sketch_agg("icao_24bit", sketch_bits).alias("aircraft"))


def aircraft_by_span(summaries: DataFrame) -> DataFrame:
    """Estimated distinct airframes of every span from one summarised hour to
    the same or a later one. Every first hour takes the later summaries in turn."""
    hours = summaries.groupBy("hour").agg(F.hll_union_agg("aircraft").alias("aircraft"))
    numbered = hours.withColumn("n", F.row_number().over(Window.orderBy("hour")))
    firsts = numbered.select(F.col("n").alias("first"), F.col("hour").alias("first_hour"))
    covered = numbered.withColumn("first", F.explode(F.sequence(F.lit(1), "n"))).join(firsts, "first")
    so_far = Window.partitionBy("first").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    united = covered.withColumn("aircraft", F.hll_union_agg("aircraft").over(so_far))
    return united.select("first_hour", F.col("hour").alias("last_hour"),
                         F.hll_sketch_estimate("aircraft").cast("double").alias("n_aircraft_est"))
