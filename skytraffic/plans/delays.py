"""Delay that an airframe carries from one leg to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.codes import present
from skytraffic.functions.timeutil import exact_seconds_between
from skytraffic.operators.sequence import hour_bucket, with_latest_mark, with_previous


def delay_chains(latest: DataFrame) -> DataFrame:
    """Runs of two or more late departures of one airframe, of any length.

    A leg may have inherited as much of the previous leg's delay as its own
    delay is long. Every late leg looks up the latest leg at or before it that
    began a run, so a chain is a group and no step follows it leg by leg. An
    airframe's legs are sequenced by hour and stitched together.
    """
    timed = latest.where(present("registration") & F.col("scheduled_departure").isNotNull() & F.col("real_departure").isNotNull())
    legs = timed.select("registration", "real_departure", "flight_id",
                        (exact_seconds_between("real_departure", "scheduled_departure") / 60).alias("delay"),
                        F.struct("real_departure", "flight_id").alias("leg"))
    key, hour = ["registration"], hour_bucket("real_departure")
    rows = with_previous(legs, key, ["real_departure", "flight_id"], hour, ["delay"])
    goes_on = F.coalesce(F.col("prev_delay") > 0, F.lit(False))
    late = with_latest_mark(rows, key, "leg", hour, (F.col("delay") > 0) & ~goes_on, "start").where("delay > 0")
    chains = late.groupBy("registration", "start").agg(
        F.count("*").alias("n_legs"), F.min(F.struct("leg", "delay")).alias("first"), F.max(F.struct("leg", "delay")).alias("last"),
        F.sum(F.when(goes_on, F.least("delay", "prev_delay")).otherwise(0.0)).alias("carried_min"))
    return chains.where("n_legs > 1").select(
        "registration", F.col("first.leg.flight_id").alias("first_flight_id"), F.col("last.leg.flight_id").alias("last_flight_id"),
        "n_legs", F.col("first.leg.real_departure").alias("started_at"), F.col("first.delay").alias("first_delay_min"),
        F.col("last.delay").alias("last_delay_min"), "carried_min")
