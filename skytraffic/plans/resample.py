"""Flight positions on one common clock.

Each observation answers for the clock times since the flight's previous one,
so a row needs only its predecessor, and the work is spread by flight and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.numbers import valid_position
from skytraffic.operators.latest import earliest_per_key
from skytraffic.operators.sequence import hour_bucket, with_previous
from skytraffic.plans.snapshot import observations

STEP_S = 300


def _wrapped(lon: Column) -> Column:
    """Longitude in [-180, 180)."""
    return F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)


def resampled_tracks(positions: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Each flight's position at every whole ``step_s`` seconds between its first
    and last report, linear in time between the reports around it.

    Reports without a usable position are skipped. Longitude takes the shorter
    way round the globe. ``gap_seconds`` is the time between the two reports
    used, 0 where a report falls on the clock time itself.
    """
    values = ["reported_at", "latitude", "longitude", "altitude"]
    usable = observations(positions, values).where(valid_position("latitude", "longitude"))
    track = earliest_per_key(usable.select("flight_id", "poll_id", *values), ["flight_id", "reported_at"], ["poll_id"])
    pairs = with_previous(track, ["flight_id"], ["reported_at"], hour_bucket("reported_at"), values)

    step = F.lit(step_s * 1_000_000)
    at, before = F.unix_micros("reported_at"), F.unix_micros("prev_reported_at")
    last = F.floor(at / step)
    first = F.coalesce(F.floor(before / step) + 1, F.ceil(at / step))
    ticks = pairs.where(first <= last).withColumn("__step", F.explode(F.sequence(first, last)))
    ticks = ticks.withColumn("__tick", F.col("__step") * step)

    exact = F.col("__tick") == at
    share = (F.col("__tick") - before) / (at - before)
    turn = F.col("longitude") - F.col("prev_longitude")
    turn = F.when(turn > 180, turn - 360).when(turn <= -180, turn + 360).otherwise(turn)

    def between(name: str) -> Column:
        return F.col(f"prev_{name}") + (F.col(name) - F.col(f"prev_{name}")) * share

    return ticks.select(
        "flight_id", F.timestamp_micros("__tick").alias("sampled_at"),
        F.when(exact, F.col("latitude")).otherwise(between("latitude")).alias("latitude"),
        _wrapped(F.when(exact, F.col("longitude")).otherwise(F.col("prev_longitude") + turn * share)).alias("longitude"),
        F.when(exact, F.col("altitude").cast("double")).otherwise(between("altitude")).alias("altitude"),
        F.when(exact, F.lit(0.0)).otherwise((at - before) / 1e6).alias("gap_seconds"))
