"""The feed's polling schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.timeutil import seconds_between
from skytraffic.operators.sequence import hour_bucket, with_previous

# A gap longer than this multiple of the zone's cadence is a hole.
GAP_FACTOR = 1.5
# Failed polls in this many seconds before a gap are reported with it.
FAILURE_LOOKBACK_S = 3600


def poll_gaps(polls: DataFrame, factor: float = GAP_FACTOR,
              lookback_s: int = FAILURE_LOOKBACK_S) -> DataFrame:
    """Holes in each zone's polling schedule.

    A zone's cadence is its most frequent positive gap between consecutive
    logged polls (ties to the smaller gap). Each gap longer than ``factor``
    times the cadence is reported with the failed polls of the hour before it.
    """
    polls = polls.select("zone", "poll_id", "polled_at", "http_status")
    # Zones are split by hour: one zone may hold the whole log.
    pairs = with_previous(polls, ["zone"], ["polled_at", "poll_id"], hour_bucket("polled_at"), ["polled_at"])
    gaps = pairs.where(F.col("prev_polled_at").isNotNull()).select(
        "zone", F.col("prev_polled_at").alias("gap_start"), F.col("polled_at").alias("gap_end"),
        seconds_between("polled_at", "prev_polled_at").alias("gap_s"))
    freq = gaps.where(F.col("gap_s") > 0).groupBy("zone", "gap_s").agg(F.count(F.lit(1)).alias("n"))
    cadence = freq.groupBy("zone").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("gap_s"))).alias("__c")).select(
        "zone", F.col("__c.gap_s").alias("cadence_s"))
    holes = gaps.join(cadence, "zone").where(F.col("gap_s") > F.col("cadence_s") * factor).drop("cadence_s")

    # Failed polls meet the holes in spans as long as the time looked back.
    start, second = F.unix_seconds("gap_start"), F.unix_seconds("polled_at")
    failed = polls.where(F.col("http_status") != 200).select(
        "zone", F.floor(second / lookback_s).alias("__span"), second.alias("__failed"))
    spans = F.sequence(F.floor(start / lookback_s) - 1, F.floor(start / lookback_s))
    before = holes.withColumn("__span", F.explode(spans)).join(failed, ["zone", "__span"], "left")
    return before.groupBy("zone", "gap_start", "gap_end", "gap_s").agg(
        F.count_if(F.col("__failed").between(start - lookback_s, start)).alias("n_failed_before"))
