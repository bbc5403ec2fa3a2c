"""Live position reports matched with the details fetched around them.

Both tables are streams, and either can run ahead. The stream keeps the reports
and fetches that a row to come could still match, in a table that every
micro-batch joins with its rows and writes anew. A pair is written when its
second row arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytraffic.operators.latest import earliest_per_key
from skytraffic.session import landed
from skytraffic.sources import schemas
from skytraffic.streaming.changelog import BATCH_COLUMN, ChangeLogSink, read_changes, read_state
from skytraffic.streaming.feed import ALL_LANDED, DISORDER_S, LATENESS_CUTOFF_S, feed_stream, within_cutoff

# The longest time between a report and a fetch.
APART_S = 10 * 60
REPORT = ["poll_id", "reported_at", "latitude", "longitude", "altitude"]
FETCH = ["fetched_at", "status_text", "estimated_arrival"]
# A row is a report or a fetch, with the time when it landed.
ROW = StructType([schemas.FLIGHT_POSITIONS[c] for c in ("flight_id", "ingested_at", *REPORT)]
                 + [schemas.FLIGHT_DETAILS[c] for c in FETCH])
IS_FETCH = "fetched_at is not null"


def _pairs(reports: DataFrame, fetches: DataFrame) -> DataFrame:
    """Reports and fetches of a flight that lie close enough and aren't both
    stored ones. They meet in slots of time, so a flight with many rows is spread."""
    slot = F.floor(F.unix_seconds("fetched_at") / APART_S)
    near = fetches.select("flight_id", *FETCH, F.col("is_new").alias("new_fetch"),
                          F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
    found = reports.select("flight_id", *REPORT, "is_new", F.floor(F.unix_seconds("reported_at") / APART_S).alias("slot")).join(
        near, ["flight_id", "slot"])
    gap = F.unix_micros("fetched_at") - F.unix_micros("reported_at")
    return found.where((F.abs(gap) <= APART_S * 1_000_000) & (F.col("is_new") | F.col("new_fetch"))).select(
        "flight_id", "poll_id", "fetched_at", "reported_at", (gap / 1e6).alias("gap_seconds"),
        "latitude", "longitude", "altitude", "status_text", "estimated_arrival")


class _MatchBatch:
    """Pairs a batch's rows with the waiting ones and with each other, and keeps
    those that can still match, with the time up to which each stream landed."""

    def __init__(self, out_dir: str, disorder_s: int):
        self.pairs, self.state = ChangeLogSink(out_dir), ChangeLogSink(f"{out_dir}/waiting")
        self.disorder_s = disorder_s

    def _complete_until(self, newest: list[int]) -> Column:
        """Rows to come land after this. The slower stream decides."""
        return F.timestamp_micros(F.lit(min(newest) - self.disorder_s * 1_000_000))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_state(spark, self.state.table_dir, batch_id, ROW)
        at, is_fetch = F.unix_micros("ingested_at"), F.expr(IS_FETCH)
        before, now = ([t or 0 for t in rows.agg(F.max(F.when(~is_fetch, at)), F.max(F.when(is_fetch, at))).first()]
                       for rows in (stored, batch))
        newest = [max(times) for times in zip(before, now)]
        rows = stored.where(F.col("flight_id").isNotNull()).withColumn("is_new", F.lit(False)).unionByName(
            batch.where(F.col("ingested_at") >= self._complete_until(before)).withColumn("is_new", F.lit(True)))
        # Of repeated rows the first counts.
        reports = landed(earliest_per_key(rows.where(~is_fetch).drop(*FETCH), ["flight_id", "poll_id"], ["is_new", "ingested_at"]), "reports")
        fetches = landed(earliest_per_key(rows.where(is_fetch).drop(*REPORT), ["flight_id", "fetched_at"], ["is_new"]), "fetches")
        self.pairs(_pairs(reports, fetches), batch_id)

        def open_until(time: str, seconds: int) -> Column:
            return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000) >= self._complete_until(newest)

        clock = spark.createDataFrame([(n, kind) for kind, n in enumerate(newest)], "micros long, kind int").select(
            F.timestamp_micros("micros").alias("ingested_at"), F.when(F.col("kind") == 1, F.timestamp_micros("micros")).alias("fetched_at"))
        waiting = reports.where(open_until("reported_at", LATENESS_CUTOFF_S)).drop("is_new")
        for more in (fetches.where(open_until("fetched_at", APART_S + LATENESS_CUTOFF_S)).drop("is_new"), clock):
            waiting = waiting.unionByName(more, allowMissingColumns=True)
        self.state(waiting.select(*ROW.names), batch_id)


def start_matches(spark: SparkSession, reports_dir: str, fetches_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_trigger: int | None = 1, trigger: dict | None = None, disorder_s: int = DISORDER_S) -> StreamingQuery:
    """Pair reports within the lateness cut-off with fetches at most ten minutes
    before or after them. The slower stream decides what is forgotten."""
    reports = within_cutoff(feed_stream(spark, reports_dir, files_per_trigger)).select("flight_id", "ingested_at", *REPORT)
    fetches = feed_stream(spark, fetches_dir, files_per_trigger, schemas.FLIGHT_DETAILS).select(
        "flight_id", F.col("fetched_at").alias("ingested_at"), *FETCH)
    return (reports.unionByName(fetches, allowMissingColumns=True).writeStream.foreachBatch(_MatchBatch(out_dir, disorder_s))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or ALL_LANDED)).start())


def read_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changes(spark, out_dir).drop(BATCH_COLUMN)
