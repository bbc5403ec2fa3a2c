"""Take-offs and landings, reported while the feed is still arriving.

Reports of a flight come late and out of order, so a change of its on-ground
flag may turn out to be none. The stream keeps each flight's reports until no
row within the lateness cut-off can come before them any more. Then their order
is settled and their events are emitted, once. The waiting reports are a table
that every micro-batch joins with its rows and writes anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytraffic.operators.latest import earliest_per_key, latest_per_key
from skytraffic.plans.tracks import ground_changes
from skytraffic.session import landed
from skytraffic.sources import schemas
from skytraffic.streaming.changelog import BATCH_COLUMN, ChangeLogSink, read_changes, read_state
from skytraffic.streaming.feed import ALL_LANDED, DISORDER_S, LATENESS_CUTOFF_S, feed_stream, within_cutoff

REPORT = ["flight_id", "poll_id", "reported_at", "ingested_at", "on_ground", "latitude", "longitude"]


class _EventBatch:
    """Adds a batch's reports to the waiting ones, writes the events that are
    certain now and keeps what later ones depend on: the reports that aren't
    settled, each flight's last settled one, and the time up to which rows landed."""

    def __init__(self, out_dir: str, disorder_s: int):
        self.events, self.state = ChangeLogSink(out_dir), ChangeLogSink(f"{out_dir}/waiting")
        self.disorder_s = disorder_s

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        schema = StructType([schemas.FLIGHT_POSITIONS[c] for c in REPORT])
        stored = read_state(batch.sparkSession, self.state.table_dir, batch_id, schema)
        before, newest = (rows.agg(F.max(F.unix_micros("ingested_at"))).first()[0] or 0 for rows in (stored, batch))
        newest = max(before, newest)
        # Rows to come land after this; those within the cut-off are reported after `settled`.
        in_order = F.col("ingested_at") >= F.timestamp_micros(F.lit(before - self.disorder_s * 1_000_000))
        rows = stored.where(F.col("flight_id").isNotNull()).unionByName(within_cutoff(batch).where(in_order))
        reports = landed(earliest_per_key(rows, ["flight_id", "poll_id"], ["ingested_at"]), "reports")
        settled = F.col("reported_at") < F.timestamp_micros(F.lit(newest - (self.disorder_s + LATENESS_CUTOFF_S) * 1_000_000))
        self.events(ground_changes(reports.where(settled)), batch_id)
        last = latest_per_key(reports.where(settled & F.col("on_ground").isNotNull()), ["flight_id"], ["reported_at", "poll_id"])
        clock = batch.sparkSession.range(1).select(*(
            (F.timestamp_micros(F.lit(newest)) if c == "ingested_at" else F.lit(None)).cast(schema[c].dataType).alias(c) for c in REPORT))
        self.state(reports.where(~settled).unionByName(last).unionByName(clock), batch_id)


def start_events(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_trigger: int | None = 1, trigger: dict | None = None, disorder_s: int = DISORDER_S) -> StreamingQuery:
    """Emit take-offs and landings of rows within the lateness cut-off.

    An event comes once the feed is past its report by the cut-off and the time
    that files may land out of order. A redelivery counts as the report that it
    repeats. The state holds the reports of these hours, and one per flight seen.
    """
    # Chosen here, because a batch is read with all columns of the stream, whatever its function uses.
    reports = feed_stream(spark, landing_dir, files_per_trigger).select(*REPORT)
    return (reports.writeStream.foreachBatch(_EventBatch(out_dir, disorder_s))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or ALL_LANDED)).start())


def end_feed(rows: DataFrame, landing_dir: str) -> None:
    """Land the sign that the feed has ended, which settles all flights: a row
    without a flight, later than any report of `rows` can still be changed."""
    last = rows.agg(F.max(F.greatest(F.unix_seconds("ingested_at"), F.unix_seconds("reported_at"))).alias("last"))
    after = F.timestamp_seconds(F.coalesce("last", F.lit(0)) + LATENESS_CUTOFF_S + 86400)
    last.select(*((after if field.name == "ingested_at" else F.lit(None)).cast(field.dataType).alias(field.name)
                  for field in schemas.FLIGHT_POSITIONS)).write.mode("append").parquet(landing_dir)


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changes(spark, out_dir).drop(BATCH_COLUMN)
