"""Structured Streaming jobs over landed feed files.

Every job reads the landing folder as a file stream under the declared
schema, keeps its progress in a checkpoint folder and writes through an
idempotent sink, so a job stopped at any point and started again with the
same checkpoint neither loses nor repeats output. By default a job ends when it
has consumed all landed files; pass another ``trigger``, such as
``{"processingTime": "1 minute"}``, to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytraffic.functions.codes import EMERGENCY_SQUAWKS, known, present
from skytraffic.functions.timeutil import exact_seconds_between
from skytraffic.operators.latest import latest_per_key
from skytraffic.operators.sequence import hour_bucket, with_latest_mark, with_previous
from skytraffic.operators.spans import time_spans, within_span
from skytraffic.plans.reference import REPORTED_CONTINENTS, reported
from skytraffic.plans.snapshot import CURRENT_ORDER
from skytraffic.sources import schemas
from skytraffic.streaming.changelog import BATCH_COLUMN, ChangeLogSink, read_changes, read_latest
from skytraffic.streaming.ingest import clean_observations, split_valid

# Rows landing more than this long after their report are too late for the
# windowed streams and are ignored by them.
LATENESS_CUTOFF_S = 2 * 3600
# How far files may land out of order where a stream settles results early.
DISORDER_S = 10 * 60
# How long a windowed stream remembers a flight in a window, by the time rows
# land: the window and the lateness cut-off take three hours, the rest is a
# margin for files landing out of order. The clocks of reports play no part, so
# a wrong one cannot make other rows late.
WATERMARK = "6 hours"
ALL_LANDED = {"availableNow": True}
# Files that one micro-batch reads when a stream catches up with a whole table.
# Each batch has fixed costs, so their number follows the size of the input and not its files.
CATCH_UP_BYTES = str(512 * 2**20)
# Span of ingested_at that lands at once when a whole table is fed to a stream.
LANDING_SPAN_S = 12 * 3600
# A new airframe session starts only after a silence longer than thirty minutes.
SESSION_SILENCE_S = 30 * 60


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | str | None = 1,
                schema: StructType = schemas.FLIGHT_POSITIONS) -> DataFrame:
    """The landing folder as a stream of rows, oldest files first. A micro-batch
    reads a number of files or, given as text, of bytes; None reads all that has
    landed in one micro-batch."""
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        limit = "maxBytesPerTrigger" if isinstance(files_per_trigger, str) else "maxFilesPerTrigger"
        stream = stream.option(limit, files_per_trigger)
    return stream.parquet(landing_dir)


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an availableNow query to consume what has landed."""
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()


def within_cutoff(rows: DataFrame) -> DataFrame:
    return rows.where(exact_seconds_between("ingested_at", "reported_at") <= LATENESS_CUTOFF_S)


def consume_in_order(tables: Sequence[tuple[DataFrame, str, str]], start: Callable[[], StreamingQuery],
                     span_s: int = LANDING_SPAN_S) -> None:
    """Feed tables to a stream in the order of time.

    Each table comes with its column of time and its landing folder. The rows of
    one span of time land, the stream consumes them and stops, and then the next
    span lands. The order doesn't depend on names or dates of files, and every span
    is one restart of the stream. `start` starts it on the landing folders, to
    read all that has landed in one micro-batch.
    """
    for span in sorted({span for rows, time, _ in tables for span in time_spans(rows, time, span_s)}):
        for rows, time, landing_dir in tables:
            rows.where(within_span(time, span, span_s)).write.mode("append").parquet(landing_dir)
        run(start())


# --- clean observations --------------------------------------------------------------

class _IngestBatch:
    """Per micro-batch: quarantine invalid rows, keep the first delivery of
    each (flight_id, poll_id) of the batch."""

    def __init__(self, clean_dir: str, quarantine_dir: str):
        self.clean = ChangeLogSink(clean_dir)
        self.quarantine = ChangeLogSink(quarantine_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        valid, rejected = split_valid(batch)
        self.quarantine(rejected, batch_id)
        self.clean(clean_observations(valid), batch_id)


def start_ingest(spark: SparkSession, landing_dir: str, clean_dir: str, quarantine_dir: str,
                 checkpoint_dir: str, files_per_trigger: int | str | None = 1, trigger: dict | None = None) -> StreamingQuery:
    """Continuously land valid observations and quarantine invalid ones."""
    rows = feed_stream(spark, landing_dir, files_per_trigger)
    return (rows.writeStream.foreachBatch(_IngestBatch(clean_dir, quarantine_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or ALL_LANDED)).start())


def read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean table: first delivery of every (flight_id, poll_id) over all
    batches (a later redelivery in a later batch loses to it)."""
    changes = read_changes(spark, clean_dir).drop(BATCH_COLUMN)
    return clean_observations(changes)


# --- current state of every flight -------------------------------------------------------

def start_active_flights(spark: SparkSession, landing_dir: str, state_dir: str,
                         checkpoint_dir: str, files_per_trigger: int | str | None = 1, trigger: dict | None = None) -> StreamingQuery:
    """Keyed state per flight: its row with the greatest (reported_at,
    ingested_at, poll_id); the flights a micro-batch updates are upserted into
    the current-state table as that batch's folder.

    The state holds one row per flight seen; for long-running feeds the
    RocksDB state store keeps it off the executors' heap.
    """
    rows = feed_stream(spark, landing_dir, files_per_trigger)
    payload = [c for c in schemas.POSITION_COLUMNS if c != "flight_id" and c not in CURRENT_ORDER]
    latest = rows.groupBy("flight_id").agg(
        F.max(F.struct(*CURRENT_ORDER, *payload)).alias("r"))
    flat = latest.select("flight_id", *[F.col(f"r.{c}").alias(c) for c in schemas.POSITION_COLUMNS
                                        if c != "flight_id"])
    return (flat.writeStream.outputMode("update").foreachBatch(ChangeLogSink(state_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or ALL_LANDED)).start())


def read_active_flights(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-state table: per flight, the greatest row by (reported_at,
    ingested_at, poll_id) among the upserted ones, which is the last one
    upserted, and stays right even if state were ever rebuilt from less."""
    rows = read_changes(spark, state_dir).select(*schemas.POSITION_COLUMNS)
    return latest_per_key(rows, ["flight_id"], CURRENT_ORDER)


# --- windowed counts ---------------------------------------------------------------------

def _start_distinct_counts(rows: DataFrame, keys: list[str], out_dir: str, checkpoint_dir: str,
                           trigger: dict | None) -> StreamingQuery:
    """Count each flight once per group: a batch writes how many flights it saw
    first, and the sum over all batches is the group's count."""
    new = rows.dropDuplicatesWithinWatermark([*keys, "flight_id"])
    sink = ChangeLogSink(out_dir, lambda batch: batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_new")))
    return (new.writeStream.outputMode("append").foreachBatch(sink)
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or ALL_LANDED)).start())


def start_hourly_airline_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                files_per_trigger: int | str | None = 1, trigger: dict | None = None) -> StreamingQuery:
    """Distinct flights per tumbling UTC hour of report time and airline."""
    rows = within_cutoff(feed_stream(spark, landing_dir, files_per_trigger)).where(known("airline_icao"))
    keyed = rows.withWatermark("ingested_at", WATERMARK).select(
        F.window("reported_at", "1 hour")["start"].alias("window_start"), "airline_icao", "flight_id", "ingested_at")
    return _start_distinct_counts(keyed, ["window_start", "airline_icao"], out_dir, checkpoint_dir, trigger)


def read_hourly_airline_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changes(spark, out_dir).groupBy("window_start", "airline_icao").agg(F.sum("n_new").alias("n_flights"))


def start_airborne_by_continent(spark: SparkSession, landing_dir: str, dim: DataFrame, out_dir: str,
                                checkpoint_dir: str, files_per_trigger: int | str | None = 1, trigger: dict | None = None,
                                continents=REPORTED_CONTINENTS) -> StreamingQuery:
    """Distinct airborne flights per origin continent over one-hour windows
    sliding every fifteen minutes; the stream is joined to the static
    airport dimension."""
    rows = within_cutoff(feed_stream(spark, landing_dir, files_per_trigger)).where(
        (F.col("on_ground") == 0) & known("origin_airport_iata"))
    origin = dim.where(reported("continent", continents)).select(
        F.col("iata").alias("origin_airport_iata"), "continent").distinct()
    keyed = rows.withWatermark("ingested_at", WATERMARK).join(origin, "origin_airport_iata").select(
        F.window("reported_at", "1 hour", "15 minutes").alias("window"), "continent", "flight_id", "ingested_at")
    keyed = keyed.select(F.col("window.start").alias("window_start"), "continent", "flight_id", "ingested_at")
    return _start_distinct_counts(keyed, ["window_start", "continent"], out_dir, checkpoint_dir, trigger)


def read_airborne_by_continent(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changes(spark, out_dir).groupBy("window_start", "continent").agg(F.sum("n_new").alias("n_airborne"))


# --- emergencies -------------------------------------------------------------------------

class _AlertBatch:
    """Writes the alerts that the table doesn't hold yet: new pairs, and pairs
    of which an earlier report has arrived late."""

    def __init__(self, out_dir: str):
        self.sink = ChangeLogSink(out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            written = read_changes(batch.sparkSession, self.sink.table_dir).where(F.col(BATCH_COLUMN) < batch_id)
            batch = batch.join(written, batch.columns, "left_anti")
        self.sink(batch, batch_id)


def start_emergency_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_trigger: int | str | None = 1, trigger: dict | None = None,
                           codes=EMERGENCY_SQUAWKS) -> StreamingQuery:
    """Per (flight, emergency code): the earliest report and its poll, written
    once, in the batch that first sees the pair."""
    rows = feed_stream(spark, landing_dir, files_per_trigger).where(F.col("squawk").isin(list(codes)))
    first = rows.groupBy("flight_id", "squawk").agg(F.min(F.struct("reported_at", "poll_id")).alias("f"))
    out = first.select("flight_id", "squawk", F.col("f.reported_at").alias("first_at"),
                       F.col("f.poll_id").alias("poll_id"))
    return (out.writeStream.outputMode("update").foreachBatch(_AlertBatch(out_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or ALL_LANDED)).start())


def read_emergency_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["flight_id", "squawk"]).select(
        "flight_id", "squawk", "first_at", "poll_id")


# --- airframe sessions -------------------------------------------------------------------

class _SessionBatch:
    """Joins a batch's sessions with the stored ones of the same airframes and
    writes all sessions of every airframe that the batch touches."""

    def __init__(self, out_dir: str):
        self.sink = ChangeLogSink(out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sessions = airframe_sessions(batch)
        if batch_id:
            stored = _stored_sessions(batch.sparkSession, self.sink.table_dir, batch_id)
            touched = batch.select("icao_24bit").distinct()
            sessions = join_sessions(sessions.unionByName(stored.join(touched, "icao_24bit", "left_semi")))
        self.sink(sessions, batch_id)


def start_aircraft_sessions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            files_per_trigger: int | str | None = 1, trigger: dict | None = None) -> StreamingQuery:
    """Activity sessions per airframe, from rows within the lateness cut-off
    that have a usable airframe address."""
    rows = within_cutoff(feed_stream(spark, landing_dir, files_per_trigger)).where(present("icao_24bit"))
    kept = rows.select("icao_24bit", "flight_id", "reported_at")
    return (kept.writeStream.foreachBatch(_SessionBatch(out_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or ALL_LANDED)).start())


def _stored_sessions(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Every airframe's sessions as the last batch that touched it wrote them."""
    rows = read_changes(spark, out_dir)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    last = rows.groupBy("icao_24bit").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(last, ["icao_24bit", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def join_sessions(sessions: DataFrame, silence_s: int = SESSION_SILENCE_S) -> DataFrame:
    """Unite an airframe's sessions that lie no more than a silence apart."""
    order = Window.partitionBy("icao_24bit").orderBy("session_start", "session_end")
    until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = until.isNull() | (exact_seconds_between("session_start", until) > silence_s)
    numbered = sessions.withColumn("__new", apart.cast("int")).withColumn("__session", F.sum("__new").over(order))
    return numbered.groupBy("icao_24bit", "__session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows"),
        F.array_distinct(F.flatten(F.collect_list("flights"))).alias("flights")).drop("__session")


def airframe_sessions(rows: DataFrame, silence_s: int = SESSION_SILENCE_S) -> DataFrame:
    """Activity sessions per airframe: a silence longer than ``silence_s``
    between consecutive reports starts a new session.

    Gaps and islands rather than ``session_window``: the latter shuffles every
    row of an airframe to one task before merging, while here a report is a
    session start when the airframe's previous report is older than the
    silence, each report takes the latest start at or before it, and the
    sessions are an aggregation keyed by (airframe, start), reduced map-side.
    Both sequence steps split an airframe by hour.
    """
    key, hour = ["icao_24bit"], hour_bucket("reported_at")
    prev = with_previous(rows, key, ["reported_at"], hour, ["reported_at"])
    silence = F.unix_micros(F.col("reported_at")) - F.unix_micros(F.col("prev_reported_at"))
    start = F.col("prev_reported_at").isNull() | (silence > F.lit(silence_s * 1_000_000))
    tagged = with_latest_mark(prev, key, "reported_at", hour, start, "session_start")
    return tagged.groupBy("icao_24bit", "session_start").agg(
        F.max("reported_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set("flight_id").alias("flights"))


def read_aircraft_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _stored_sessions(spark, out_dir).select(
        "icao_24bit", "session_start", "session_end", "n_rows", F.size("flights").cast("bigint").alias("n_flights"))
