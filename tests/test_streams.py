"""Streams over several micro-batches, stopped and started again half-way, give
the results of the reference SQL, and their tables repeat nothing."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from skytraffic import jobs
from skytraffic.plans.sql import reference_sql
from skytraffic.streaming import events, feed
from skytraffic.streaming.changelog import BATCHES, ChangeLogSink, read_changes, read_log

from compare import bag, duck, spark_rows

STREAMS = {
    "stream_hourly_airline_counts": (feed.start_hourly_airline_counts, feed.read_hourly_airline_counts),
    "stream_airborne_by_continent": (feed.start_airborne_by_continent, feed.read_airborne_by_continent),
    "stream_emergency_alerts": (feed.start_emergency_alerts, feed.read_emergency_alerts),
    "stream_aircraft_sessions": (feed.start_aircraft_sessions, feed.read_aircraft_sessions),
    "stream_active_flights": (feed.start_active_flights, feed.read_active_flights),
    "stream_flight_positions": (feed.start_ingest, feed.read_clean),
}


@pytest.fixture(scope="module")
def landed_files(spark, data_root):
    """The feed as four files in the order in which its rows were stored."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(os.path.join(data_root, "odd", "flight_positions.parquet"))
    bounds = rows.select(F.unix_seconds("ingested_at").alias("t")).approxQuantile("t", [0.25, 0.5, 0.75], 0)
    for i, (low, high) in enumerate(zip([-1, *bounds], [*bounds, 1e12])):
        second = F.unix_seconds("ingested_at")
        rows.where((second > low) & (second <= high)).coalesce(1).write.parquet(f"{folder}/{i}")
    return folder


def _start(start, spark, landing, root, dim):
    extra = [dim] if start is feed.start_airborne_by_continent else []
    tables = [f"{root}/out", f"{root}/quarantine"] if start is feed.start_ingest else [f"{root}/out"]
    feed.run(start(spark, f"{landing}/*", *extra, *tables, f"{root}/checkpoint"))


@pytest.mark.parametrize("name", ["stream_hourly_airline_counts", "stream_airborne_by_continent", "live_takeoffs_landings"])
def test_files_that_each_span_the_day_lose_no_rows(spark, data_root, name):
    source, folder = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in os.listdir(source):
        if table != "flight_positions.parquet":
            os.symlink(f"{source}/{table}", f"{folder}/{table}")
    rows = spark.read.parquet(f"{source}/flight_positions.parquet")
    rows.repartition(5, F.xxhash64("flight_id", "poll_id")).write.parquet(f"{folder}/flight_positions.parquet")
    for part in os.listdir(f"{folder}/flight_positions.parquet"):
        os.utime(f"{folder}/flight_positions.parquet/{part}", (1e9, 1e9))
    assert bag(spark_rows(getattr(jobs, name)(spark, folder))) == bag(duck(source).execute(reference_sql(name)).fetchall())


@pytest.mark.parametrize("name, folder", [("stream_emergency_alerts", "out"), ("stream_active_flights", "state"),
                                          ("stream_aircraft_sessions", "out"), ("stream_flight_positions", "clean")])
def test_number_of_batches_does_not_follow_the_number_of_files(spark, landed_files, monkeypatch, name, folder):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(jobs, "run_folder", lambda *_: f"{root}/job")
    monkeypatch.setattr(jobs, "_landed_files", lambda _: f"{landed_files}/*")
    getattr(jobs, name)(spark, root)
    assert len(read_log(spark, f"{root}/job/{folder}", BATCHES)) == 1


def test_events_come_early_and_once(spark, data_root, landed_files):
    root, emitted = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    os.makedirs(f"{root}/landing")

    def consume():
        feed.run(events.start_events(spark, f"{root}/landing/*", f"{root}/out", f"{root}/checkpoint", None))
        emitted.append(bag(spark_rows(events.read_events(spark, f"{root}/out"))))

    for part in "0123":
        os.symlink(f"{landed_files}/{part}", f"{root}/landing/{part}")
        consume()
    events.end_feed(spark.read.parquet(f"{landed_files}/*"), f"{root}/landing/end")
    consume()
    consume()  # nothing new
    assert all(not before - after for before, after in zip(emitted, emitted[1:]))
    assert 0 < emitted[1].total() < emitted[4].total() == len(emitted[4])
    assert emitted[5] == bag(duck(os.path.join(data_root, "odd")).execute(reference_sql("live_takeoffs_landings")).fetchall())


@pytest.mark.parametrize("name", ["live_takeoffs_landings", "stream_details_match"])
def test_stream_calls_no_python_per_flight(spark, data_root, monkeypatch, name):
    plans, run = [], feed.run

    def spy(query):
        run(query)
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(feed, "run", spy)
    getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert plans and not any("InPandas" in plan for plan in plans)


def test_events_read_only_the_columns_they_need(spark, landed_files, monkeypatch):
    root, columns, add = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], events._EventBatch.__call__
    monkeypatch.setattr(events._EventBatch, "__call__", lambda self, batch, batch_id: columns.append(batch.columns) or add(self, batch, batch_id))
    feed.run(events.start_events(spark, f"{landed_files}/0", f"{root}/out", f"{root}/checkpoint", None))
    assert columns == [events.REPORT]


def test_report_from_the_future_changes_no_other_count(spark, data_root, landed_files):
    rows = spark.read.parquet(f"{landed_files}/*")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made up for the test: one report whose clock is two days ahead, stored first.
    known = rows.where("airline_icao is not null and airline_icao <> 'N/A'").orderBy("ingested_at").limit(1)
    known.withColumns({"reported_at": F.col("reported_at") + dt.timedelta(days=2), "flight_id": F.lit("ffffffff")}) \
        .write.parquet(f"{root}/landing/future")
    for name in os.listdir(f"{root}/landing/future"):
        os.utime(f"{root}/landing/future/{name}", (time.time() - 3600,) * 2)
    for part in "0123":
        os.symlink(f"{landed_files}/{part}", f"{root}/landing/{part}")
    feed.run(feed.start_hourly_airline_counts(spark, f"{root}/landing/*", f"{root}/out", f"{root}/checkpoint"))
    got = bag(spark_rows(feed.read_hourly_airline_counts(spark, f"{root}/out")))
    want = bag(duck(os.path.join(data_root, "odd")).execute(reference_sql("stream_hourly_airline_counts")).fetchall())
    assert not want - got and sum((got - want).values()) == 1


def test_replayed_and_broken_batches_change_nothing(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    sink = ChangeLogSink(table)
    for batch_id in (0, 1, 1):
        sink(spark.range(3), batch_id)
    spark.range(7).write.parquet(f"{table}/rows/batch_id=2/attempt=broken")  # stopped before it was logged
    assert sorted(r.batch_id for r in read_changes(spark, table).collect()) == [0, 0, 0, 1, 1, 1]
    sink(spark.range(3), 2)
    assert read_changes(spark, table).count() == 9
