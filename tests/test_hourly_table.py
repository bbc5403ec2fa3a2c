"""The table of observations by hour: which files a batch rewrites, and joins
that don't move its rows."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skytraffic.operators.spans import time_spans
from skytraffic.session import run_folder
from skytraffic.sources import FlightSources, schemas
from skytraffic.streaming import hourly_table
from skytraffic.streaming.ingest import clean_observations, split_valid

from compare import bag, spark_rows

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def report(flight_id, poll_id, minutes, late=0, latitude=1.0):
    """A made-up report, delivered `late` minutes after it was made."""
    at = NOON + dt.timedelta(minutes=minutes)
    row = dict.fromkeys(schemas.POSITION_COLUMNS) | {
        "flight_id": flight_id, "poll_id": poll_id, "latitude": latitude, "longitude": 2.0,
        "reported_at": at, "ingested_at": at + dt.timedelta(minutes=late)}
    return tuple(row[c] for c in schemas.POSITION_COLUMNS)


def files(folder):
    found = {}
    for path in glob.glob(f"{folder}/hour=*/*.parquet"):
        found.setdefault(int(path.split("hour=")[1].split("/")[0]), set()).add(os.path.basename(path))
    return found


def test_batch_rewrites_only_hours_with_something_new(spark):
    folder, table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table", "observations_rewrite"
    hourly_table.create_table(spark, table, folder)

    def deliver(*rows):
        hourly_table.add_batch(spark.createDataFrame(list(rows), schemas.FLIGHT_POSITIONS), table)
        kept = hourly_table.read_table(spark, table).select("flight_id", "poll_id", "latitude", "hour_start").collect()
        return files(folder), sorted((r.flight_id, r.poll_id, r.latitude, r.hour_start.astimezone(dt.timezone.utc).hour) for r in kept)

    noon = int(NOON.timestamp()) // 3600
    first = [report("a", 1, 5), report("b", 1, 59), report("a", 2, 60), report("", 1, 5), report("c", 1, 5, latitude=91.0)]
    before, rows = deliver(*first)
    assert set(before) == {noon, noon + 1} and rows == [("a", 1, 1.0, 12), ("a", 2, 1.0, 13), ("b", 1, 1.0, 12)]
    assert deliver(*first) == (before, rows)
    # A late report of noon, and another version of a stored one that claims another hour.
    after, more = deliver(report("c", 1, 30, late=90), report("a", 1, 125, latitude=7.0))
    assert after[noon + 1] == before[noon + 1] and after[noon] != before[noon] and set(after) == set(before)
    assert more == sorted([*rows, ("c", 1, 1.0, 12)])
    assert deliver() == (after, more) == deliver(report(None, None, 5))


def test_feed_can_be_delivered_again(spark, data_root):
    positions = FlightSources(spark, os.path.join(data_root, "odd")).flight_positions()
    hours = time_spans(positions, "ingested_at", hourly_table.HOUR_S)[-4:]
    positions = positions.where(F.col("ingested_at") >= F.timestamp_seconds(F.lit(hours[0] * hourly_table.HOUR_S)))
    folder, table, seen = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table", "observations_again", []
    hourly_table.create_table(spark, table, folder)
    want = bag(spark_rows(clean_observations(split_valid(positions)[0])))
    for _ in range(2):
        hourly_table.add_by_hour(positions, table)
        assert bag(spark_rows(hourly_table.read_table(spark, table).drop("hour_start"))) == want and want
        seen.append(files(folder))
    assert seen[0] == seen[1] and max(map(len, seen[0].values())) <= hourly_table.BUCKETS


def test_stored_rows_are_joined_where_they_lie(spark):
    table = "observations_joined"
    hourly_table.create_table(spark, table, run_folder(spark, "joined"))
    stored = spark.table(table)
    pairs = stored.hint("merge").join(stored.select(*hourly_table.KEY, "altitude"), list(hourly_table.KEY))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_only_the_batch_is_shuffled(spark):
    folder, table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table", "observations_shuffled"
    hourly_table.create_table(spark, table, folder)
    plans, insert = [], DataFrameWriter.insertInto

    def spy(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return insert(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "insertInto", spy)
        for poll in (1, 2):
            hourly_table.add_batch(spark.createDataFrame([report("a", poll, poll)], schemas.FLIGHT_POSITIONS), table)
    # The rows of the batch are dealt into buckets before they are cached.
    assert len(plans) == 2 and all("Exchange" not in plan.split("InMemoryTableScan")[0] for plan in plans)
