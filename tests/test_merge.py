"""Merging batches into a current-state table: any order, stops, replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skytraffic import jobs
from skytraffic.operators.spans import time_spans
from skytraffic.plans.snapshot import CURRENT_ORDER, active_flights
from skytraffic.sources import FlightSources, schemas
from skytraffic.streaming import merge
from skytraffic.streaming.changelog import read_log

from compare import bag, spark_rows


def _table():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"


def test_batches_in_any_order(spark, data_root):
    positions = FlightSources(spark, os.path.join(data_root, "odd")).flight_positions()
    want = bag(spark_rows(active_flights(positions).select(*schemas.POSITION_COLUMNS)))
    part = F.crc32(F.concat_ws("|", "flight_id", "poll_id", "ingested_at")) % 3
    table = _table()
    for batch in (2, 0, 1):
        merge.merge_batch(positions.where(part == batch), table, str(batch), ["flight_id"], CURRENT_ORDER)
    # A replay is skipped; rows that only tie with the stored ones change nothing.
    merge.merge_batch(positions.where("false"), table, "0", ["flight_id"], CURRENT_ORDER)
    merge.merge_batch(positions.withColumn("latitude", F.lit(0.0)), table, "3", ["flight_id"], CURRENT_ORDER)
    assert bag(spark_rows(merge.read_merged(spark, table).select(*schemas.POSITION_COLUMNS))) == want
    assert [entry.batch for entry in read_log(spark, table, merge.LOG)] == ["2", "0", "1", "3"]


@pytest.mark.parametrize("job, source, time", [(jobs.merge_flight_state, "flight_positions", "ingested_at"),
                                               (jobs.merge_flight_details, "flight_details", "fetched_at")])
def test_stopped_merge_goes_on_with_the_next_batch(spark, data_root, monkeypatch, job, source, time):
    folder, table, merged = os.path.join(data_root, "odd"), _table(), []
    want = bag(spark_rows(job(spark, folder)))
    whole = merge.add_folder

    def stop_at_third(*arguments):
        if len(merged) == 2:
            arguments[0].limit(5).write.parquet(f"{table}/{arguments[2]}")  # stops before the log is written
            raise InterruptedError
        merged.append(arguments[-1][1])
        whole(*arguments)

    monkeypatch.setattr(merge, "add_folder", stop_at_third)
    with pytest.raises(InterruptedError):
        job(spark, folder, table)
    monkeypatch.setattr(merge, "add_folder", lambda *arguments: (merged.append(arguments[-1][1]), whole(*arguments)))
    for _ in range(2):  # the second run finds nothing left to merge
        assert bag(spark_rows(job(spark, folder, table))) == want
    spans = [f"{time}-{span}" for span in time_spans(getattr(FlightSources(spark, folder), source)(), time, merge.BATCH_SPAN_S)]
    assert merged == spans and len(spans) > 2
