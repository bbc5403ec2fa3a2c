"""Upserting batches of observations into a table keyed by flight.

Each merge unites the table with one batch, keeps the greatest row per key and
writes the result to a new folder, which then is the table. A log names the
batches that the table holds and its folder. A merge that stopped half-way isn't
in the log and is done again; a batch that is in the log is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.operators.latest import latest_per_key
from skytraffic.operators.spans import time_spans, within_span
from skytraffic.streaming.changelog import add_folder, read_log

LOG = "version int, batch string, folder string"
# Span of time that makes up one batch when a whole table is merged.
BATCH_SPAN_S = 6 * 3600


def merge_batch(rows: DataFrame, table_dir: str, batch: str, key: Sequence[str], order: Sequence[str]) -> None:
    """Upsert one batch: per key, a row that is greater by ``order`` replaces
    the stored one; on a tie the stored row stays. Batches can come in any order."""
    done = read_log(rows.sparkSession, table_dir, LOG)
    if batch in {entry.batch for entry in done}:
        return
    merged = rows.withColumn("__stored", F.lit(False))
    if done:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{table_dir}/{done[-1].folder}")
        merged = merged.unionByName(stored.withColumn("__stored", F.lit(True)))
    folder = f"state-{uuid.uuid4().hex}"
    add_folder(latest_per_key(merged, key, [*order, "__stored"]).select(*rows.columns), table_dir, folder, LOG,
               (len(done) + 1, batch, folder))


def merge_table(rows: DataFrame, table_dir: str, key: Sequence[str], order: Sequence[str], time: str) -> None:
    """Upsert a whole table, one span of ``time`` after the other. Called again
    after a stop, or when later rows have landed, it goes on with the next span."""
    for span in time_spans(rows, time, BATCH_SPAN_S):
        merge_batch(rows.where(within_span(time, span, BATCH_SPAN_S)), table_dir, f"{time}-{span}", key, order)


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current state: one row per key."""
    return spark.read.parquet(f"{table_dir}/{read_log(spark, table_dir, LOG)[-1].folder}")
