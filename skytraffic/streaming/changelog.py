"""Tables made of folders that are never rewritten, and a log that names them.

A stateful streaming aggregation in update mode emits, per micro-batch, the new
value of every key the batch touched. ``ChangeLogSink`` writes each micro-batch
to a new folder and then adds it to the log. A batch that stopped half-way is
not in the log, so readers don't see its folder; a batch that is in the log is
not written again. ``read_latest`` reads the table: for every key, the value
from the last batch that emitted it, which is the aggregate over everything
consumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from skytraffic.operators.latest import latest_per_key

BATCH_COLUMN = "batch_id"
BATCHES = f"{BATCH_COLUMN} long, folder string"


def read_log(spark: SparkSession, table_dir: str, schema: str) -> list[Row]:
    """The log's entries in order, one per folder; none before the first write."""
    try:
        return sorted(spark.read.schema(schema).parquet(f"{table_dir}/log").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def add_folder(rows: DataFrame, table_dir: str, folder: str, schema: str, entry: tuple) -> None:
    """Write rows to a new folder of the table, then log the folder."""
    rows.write.parquet(f"{table_dir}/{folder}")
    rows.sparkSession.createDataFrame([entry], schema).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")


class ChangeLogSink:
    """foreachBatch writer: one folder of ``<table_dir>/rows`` per micro-batch."""

    def __init__(self, table_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.table_dir = table_dir.rstrip("/")
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if any(entry[BATCH_COLUMN] == batch_id for entry in read_log(batch.sparkSession, self.table_dir, BATCHES)):
            return
        out = self.transform(batch) if self.transform else batch
        folder = f"rows/{BATCH_COLUMN}={batch_id}/attempt=a{uuid.uuid4().hex}"
        add_folder(out, self.table_dir, folder, BATCHES, (batch_id, folder))


def read_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """All emitted rows with the batch that emitted them."""
    folders = [f"{table_dir}/{entry.folder}" for entry in read_log(spark, table_dir, BATCHES)]
    return spark.read.option("basePath", f"{table_dir}/rows").parquet(*folders).drop("attempt")


def read_state(spark: SparkSession, table_dir: str, batch_id: int, schema: StructType) -> DataFrame:
    """What the last batch before this one wrote; no rows before the first."""
    before = [entry for entry in read_log(spark, table_dir, BATCHES) if entry[BATCH_COLUMN] < batch_id]
    if not before:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/{before[-1].folder}")


def read_latest(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the last batch that emitted it."""
    changes = read_changes(spark, table_dir)
    columns = [c for c in changes.columns if c != BATCH_COLUMN]
    latest = latest_per_key(changes.select(BATCH_COLUMN, *columns), list(keys), [BATCH_COLUMN])
    return latest.select(*columns)
