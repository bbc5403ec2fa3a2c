"""Clean observations in a table that is split by the hour of their report.

Each hour is a partition, cut into buckets by flight and poll. A batch is dealt
into the same buckets once and then compared and united with the stored rows
where they lie, so these are never shuffled. It is compared with the stored keys
of its own polls only, and rewrites the hours for which it brings something new.
A batch that stopped half-way is delivered again and adds what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.operators.spans import time_spans, within_span
from skytraffic.sources import schemas
from skytraffic.streaming.ingest import clean_observations, split_valid

KEY = ("flight_id", "poll_id")
HOUR_S = 3600
# Files of one hour. A task sorts one bucket of all hours that a batch touches, so
# choose it so that a file of a full hour has some 20 MB.
BUCKETS = 24


def create_table(spark: SparkSession, table: str, folder: str, buckets: int = BUCKETS) -> None:
    """Create the empty table in a folder that all executors share. Its partition
    column counts hours since 1970 in UTC, whatever the session's time zone."""
    empty = spark.createDataFrame([], schemas.FLIGHT_POSITIONS).withColumn("hour", F.lit(0).cast("bigint"))
    (empty.write.partitionBy("hour").bucketBy(buckets, *KEY).option("path", folder).option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic").saveAsTable(table))


def add_batch(rows: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Add the valid observations that the table doesn't hold yet. Stored rows
    stay, and so do hours without a new observation."""
    key, stored = list(KEY), rows.sparkSession.table(table)
    hour = F.floor(F.unix_seconds("reported_at") / HOUR_S).alias("hour")
    valid, _ = split_valid(rows)
    batch = clean_observations(valid.repartition(buckets, *key)).select("*", hour).persist()
    first, last = batch.agg(F.min("poll_id"), F.max("poll_id")).first()
    # The hash table of each join holds rows of the batch, however large the table is.
    known = (stored.where(F.col("poll_id").between(first, last)).select(*key)
             .join(batch.select(*key).hint("shuffle_hash"), key, "left_semi").persist())
    new = batch.join(known.hint("shuffle_hash"), key, "left_anti")
    hours = [row.hour for row in new.select("hour").distinct().collect()]
    if hours:
        _united(stored.where(F.col("hour").isin(hours)), new).write.insertInto(table, overwrite=True)
    known.unpersist()
    batch.unpersist()


def _united(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new rows, which have no key in common. A union would lose the
    buckets; an outer join keeps them."""
    old, added = stored.alias("old"), new.hint("shuffle_hash").alias("added")
    match = [F.col(f"old.{c}") == F.col(f"added.{c}") for c in KEY]
    is_old = F.col("old.flight_id").isNotNull()
    return old.join(added, match, "full").select(
        *(F.when(is_old, F.col(f"old.{c}")).otherwise(F.col(f"added.{c}")).alias(c) for c in stored.columns))


def add_by_hour(rows: DataFrame, table: str) -> None:
    """Add a whole feed as it was delivered, one hour of `ingested_at` after the other."""
    for span in time_spans(rows, "ingested_at", HOUR_S):
        add_batch(rows.where(within_span("ingested_at", span, HOUR_S)), table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """All observations with the first instant of their hour."""
    start = F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour_start")
    return spark.table(table).select(start, *schemas.POSITION_COLUMNS)
