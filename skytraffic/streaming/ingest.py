"""Landing raw feed observations as a clean, typed table.

Validation is shared by the batch job and the stream: a row is valid when it
has a flight id ('' is missing), a report time, a poll id and a position
inside the coordinate ranges. Invalid rows go to a quarantine table with the
reason; valid rows collapse to one per (flight_id, poll_id), the first
delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.functions.numbers import valid_latitude, valid_longitude
from skytraffic.plans.snapshot import observations
from skytraffic.sources import schemas


def rejection_reason() -> Column:
    """Why a landed row is invalid, or NULL when it is valid."""
    fid = F.col("flight_id")
    return (F.when(fid.isNull() | (fid == F.lit("")), F.lit("missing flight_id"))
            .when(F.col("reported_at").isNull(), F.lit("missing reported_at"))
            .when(F.col("poll_id").isNull(), F.lit("missing poll_id"))
            .when(~valid_latitude("latitude"), F.lit("invalid latitude"))
            .when(~valid_longitude("longitude"), F.lit("invalid longitude")))


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = rows.withColumn("reason", rejection_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return valid, tagged.where(F.col("reason").isNotNull())


def clean_observations(valid: DataFrame) -> DataFrame:
    """One row per (flight_id, poll_id): the smallest ingested_at."""
    return observations(valid).select(*schemas.POSITION_COLUMNS)


def ingest_positions(spark: SparkSession, source: str, clean_path: str,
                     quarantine_path: str) -> DataFrame:
    """Read landed feed files under the declared schema, quarantine invalid
    rows, collapse copies and redeliveries, and write the clean table.

    Neither output folder may exist yet. Returns the clean table as written.
    """
    rows = spark.read.schema(schemas.FLIGHT_POSITIONS).parquet(source)
    valid, rejected = split_valid(rows)
    rejected.write.parquet(quarantine_path)
    clean_observations(valid).write.parquet(clean_path)
    return spark.read.schema(schemas.FLIGHT_POSITIONS).parquet(clean_path)
