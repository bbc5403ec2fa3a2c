"""Readers for lookups that arrive as CSV or JSON files rather than Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.sources import schemas

# CSV readers: an unquoted empty field is NULL and a quoted empty field ("")
# is the empty string. Spark reads both as NULL when its null marker is the
# empty string, so the marker is set to a character that never occurs in text.
CSV_NULL_MARKER = "\u0000"
# Quotes inside a quoted value are doubled, and it may hold line breaks.
CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL_MARKER, "quote": '"', "escape": '"', "multiLine": True}


def read_geography_csv(spark: SparkSession, path: str) -> DataFrame:
    """Country-to-continent CSV with a header; quoted commas stay in one value."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    return df.select(F.col("continent").cast("string"), F.col("country").cast("string"))


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Airline registration CSV; columns are picked by header name, not position."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    cols = {c.lower(): c for c in df.columns}
    picked = []
    for name, kind in (("airline_id", "bigint"), ("Name", "string"), ("Alias", "string"),
                       ("IATA", "string"), ("ICAO", "string"), ("Callsign", "string"),
                       ("Country", "string"), ("Active", "string")):
        source = cols.get(name.lower())
        value = F.col(f"`{source}`") if source else F.lit(None)
        picked.append(value.try_cast(kind).alias(name) if kind != "string"
                      else value.cast(kind).alias(name))
    return df.select(*picked)


def read_airlines_json(spark: SparkSession, path: str) -> DataFrame:
    """Airline records as JSON lines with the feed's keys Name, Code, ICAO."""
    return spark.read.schema(schemas.AIRLINES_RAW).json(path)


def read_airports_json(spark: SparkSession, path: str) -> DataFrame:
    """Airport records as JSON lines; numbers and text numbers both land as text."""
    return spark.read.schema(schemas.AIRPORTS_RAW).option("primitivesAsString", True).json(path)
