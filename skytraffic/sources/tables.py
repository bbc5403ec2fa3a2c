"""Typed access to the landed tables of one data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skytraffic.sources import schemas
from skytraffic.sources.files import read_geography_csv, read_registry_csv


class FlightSources:
    """Reads ``<data_dir>/<table>.parquet`` under declared schemas.

    The continent lookup and the airline registry may also be CSV files with a
    header (``<table>.csv``), and may lie in a folder of their own.

    Every reader is lazy: it only builds a scan, so filters and column
    selections of the calling query reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lookup_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.lookup_dir = (lookup_dir or data_dir).rstrip("/")

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    def _lookup(self, name: str, schema, read_csv) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.lookup_dir}/{name}.parquet")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return read_csv(self.spark, f"{self.lookup_dir}/{name}.csv")

    def flight_positions(self) -> DataFrame:
        return self._read("flight_positions", schemas.FLIGHT_POSITIONS)

    def feed_polls(self) -> DataFrame:
        return self._read("feed_polls", schemas.FEED_POLLS)

    def flight_details(self) -> DataFrame:
        return self._read("flight_details", schemas.FLIGHT_DETAILS).select(*schemas.DETAIL_COLUMNS)

    def flight_tracks(self) -> DataFrame:
        return self._read("flight_tracks", schemas.FLIGHT_TRACKS)

    def airports(self) -> DataFrame:
        return self._read("airports", schemas.AIRPORTS_RAW)

    def airlines(self) -> DataFrame:
        return self._read("airlines", schemas.AIRLINES_RAW)

    def airline_registry(self) -> DataFrame:
        return self._lookup("airline_registry", schemas.AIRLINE_REGISTRY_RAW, read_registry_csv)

    def country_continent(self) -> DataFrame:
        return self._lookup("country_continent", schemas.COUNTRY_CONTINENT, read_geography_csv)
