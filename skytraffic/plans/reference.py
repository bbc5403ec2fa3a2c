"""Typed lookups: airports, airlines, registrations and the continent lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.functions.codes import known, present
from skytraffic.functions.numbers import parse_bounded, parse_decimal

# The six continents every per-continent analysis reports, in report order.
REPORTED_CONTINENTS = ("Europe", "Asia", "North America", "South America", "Africa", "Oceania")

# The airline registry's own marker of a missing value.
REGISTRY_NULL = "\\N"

# Country spellings of the continent lookup that differ from the airport
# feed's spelling, as (lookup spelling, feed spelling). Matching is exact.
COUNTRY_RECODES = (
    ("US", "United States"),
    ("Korea, South", "South Korea"),
    ("Russian Federation", "Russia"),
    ("CZ", "Czechia"),
    ("Bosnia and Herzegovina", "Bosnia And Herzegovina"),
    ("Congo, Democratic Republic of", "Democratic Republic Of The Congo"),
    ("Antigua and Barbuda", "Antigua And Barbuda"),
    ("Trinidad and Tobago", "Trinidad And Tobago"),
    ("Ivory Coast", "Cote D'ivoire (Ivory Coast)"),
    ("Burkina", "Burkina Faso"),
)

# Territories the feed reports as countries but the lookup lacks, as
# (continent, country) in the feed's spelling.
TERRITORIES = (
    ("Asia", "Hong Kong"), ("Asia", "Taiwan"), ("Asia", "Macao"),
    ("North America", "Puerto Rico"), ("North America", "Martinique"),
    ("North America", "Guadeloupe"), ("North America", "Turks And Caicos Islands"),
    ("North America", "Saint Vincent And The Grenadines"), ("North America", "Bermuda"),
    ("North America", "Greenland"),
    ("Oceania", "Guam"), ("Oceania", "New Caledonia"),
    ("Oceania", "Northern Mariana Islands"), ("Oceania", "French Polynesia"),
    ("Africa", "Reunion"), ("Africa", "Mayotte"),
    ("South America", "Curacao"), ("South America", "Aruba"), ("South America", "French Guiana"),
)


def load_airports(raw: DataFrame) -> DataFrame:
    """Airport list with coordinates and elevation as DOUBLE.

    Text that is not a plain decimal number, NaN, infinity and coordinates out
    of range become NULL. Elevation keeps its unconverted unit. One row per
    input row; codes and names are not trimmed.
    """
    return raw.select(
        "name", "iata", "icao",
        parse_bounded("lat", -90.0, 90.0).alias("lat"),
        parse_bounded("lon", -180.0, 180.0).alias("lon"),
        "country",
        parse_decimal("alt").alias("alt"),
    )


def load_airlines(raw: DataFrame) -> DataFrame:
    """Airline list with lower-case column names and unchanged values."""
    return raw.select(F.col("Name").alias("name"), F.col("Code").alias("code"),
                      F.col("ICAO").alias("icao"))


def load_airline_registry(raw: DataFrame) -> DataFrame:
    """Registrations with a usable ICAO code (not NULL, not 'N/A').

    '' and the registry's own '\\N' marker are kept as codes; a code with
    several registrations keeps every row.
    """
    return raw.where(known("ICAO")).select(
        "airline_id", F.col("ICAO").alias("icao"), F.col("Country").alias("country"),
        F.col("Active").alias("active"))


def conformed_geography(raw: DataFrame, recodes: Sequence[tuple[str, str]] = COUNTRY_RECODES,
                        territories: Sequence[tuple[str, str]] = TERRITORIES) -> DataFrame:
    """Recode the lookup's country spellings to the feed's and append territories.

    The recode is a literal map lookup evaluated in generated code; rows are
    neither dropped nor de-duplicated.
    """
    mapping = F.create_map(*[F.lit(v) for pair in recodes for v in pair])
    recoded = raw.select(
        "continent",
        F.coalesce(F.try_element_at(mapping, F.col("country")), F.col("country")).alias("country"))
    spark: SparkSession = raw.sparkSession
    # An inline table, so that the planner knows how small it is.
    rows = F.inline(F.array(*(F.struct(F.lit(c).alias("continent"), F.lit(n).alias("country"))
                              for c, n in territories)))
    extra = spark.range(1).select(rows)
    return recoded.unionByName(extra)


def airport_dimension(airports: DataFrame, geography: DataFrame) -> DataFrame:
    """Typed airports, each joined to every lookup row of its country.

    An airport with no match (or a NULL country) keeps one row with a NULL
    continent; a repeated lookup row repeats the airport.
    """
    geo = geography.select(F.col("country").alias("__geo_country"), "continent")
    joined = airports.join(geo, airports["country"] == geo["__geo_country"], "left")
    return joined.select("name", "iata", "icao", "lat", "lon", "country", "alt", "continent")


def country_mapping_suggestions(airports: DataFrame, geography: DataFrame) -> DataFrame:
    """For every airport country that the lookup lacks, the lookup country with
    the smallest edit distance in lower case (ties to the smaller name)."""
    listed = geography.where(F.col("country").isNotNull()).select("country").distinct()
    missing = airports.where(F.col("country").isNotNull()).join(listed, "country", "left_anti")
    counts = missing.groupBy("country").agg(F.count(F.lit(1)).alias("n_airports"))
    # The lookup has a row or two per country of the world, so it fits in a value.
    counts = counts.withColumn("__listed", listed.agg(F.collect_list("country")).scalar())
    nearest = F.array_min(F.transform("__listed", lambda name: F.struct(
        F.levenshtein(F.lower(name), F.lower("country")).alias("distance"), name.alias("name"))))
    return counts.select("country", "n_airports", nearest["name"].alias("suggested_country"),
                         nearest["distance"].alias("edit_distance"))


def reported(col: str = "continent", continents: Sequence[str] = REPORTED_CONTINENTS):
    """Predicate: the continent is one of the reported ones."""
    return F.col(col).isin(list(continents))


def continents_frame(spark: SparkSession, continents: Sequence[str] = REPORTED_CONTINENTS) -> DataFrame:
    """The reported continents as a table (continent, position)."""
    return spark.createDataFrame([(c, i) for i, c in enumerate(continents)],
                                 "continent string, position int")


def airline_dimension(airlines: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per airline code of either raw list, so that flights joined with
    it never multiply.

    The name is the smallest listed one, or else that of the registration. The
    registration is the code's active one with the smallest id, or else any
    with the smallest id. The registry's null marker is no code.
    """
    def coded(rows: DataFrame) -> DataFrame:
        return rows.where(present("ICAO") & (F.col("ICAO") != REGISTRY_NULL)).groupBy(F.col("ICAO").alias("icao"))

    listed = coded(airlines).agg(F.min("Name").alias("listed_name"))
    inactive = ~F.col("Active").eqNullSafe(F.lit("Y"))
    registered = coded(registry).agg(F.count("*").alias("n"), F.min(F.struct(
        inactive.alias("inactive"), "airline_id", "Name", "Country", "Active")).alias("own"))
    is_listed = F.col("listed_name").isNotNull()
    return listed.join(registered, "icao", "full").select(
        "icao", F.coalesce("listed_name", "own.Name").alias("name"), F.col("own.Country").alias("country"),
        F.col("own.Active").alias("active"), is_listed.alias("listed"), F.coalesce("n", F.lit(0)).alias("n_registrations"))
