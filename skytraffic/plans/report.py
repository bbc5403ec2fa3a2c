"""The traffic report: the answers of the ten traffic analyses in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.plans import routes, traffic

REPORT_COLUMNS = ("question", "scope", "rank", "subject", "value")


def _rows(df: DataFrame, question: str, scope, subject, value, rank=None) -> DataFrame:
    def col(x):
        return F.col(x) if isinstance(x, str) else x
    return df.select(
        F.lit(question).alias("question"),
        col(scope).cast("string").alias("scope"),
        (col(rank) if rank is not None else F.lit(1)).cast("bigint").alias("rank"),
        (col(subject) if subject is not None else F.lit(None)).cast("string").alias("subject"),
        col(value).cast("double").alias("value"))


def traffic_report(flights: DataFrame, airports: DataFrame, dim: DataFrame, airlines: DataFrame,
                   registry: DataFrame) -> DataFrame:
    """Union of the ten answers as (question, scope, rank, subject, value).

    ``flights`` should be a materialized snapshot (see the report job), so the
    ten analyses read it instead of rebuilding it ten times.
    """
    world = F.lit("world")
    parts = [
        _rows(traffic.busiest_airline(flights, airlines), "Q1", world, "airline_icao", "n_flights"),
        _rows(traffic.regional_airline_leaders(flights, dim, airlines), "Q2", "continent",
              "airline_icao", "n_flights"),
        _rows(routes.longest_route(flights, airports), "Q3", world, "callsign", "distance_m"),
        _rows(routes.mean_distance_by_continent(flights, airports, dim), "Q4", "continent", None,
              "avg_distance_m"),
        _rows(traffic.top_manufacturer(flights), "Q5.1", world, "manufacturer", "n_flights"),
        _rows(traffic.top_model_by_continent(flights, dim), "Q5.2", "continent", "aircraft_code",
              "n_flights"),
        _rows(traffic.top_model_country_pairs(flights, airlines, registry), "Q6", "country",
              "aircraft_code", "n_flights", rank="rank"),
        _rows(traffic.top_destination_by_continent(flights, dim), "Q7.1", "continent",
              "airport_name", "n_flights"),
        _rows(traffic.airport_imbalance_extremes(flights, airports), "Q7.2", "extreme", "iata",
              "net_inbound"),
        _rows(traffic.mean_speed_by_continent(flights, dim), "Q8", "continent", None,
              "avg_ground_speed"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
