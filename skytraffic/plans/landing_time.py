"""Minutes until an airborne flight lands, from one report and the airport list.

The baseline divides the distance to the destination by the present speed. A
random forest learns by how much that is wrong, mostly because aircraft slow
down and descend; it is trained and applied by Spark, with no row leaving it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.geodesy import haversine_m
from skytraffic.functions.numbers import valid_latitude, valid_longitude
from skytraffic.functions.timeutil import exact_seconds_between
from skytraffic.operators.latest import latest_per_key
from skytraffic.plans.model import held_out
from skytraffic.plans.snapshot import observations
from skytraffic.plans.tracks import METRES_PER_NM, takeoff_landing_events

FEATURES = ["baseline_min", "distance_nm", "speed", "altitude", "vertical_speed", "off_course_deg"]
COLUMNS = ["flight_id", "poll_id", "held_out", "label_min", "baseline_min"]


def airborne_before_landing(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Airborne observations of flights that landed, with label and features.

    The destination has to be the code of exactly one listed airport, and that
    needs usable coordinates.
    """
    landing = takeoff_landing_events(positions).where(F.col("event") == "landing").select("flight_id", "event_at", "poll_id")
    landing = latest_per_key(landing, ["flight_id"], ["event_at", "poll_id"]).select("flight_id", "event_at")
    places = airports.groupBy("iata").agg(F.count(F.lit(1)).alias("n"), F.first("lat").alias("to_lat"), F.first("lon").alias("to_lon"))
    places = places.where((F.col("n") == 1) & F.col("to_lat").isNotNull() & F.col("to_lon").isNotNull())

    obs = observations(positions, ["reported_at", "on_ground", "ground_speed", "latitude", "longitude", "altitude",
                                   "vertical_speed", "heading", "destination_airport_iata"])
    flying = obs.where((F.col("on_ground") == 0) & (F.col("ground_speed") > 0)
                       & valid_latitude("latitude") & valid_longitude("longitude"))
    rows = flying.join(landing, "flight_id").where(F.col("reported_at") < F.col("event_at"))
    rows = rows.join(places, rows["destination_airport_iata"] == places["iata"])

    nm = haversine_m("latitude", "longitude", "to_lat", "to_lon") / METRES_PER_NM
    lat, to_lat = F.radians("latitude"), F.radians("to_lat")
    turn = F.radians(F.col("to_lon") - F.col("longitude"))
    bearing = F.degrees(F.atan2(F.sin(turn) * F.cos(to_lat),
                                F.cos(lat) * F.sin(to_lat) - F.sin(lat) * F.cos(to_lat) * F.cos(turn)))
    return rows.select(
        "flight_id", "poll_id", held_out("flight_id").alias("held_out"),
        (exact_seconds_between("event_at", "reported_at") / 60).alias("label_min"),
        (60 * nm / F.col("ground_speed")).alias("baseline_min"), nm.alias("distance_nm"),
        F.col("ground_speed").cast("double").alias("speed"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("altitude", "vertical_speed")],
        F.coalesce(F.abs(F.pmod(bearing - F.col("heading") + 180, F.lit(360.0)) - 180), F.lit(0.0)).alias("off_course_deg"))


def time_to_landing_model(rows: DataFrame, trees: int = 20, depth: int = 8) -> DataFrame:
    """Predicted minutes to landing of every row; learns from the rows that are
    not held out. Without any such row the prediction is the baseline."""
    train = rows.where(~F.col("held_out")).withColumn("error_min", F.col("label_min") - F.col("baseline_min"))
    if train.isEmpty():
        return rows.select(*COLUMNS, F.col("baseline_min").alias("predicted_min"))
    forest = RandomForestRegressor(featuresCol="features", labelCol="error_min", predictionCol="predicted_error",
                                   numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=7)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(train)
    predicted = F.greatest(F.col("baseline_min") + F.col("predicted_error"), F.lit(0.0))
    return fitted.transform(rows).select(*COLUMNS, predicted.alias("predicted_min"))


def time_to_landing_error(predictions: DataFrame) -> DataFrame:
    """Held-out mean absolute error of the model and of the baseline."""
    return predictions.where("held_out").agg(
        F.avg(F.abs(F.col("predicted_min") - F.col("label_min"))).alias("mae_model"),
        F.avg(F.abs(F.col("baseline_min") - F.col("label_min"))).alias("mae_baseline"),
        F.count(F.lit(1)).alias("n_held_out"))
