"""The bucketed previous-row operator equals a plain lag over the key."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytraffic.operators.sequence import hour_bucket, with_previous

SCHEMA = T.StructType([
    T.StructField("flight_id", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("on_ground", T.IntegerType()),
])


def _rows(seed=7):
    # Made-up observations: one hot flight id spread over many hours with
    # gaps, NULL report times and values, and a few small flights.
    rng = random.Random(seed)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(600):
        hour = rng.choice([0, 1, 2, 5, 9, 30])
        at = start + dt.timedelta(hours=hour, minutes=rng.randrange(60))
        rows.append(("", at, i, rng.choice([0, 1, None])))
    for i in range(5):
        rows.append(("", None, 1000 + i, 1))
    for f in ("a", "b", "c"):
        for i in range(7):
            rows.append((f, start + dt.timedelta(minutes=37 * i), 2000 + i, i % 2))
    rows.append(("d", None, 3000, None))
    return rows


def test_matches_plain_lag(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = with_previous(df, ["flight_id"], ["reported_at", "poll_id"], hour_bucket("reported_at"),
                        ["on_ground", "poll_id"])
    w = Window.partitionBy("flight_id").orderBy("reported_at", "poll_id")
    want = df.select("*", F.lag("on_ground").over(w).alias("prev_on_ground"),
                     F.lag("poll_id").over(w).alias("prev_poll_id"))
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert got.count() == df.count()


def test_latest_mark_matches_running_max(spark):
    from skytraffic.operators.sequence import with_latest_mark
    df = spark.createDataFrame(_rows(), SCHEMA).where(F.col("reported_at").isNotNull())
    marked = F.col("on_ground") == 1
    got = with_latest_mark(df, ["flight_id"], "reported_at", hour_bucket("reported_at"), marked, "last_mark")
    upto = (Window.partitionBy("flight_id").orderBy("reported_at")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.withColumn("last_mark", F.max(F.when(marked, F.col("reported_at"))).over(upto))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_sessions_match_session_window(spark):
    from skytraffic.streaming.feed import airframe_sessions
    # Made-up reports: a busy airframe with gaps just under, exactly at and
    # just over thirty minutes, tied report times, and a quiet airframe.
    start = dt.datetime(2024, 5, 1)
    offsets = [0, 5, 5, 35, 65, 65, 96, 97, 200, 230, 230, 261, 600, 1400]
    rows = [("hot", f"f{i % 3}", start + dt.timedelta(minutes=m)) for i, m in enumerate(offsets)]
    rows += [("hot", "f9", start + dt.timedelta(minutes=261, microseconds=1))]
    rows += [("quiet", "g1", start + dt.timedelta(hours=h)) for h in (0, 0.25, 3)]
    df = spark.createDataFrame(rows, "icao_24bit string, flight_id string, reported_at timestamp")
    got = airframe_sessions(df).withColumn("n_flights", F.size("flights").cast("bigint")).drop("flights")
    window = df.groupBy("icao_24bit", F.session_window("reported_at", "30 minutes 1 microsecond").alias("s"))
    want = window.agg(F.min("reported_at").alias("session_start"), F.max("reported_at").alias("session_end"),
                      F.count(F.lit(1)).alias("n_rows"), F.count_distinct("flight_id").alias("n_flights"))
    want = want.select("icao_24bit", "session_start", "session_end", "n_rows", "n_flights")
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
