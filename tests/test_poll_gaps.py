"""Holes in a made-up polling log, against the reference SQL."""

import datetime as dt
import random

import duckdb

from skytraffic.plans.polls import poll_gaps
from skytraffic.plans.sql import reference_sql
from skytraffic.sources import schemas

from compare import TABLES, bag, spark_rows


def test_holes_and_the_failures_before_them(spark, sf001, tmp_path):
    draw = random.Random(3)
    start, rows = dt.datetime(2026, 5, 4), []
    for zone, cadence in (("north", 60), ("south", 300)):
        at = start
        for _ in range(600):
            at += dt.timedelta(seconds=cadence * draw.choice([1] * 20 + [0, 2, 5, 60]))
            rows.append((len(rows), zone, None, at, draw.choice([200, 200, 503]), 10))
    folder = str(tmp_path / "feed_polls.parquet")
    spark.createDataFrame(rows, schemas.FEED_POLLS).write.parquet(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = f"{folder}/*.parquet" if table == "feed_polls" else f"{sf001}/{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    want = bag(con.execute(reference_sql("poll_gaps")).fetchall())
    assert len(want) > 50
    assert bag(spark_rows(poll_gaps(spark.read.parquet(folder)))) == want
