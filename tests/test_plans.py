"""Physical plans of every job: no Cartesian product or nested-loop join, no
row-at-a-time Python UDF, and a distance query stays small under a filter."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from skytraffic import jobs
from skytraffic.__main__ import job_names

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", job_names())
def test_plan_has_no_pair_explosion_or_row_udf(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_distance_filter_plan_is_small(spark, data_root):
    df = jobs.route_distance(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df.where(F.col("distance_m") > 1_000_000))
    operators = [line for line in plan.splitlines() if line.startswith("(")]
    assert len(operators) < 60
    assert "ArrowEvalPython" in plan


def test_airport_dimension_is_broadcast_to_flights(spark, data_root):
    plan = _plan(jobs.enriched_flights(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["departure_delay_by_airline", "arrival_delay_by_origin", "manufacturer_from_details",
                                  "manufacturer_share_from_details", "route_mismatches", "details_coverage_by_airline"])
def test_trails_stay_unread(spark, data_root, name):
    assert "trail" not in _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))


def test_distance_is_computed_after_reducing_to_routes(spark, data_root):
    plan = jobs.route_distance(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    udf = plan.index("ArrowEvalPython")
    assert "Aggregate [origin_airport_iata" in plan[udf:]
