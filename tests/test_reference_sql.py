"""Every query with reference SQL returns the same bag of rows as DuckDB, on
the regular tables and on the small copy with nulls, copies and repeated keys."""

import os

import pytest

from skytraffic import jobs
from skytraffic.plans.sql import reference_names, reference_sql

from compare import bag, duck, spark_rows

JOB_FOR = {name: getattr(jobs, name) for name in reference_names()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = bag(spark_rows(JOB_FOR[name](spark, data_dir)))
    want = bag(duck(data_dir).execute(reference_sql(name)).fetchall())
    assert got == want
