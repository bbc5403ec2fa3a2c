"""The command line runs a job on a data folder and writes its result."""

import os
import tempfile

from skytraffic.__main__ import job_names, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "regional_airline_leaders" in listed


def test_writes_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/leaders"
    main(["regional_airline_leaders", os.path.join(data_root, "sf0.001"), out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 6
