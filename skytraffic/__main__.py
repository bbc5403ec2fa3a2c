"""Run one job from the command line, locally or under spark-submit:

    python -m skytraffic JOB DATA_DIR [OUT_DIR]
    spark-submit skytraffic/__main__.py JOB DATA_DIR [OUT_DIR]

With OUT_DIR, a new folder, the result is written there as Parquet; without it
the first rows are shown. ``--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from skytraffic import jobs

# SQL settings the jobs are written for; the cluster's own settings stay.
CLI_CONF = {"spark.sql.session.timeZone": "UTC"}


def job_names() -> list[str]:
    """Every job of ``skytraffic.jobs``: a function of (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skytraffic", description="Run one flight-traffic job.")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("out_dir", nargs="?", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without OUT_DIR")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"give a job ({', '.join(job_names())}) and a data folder")
    builder = SparkSession.builder.appName(f"skytraffic-{args.job}")
    for key, value in CLI_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out_dir:
        result.write.parquet(args.out_dir)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
