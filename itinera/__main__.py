"""Run one job from the command line.

    python -m itinera --list
    python -m itinera <job> <tables_dir> [--out PATH] [--show N]

The result is written as Parquet to ``--out`` (which must not exist yet) or
its first rows are printed. The session uses the recommended settings. The exit
code is 1 when a data test that the job ran has the outcome ``error``, else 0.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from itinera.operators.quality import ERROR
from itinera.plans import event_jobs, history_jobs, lifecycle_jobs, payment_jobs, warehouse_jobs

_HELPERS = {"load_events", "load_raw_payments", "load_snapshots", "staged_payments", "reservation_history_of",
            "payment_fact"}


def available_jobs() -> dict:
    """Every job taking ``(spark, tables_dir)``, by name."""
    jobs = {}
    for module in (event_jobs, payment_jobs, history_jobs, lifecycle_jobs, warehouse_jobs):
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and name not in _HELPERS
                    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]):
                jobs[name] = fn
    return jobs


def has_failed_tests(spark, result) -> bool:
    """Whether a test report that the job returned, or published during a build, holds an error."""
    if "outcome" in result.columns:
        report = result
    elif spark.catalog.tableExists(warehouse_jobs.TEST_REPORT):
        report = spark.table(warehouse_jobs.TEST_REPORT)
    else:
        return False
    return not report.where(report["outcome"] == ERROR).isEmpty()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m itinera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and a tables folder")

    from pyspark.sql import SparkSession

    from itinera.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"itinera-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.catalog.dropTempView(warehouse_jobs.TEST_REPORT)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
        result = spark.read.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return int(has_failed_tests(spark, result))


if __name__ == "__main__":
    sys.exit(main())
