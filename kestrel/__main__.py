"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files kestrel.zip kestrel/__main__.py cell_hourly_load /data/tables /data/out/cell_load
    python -m kestrel --list

The session comes from ``spark-submit`` (or a local one when run with plain ``python``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kestrel import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="kestrel", description="Run a kestrel job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--partitions", type=int, default=0, help="output files (0: as computed)")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"kestrel-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.partitions > 0:
        result = result.coalesce(args.partitions)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
