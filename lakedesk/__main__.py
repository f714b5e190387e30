"""Run a browse job from the command line.

    python -m lakedesk <job> <tables_dir> [--out <folder>] [--show N]
    spark-submit lakedesk/__main__.py <job> <tables_dir> --out <folder>

<job> is a function of ``lakedesk.plans.jobs`` (``python -m lakedesk --list``
names them).  The result is written as Parquet to --out, or its first rows
are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from lakedesk.plans import jobs
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakedesk", description="Run a lake browse job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    from lakedesk.plans import jobs
    spark = SparkSession.builder.appName(f"lakedesk {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
