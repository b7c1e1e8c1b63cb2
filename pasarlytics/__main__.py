"""Run one job from the command line.

    python -m pasarlytics JOB DATA_DIR [--out PATH] [--format parquet|csv] [--master URL]
    spark-submit pasarlytics/__main__.py JOB DATA_DIR --out PATH

Without ``--out`` the first rows are printed. ``python -m pasarlytics --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pasarlytics.plans import campaign, files, ingest, logs, reports, segmentation, streams
from pasarlytics.session import build_session

JOB_MODULES = (reports, ingest, files, segmentation, campaign, logs, streams)


def available_jobs() -> dict:
    """Public plan functions whose first two parameters are (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pasarlytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
