"""Run one job from the command line and write its result as Parquet.

    python -m starflow <job> <input-folder> <output-folder> [--master local[8]]

``<input-folder>`` holds the input tables (song_records.parquet, ...);
``python -m starflow --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starflow import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    if argv is None:
        argv = sys.argv[1:]
    if "--list" in argv:
        print("\n".join(job_names()))
        return 0
    args = parser.parse_args(argv)
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    builder = SparkSession.builder.appName(f"starflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.input)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
