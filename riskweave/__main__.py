"""Run one job from the command line.

    python -m riskweave JOB DATA_DIR [--out FOLDER] [--param NAME=VALUE ...]

JOB is any job of ``riskweave.plans.jobs`` or ``riskweave.plans.streams``
(``python -m riskweave --list`` prints them).  Without ``--out`` the first
rows are shown; with it the result is written there as Parquet.  Parameters
are passed to the job as keyword arguments (numbers are converted).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from riskweave.plans import jobs, streams


def available() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_") and fn.__module__ == module.__name__
            if public and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m riskweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result to this folder as Parquet")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE passed to the job")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            summary = ((inspect.getdoc(fn) or "").splitlines() or [""])[0]
            print(f"{name:30s} {summary}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"riskweave-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
