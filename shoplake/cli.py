"""Run one job from the command line, for schedulers and ``spark-submit``.

    spark-submit shoplake/cli.py daily_sales hdfs:///shop/current --output hdfs:///reports/daily_sales
    python -m shoplake.cli --list

Every public function of the ``shoplake.jobs`` modules that takes ``(spark, data_dir)`` (further parameters
having defaults) is a job. The result is written as Parquet to ``--output`` (replacing it), or its first rows
are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from shoplake.jobs import (connectors, forecast, ingest, integrity, interests, maintenance, materialized, messages, prices,
                           replication, reports)
from shoplake.session import build_session

MODULES = (reports, forecast, interests, prices, integrity, materialized, messages, ingest, replication, maintenance, connectors)


def jobs() -> dict:
    """Job name -> function, found by signature in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_have_defaults:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one shoplake job over a folder of shop tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for each shop table")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:40s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = build_session(app_name=f"shoplake-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
