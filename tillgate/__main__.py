"""Command line: run any job over a data folder, or the whole quality cycle.

    python -m tillgate list
    python -m tillgate run revenue_by_store /data/pos [--out /shared/reports/revenue]
    python -m tillgate run run_quality_cycle /data/pos

Jobs that keep tables (loading, Silver, streams, the cycle) write them under
the session's ``spark.checkpoint.dir``, which must be a folder the cluster
shares; pass it with ``--conf spark.checkpoint.dir=...`` to spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillgate.plans import audits, cycle, incremental, jobs, loading, master
from tillgate.streaming import queries as streams

MODULES = (jobs, loading, incremental, cycle, audits, master, streams)


def available() -> dict:
    """Job functions taking (spark, data_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillgate")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)
    registry = available()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillgate {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
