"""Command line: run a job over a folder of landed tables and write its result.

    python -m tidemark list
    python -m tidemark run site_daily_kpis /data/landed /data/out/site_daily_kpis

Jobs are the functions of (session, tables folder) in ``tidemark.plans`` and
``tidemark.streaming``; a streaming job runs until it has caught up with its
input. The result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from tidemark.plans import baskets, buyers, dimensions, documents, feeds, keyed_times, orders, sales, text, words
from tidemark.streaming import dashboard, ingest, jobs, live_sql, products, silence, unpaid

BATCH_MODULES = [feeds, sales, dimensions, keyed_times, words, text, orders, documents, baskets, buyers]
STREAMING_MODULES = [dashboard, ingest, jobs, live_sql, products, silence, unpaid]


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    return list(sig.parameters)[:2] == ["spark", "base"] and sig.return_annotation in ("DataFrame", DataFrame)


def available_jobs() -> dict[str, object]:
    """Job name to function; the streaming form wins where both exist."""
    found: dict[str, object] = {}
    for module in BATCH_MODULES + STREAMING_MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("out", help="folder to write the result to")
    run.add_argument("--mode", default="errorifexists", help="write mode (default: fail if it exists)")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m tidemark list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from tidemark.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"tidemark {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    registry[args.job](spark, args.tables).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
