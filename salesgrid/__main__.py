"""Command line: run one job over a data folder and write or show its result.

    python -m salesgrid list
    python -m salesgrid run nightly_refresh --data-dir /data/crm
    python -m salesgrid run deals_by_close_quarter --data-dir /data/crm --output /out/deals --format parquet
"""

from __future__ import annotations

import argparse
import inspect
from functools import partial

from salesgrid.plans import (analytics, bitemporal, cross_sell, deal_features, dimensions, erasure, history_jobs, incremental_jobs, ingest,
                             keyed_facts, monitoring, movement, people, quality_jobs, records, references, refresh, revenue,
                             star_jobs)
from salesgrid.session import build_session

MODULES = [star_jobs, analytics, records, quality_jobs, references, people, ingest, incremental_jobs, history_jobs, bitemporal, keyed_facts,
           dimensions, revenue, movement, deal_features, cross_sell, erasure, monitoring, refresh]


def jobs() -> dict:
    """Every ``<name>_job(spark, data_dir)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesgrid")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--run-id", help="nightly_refresh: names the run; give the same one to go on after a stop")
    run.add_argument("--master", default=None, help="Spark master; default: the cluster's or local[*]")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        print("\n".join(available))
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m salesgrid list'")
    spark = build_session(args.master or "local[*]")
    if args.run_id and args.job != "nightly_refresh":
        parser.error("only nightly_refresh takes a run id")
    job = partial(refresh.nightly_refresh, run_id=args.run_id) if args.run_id else available[args.job]
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
