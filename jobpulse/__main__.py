"""Run one job from the command line and write its result.

    python -m jobpulse daily_job_summary /data/tables /data/reports/daily --format csv
    spark-submit --py-files jobpulse.zip jobpulse/__main__.py hourly_facts /data/tables /data/out

The job's result is written to the output folder (Parquet by default) in one
Spark write; ``--show N`` prints the first rows instead.

Three commands serve a scheduler. Their loads go to the folder `hourly_facts_loads`
beside the tables, which belongs to the warehouse; a load that was stopped can be run again.

    python -m jobpulse freshness /data/tables          exits with 0 if the log is newer than the warehouse, else 3
    python -m jobpulse append /data/tables             appends the next load of the log
    python -m jobpulse ingest_and_load /data/tables    takes new messages into the log, then appends their load;
                                                       exits with 3 if there is nothing newer
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import os
import pkgutil
import sys

import jobpulse.plans
from jobpulse.plans import warehouse
from jobpulse.sources.tables import Tables

NOTHING_NEW = 3


def available_jobs() -> dict:
    """Every function of the plans package taking (spark, base_dir)."""
    jobs = {}
    for mod in pkgutil.iter_modules(jobpulse.plans.__path__):
        m = importlib.import_module(f"jobpulse.plans.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == m.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="jobpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["append", "freshness", *sorted(jobs)])
    parser.add_argument("base_dir", help="folder holding the tables as Parquet datasets")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    parser.add_argument("--load-time", help="of `append`, by default a day after the last load; of `ingest_and_load`, by default now (UTC)")
    parser.add_argument("--work-dir", help="where `ingest_and_load` keeps the log between runs; by default `log_store` beside the tables")
    args = parser.parse_args(argv)

    from jobpulse.session import build_session
    spark = build_session(f"jobpulse-{args.job}")
    if args.job == "freshness":
        return 0 if warehouse.freshness_check(spark, args.base_dir).first()["has_new_data"] else NOTHING_NEW
    if args.job == "append":
        warehouse.append_once(Tables(spark, args.base_dir), args.load_time)
        return 0
    if args.job == "ingest_and_load":
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        added = warehouse.ingest_and_load(spark, args.base_dir, args.load_time or now, args.work_dir or os.path.join(args.base_dir, "log_store"),
                                          Tables(spark, args.base_dir).loads_path())
        return NOTHING_NEW if added.isEmpty() else 0
    result = jobs[args.job](spark, args.base_dir)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
