"""Command line: run the daily load, or one job and save its result.

    python -m carelake daily --root /data/landing --out /data/lake --date 2024-12-31
    python -m carelake job provider_department_charge --root /data/landing --out /data/marts/pdc
    python -m carelake list
"""

from __future__ import annotations

import argparse
import sys

from carelake.plans import (
    approximate, bronze, gold, ingest, matching, models, quality, registry, reports, runs, silver,
)
from carelake.session import build_session
from carelake.sources import control

MODULES = (bronze, silver, gold, registry, quality, reports, matching, models, approximate, ingest, runs, control)


def jobs() -> dict:
    """Every job function of (spark, root) found in the plan modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith(("_", "build_")):
                continue
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and code is not None \
                    and code.co_varnames[:2] == ("spark", "root"):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run every stage for one run date")
    daily.add_argument("--root", required=True, help="folder with one Parquet dataset per raw table")
    daily.add_argument("--out", required=True, help="folder for landing, silver, gold and control tables")
    daily.add_argument("--date", required=True, help="run date, yyyy-mm-dd")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--root", required=True)
    job.add_argument("--out", required=True)
    sub.add_parser("list", help="list job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = build_session()
    if args.command == "daily":
        runs.daily_run(spark, args.root, args.out, args.date).show(100, truncate=False)
        return 0
    registry_of_jobs = jobs()
    if args.name not in registry_of_jobs:
        print(f"unknown job {args.name!r}; see 'python -m carelake list'", file=sys.stderr)
        return 2
    registry_of_jobs[args.name](spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
