"""Command line: list the jobs, or run one over a data folder and show its rows.

    python -m quarry list
    python -m quarry run popular_events /data/raw --rows 20
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from quarry.plans import acquisition, bibliography, market, reports, tickets, tournament

MODULES = [tickets, market, reports, acquisition, tournament, bibliography]


def jobs() -> dict[str, Callable]:
    """Every ``run_<name>`` job of the plan modules, by name."""
    found = {}
    for mod in MODULES:
        for attr in dir(mod):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(mod, attr)
    return dict(sorted(found.items()))


def describe(name: str, fn: Callable) -> str:
    """First docstring line of the job, or of the function it runs."""
    mod = sys.modules[fn.__module__]
    for candidate in (fn, getattr(mod, name, None)):
        if candidate is None:
            continue
        doc = (candidate.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show its rows")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding one <table>.parquet per raw table")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            text = describe(name, fn)
            print(f"{name}: {text}" if text else name)
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m quarry list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    table[args.job](spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
