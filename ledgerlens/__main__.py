"""Run one query from the command line.

    python -m ledgerlens monthly_scam_value /data/ledger --out /data/results/scams
    python -m ledgerlens --csv /in/transactions /in/blocks /in/contracts /lists/scams.csv
    python -m ledgerlens --list

The query name selects ``run_<name>`` from the query modules; its result is
shown, or written as Parquet (or JSON Lines with ``--json``) when ``--out``
names a new folder. ``--csv`` runs the five jobs from raw CSV exports instead and
collects their results. Spark settings come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = [
    "ledgerlens.plans.activity",
    "ledgerlens.plans.contracts",
    "ledgerlens.plans.miners",
    "ledgerlens.plans.scams",
    "ledgerlens.plans.senders",
    "ledgerlens.plans.quality",
    "ledgerlens.plans.transfers",
    "ledgerlens.plans.fees",
    "ledgerlens.plans.deliveries",
    "ledgerlens.plans.restatements",
    "ledgerlens.plans.graphs",
    "ledgerlens.plans.rings",
    "ledgerlens.plans.taint",
    "ledgerlens.plans.reports",
    "ledgerlens.plans.jobs",
    "ledgerlens.plans.models",
    "ledgerlens.streaming.queries",
    "ledgerlens.streaming.forwards",
]


def available() -> dict[str, object]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?", help="query name, e.g. monthly_transaction_count")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result to this new folder instead of showing it")
    parser.add_argument("--json", action="store_true", help="write JSON Lines instead of Parquet")
    paths = ("TRANSACTIONS", "BLOCKS", "CONTRACTS", "SCAMS")
    parser.add_argument("--csv", nargs=4, metavar=paths, help="run the five jobs from raw CSV exports at these paths")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)

    queries = available()
    if args.list or not (args.query or args.csv):
        print("\n".join(sorted(queries)))
        return 0
    if not args.csv and (args.query not in queries or not args.root):
        parser.error(f"unknown query {args.query!r} or missing table folder; see --list")

    from ledgerlens.plans.jobs import csv_export_jobs
    from ledgerlens.session import build_session

    spark = build_session(app_name=f"ledgerlens {args.query or 'csv_export_jobs'}")
    result = csv_export_jobs(spark, *args.csv) if args.csv else queries[args.query](spark, args.root)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.json if args.json else writer.parquet)(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
