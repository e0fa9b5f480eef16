"""Command line: run a job, the full refresh, or the severity gate.

    python -m paddock job NAME TABLES_DIR [--show N]
    python -m paddock refresh TABLES_DIR [--as-of YYYY-MM-DD] [--retries N]
    python -m paddock gate PATH [THRESHOLD]

``job`` runs one job of ``paddock.plans.racing`` (``jobs`` and ``deliveries``) or ``paddock.plans.scans.jobs`` over
the delivered tables in TABLES_DIR and shows its first rows. ``refresh`` rebuilds the
four racing tables from TABLES_DIR/csv_drops.parquet. ``gate`` reads one report file or
every *.sarif file below a folder and exits with status 3 when the gate fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark import StorageLevel

from paddock.plans.racing import deliveries, layers
from paddock.plans.racing import jobs as racing
from paddock.plans.scans import jobs as scans
from paddock.session import build_session
from paddock.sources import reports

GATE_FAILED = 3


def _job(name: str):
    for module in (racing, deliveries, scans):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"no such job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paddock")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job and show its rows")
    job.add_argument("name")
    job.add_argument("tables_dir")
    job.add_argument("--show", type=int, default=20)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and gold")
    refresh.add_argument("tables_dir")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    refresh.add_argument("--retries", type=int, default=2)
    gate = sub.add_parser("gate", help="run the severity gate over report files")
    gate.add_argument("path")
    gate.add_argument("threshold", nargs="?", default="HIGH")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "job":
        _job(args.name)(spark, args.tables_dir).show(args.show, truncate=False)
        return 0
    if args.command == "refresh":
        drops = racing.csv_drops(spark, args.tables_dir)
        gold = layers.refresh_from_lines(spark, drops, layers.Layers(), as_of=args.as_of, retries=args.retries)
        gold.show(200, truncate=False)
        return 0
    # Three results are read from the same reports, so they are parsed once and kept.
    parsed = reports.parse(reports.read_report_files(spark, args.path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = scans.severity_gate(parsed, args.threshold)
        totals = report.totals.first()
        print(f"SARIF files scanned: {totals.files_scanned}")
        print(f"Findings >= {(args.threshold or 'HIGH').upper()}: {totals.findings}")
        for row in report.unreadable.toLocalIterator():
            print(f"unreadable: {row.source}")
        for row in report.first_findings.collect():
            print(f"- {row.severity} {row.rule_id} ({row.source}): {row.message}")
    finally:
        parsed.unpersist()
    return GATE_FAILED if totals.failed else 0


if __name__ == "__main__":
    sys.exit(main())
