"""Command line of the platform's runbook: ``python -m payvista.cli <command> ...``.

    backfill <raw> <warehouse>         load the merchants, reload the history months of the daily rollup
    ingest <landing> <warehouse>       run the ingest stream (``--once``: until the landing folder is read)
    expire <warehouse>                 drop months of raw events and minutes that are past their retention
    compact <warehouse>                fold the small files and partial rows of every stored table
    backup <warehouse> <snapshot>      copy the stored tables and the ingest position
    restore <snapshot> <warehouse>     bring them back after they were lost, and check their row counts
    health <warehouse>                 print the health checks

Every command can be started alone, for example by a scheduler, and ends with a
non-zero status when it fails.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import SparkSession

from payvista.config import BACKFILL_MONTHS
from payvista.plans import maintenance as M
from payvista.plans import snapshots as SN
from payvista.plans.checks import health_report
from payvista.session import builder
from payvista.sources.raw import RawInputs, table_path
from payvista.sources.store import Warehouse
from payvista.streaming.ingest import read_landing, start_ingest


def _checkpoint(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/_checkpoint"


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    wh = Warehouse(spark, args.warehouse).create_tables()
    M.load_merchants(table_path(args.raw, "merchants"), wh)
    M.backfill_daily(RawInputs(spark, args.raw).history_txns, wh, M.month_list(args.first, args.last))
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    start_ingest(spark, read_landing(spark, args.landing), Warehouse(spark, args.warehouse), _checkpoint(args.warehouse),
                 available_now=args.once).awaitTermination()
    return 0


def _expire(spark: SparkSession, args: argparse.Namespace) -> int:
    M.apply_retention(Warehouse(spark, args.warehouse), args.as_of)
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    M.compact_events(Warehouse(spark, args.warehouse))
    M.compact_rollups(Warehouse(spark, args.warehouse))
    return 0


def _backup(spark: SparkSession, args: argparse.Namespace) -> int:
    for r in SN.snapshot(Warehouse(spark, args.warehouse), args.snapshot, checkpoint=_checkpoint(args.warehouse)).collect():
        print(f"{r.table_name:<22} {r.rows} rows")
    return 0


def _restore(spark: SparkSession, args: argparse.Namespace) -> int:
    SN.recover(spark, args.snapshot, Warehouse(spark, args.warehouse), _checkpoint(args.warehouse))
    return 0


def _health(spark: SparkSession, args: argparse.Namespace) -> int:
    rows = health_report(Warehouse(spark, args.warehouse), args.as_of).collect()
    for r in rows:
        print(f"{'PASS' if r.passed else 'FAIL'}  {r.check:<22} {r.detail}")
    return 0 if all(r.passed for r in rows) else 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payvista")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, run, about: str, *folders: str) -> argparse.ArgumentParser:
        found = sub.add_parser(name, help=about)
        for folder in folders:
            found.add_argument(folder)
        found.set_defaults(run=run)
        return found

    backfill = command("backfill", _backfill, "load the merchants and the history months", "raw", "warehouse")
    backfill.add_argument("--first", default=BACKFILL_MONTHS[0], help="first month, as 2024-08")
    backfill.add_argument("--last", default=BACKFILL_MONTHS[1], help="last month")
    ingest = command("ingest", _ingest, "run the ingest stream", "landing", "warehouse")
    ingest.add_argument("--once", action="store_true", help="stop when the landing folder has been read")
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    for name, run, about in (("expire", _expire, "drop months past their retention"), ("health", _health, "run the health checks")):
        command(name, run, about, "warehouse").add_argument("--as-of", default=now, help="clock, UTC (default: now)")
    command("compact", _compact, "fold small files and partial rows", "warehouse")
    command("backup", _backup, "copy the stored tables and the ingest position", "warehouse", "snapshot")
    command("restore", _restore, "bring the stored tables back from a snapshot", "snapshot", "warehouse")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = builder(f"payvista-{args.command}").getOrCreate()
    try:
        return args.run(spark, args)
    except Exception as failure:  # the caller needs the status, and the reason
        print(f"{args.command} failed: {failure}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
