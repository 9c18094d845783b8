"""Command line for the scheduled jobs: refresh a report, backfill, compact, show.

    python -m daymark refresh --tables /data/tables --store /shared/marts/kpi \\
        --report daily_kpi_report --proc daily_kpi_report_proc

Without --as-of a run uses the current time, read once. The store is created on first use;
--adopt-mart and --adopt-log name an existing mart table and run log to adopt read-only.

With --project-id, the project's environment decides where a command reads and writes: at --dev-store
and --dev-tables for a dev project, at --store and --tables for any other.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from daymark.functions.clocks import instant
from daymark.plans.config import ReportSpec
from daymark.plans.refresh import refresh_report
from daymark.plans.report import prepare_sources
from daymark.plans.runs import replay_daily
from daymark.plans.store import MartStore
from daymark.session import configure_session
from daymark.sources.routing import resolve_dataset
from daymark.sources.tables import EventSources


def open_or_create(spark: SparkSession, root: str, mart: list[str], log: list[str]) -> MartStore:
    try:
        return MartStore.open(spark, root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return MartStore.create(spark, root, base_mart=mart, base_log=log)


def _spec(args) -> ReportSpec:
    return ReportSpec(
        report_name=args.report,
        proc_name=args.proc or f"{args.report}_proc",
        lookback_days=args.lookback,
        event_types=tuple(t for t in args.event_types.split(",") if t),
        receipt_upper_bound=not args.open_receipt_bound,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daymark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def common(p, report=True):
        p.add_argument("--store", required=True, help="store folder (shared storage)")
        p.add_argument("--project-id", help="cloud project id that selects the dev or prod locations")
        p.add_argument("--dev-store", help="store folder of dev projects")
        p.add_argument("--dev-tables", help="tables folder of dev projects")
        p.add_argument("--adopt-mart", action="append", default=[], help="existing mart table to adopt")
        p.add_argument("--adopt-log", action="append", default=[], help="existing run log to adopt")
        if report:
            p.add_argument("--report", required=True)
            p.add_argument("--proc")
            p.add_argument("--lookback", type=int, default=120)
            p.add_argument("--event-types", default="transfer_initiation")
            p.add_argument("--open-receipt-bound", action="store_true", help="apply only the lower receipt bound")

    refresh = sub.add_parser("refresh", help="run one refresh and commit it")
    common(refresh)
    refresh.add_argument("--tables", required=True, help="folder with payment_events, office_channels, loss_cases")
    refresh.add_argument("--as-of", help="run time (ISO); default now")
    refresh.add_argument("--initial-start", help="first window start when the report never succeeded")

    backfill = sub.add_parser("backfill", help="run the daily refresh for every day of a range, resuming")
    common(backfill)
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--first-day", required=True)
    backfill.add_argument("--last-day", required=True)
    backfill.add_argument("--initial-start", required=True)

    compact = sub.add_parser("compact", help="rewrite the store keeping only visible rows")
    common(compact, report=False)

    show = sub.add_parser("show", help="write the visible rows of a report (or all) to Parquet")
    common(show, report=False)
    show.add_argument("--report")
    show.add_argument("--out", required=True)
    return parser


def _route(args: argparse.Namespace) -> None:
    """Point a command at its project's locations; an id without an environment raises."""
    if args.project_id is None:
        return
    for prod, dev in (("store", "dev_store"), ("tables", "dev_tables")):
        if hasattr(args, prod):
            chosen = resolve_dataset(args.project_id, getattr(args, dev), getattr(args, prod))
            if chosen is None:
                raise ValueError(f"a dev project needs --{dev.replace('_', '-')}")
            setattr(args, prod, chosen)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    _route(args)
    spark = configure_session(spark or SparkSession.builder.appName("daymark").getOrCreate())
    store = open_or_create(spark, args.store, args.adopt_mart, args.adopt_log)
    if args.command == "refresh":
        as_of = instant(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc)
        initial = instant(args.initial_start) if args.initial_start else None
        result = refresh_report(store, EventSources.from_dir(spark, args.tables), _spec(args), as_of, initial)
        out = {
            "report": result.report_name,
            "run_id": result.run_id,
            "run_seq": result.run_seq,
            "window_start": result.window.start.isoformat(),
            "window_end": result.window.end.isoformat(),
            "rows_written": result.rows_written,
        }
    elif args.command == "backfill":
        spec = _spec(args)
        sources = prepare_sources(EventSources.from_dir(spark, args.tables), spec)
        results = replay_daily(
            store,
            sources,
            spec,
            dt.date.fromisoformat(args.first_day),
            dt.date.fromisoformat(args.last_day),
            instant(args.initial_start),
        )
        out = {"report": spec.report_name, "runs": len(results), "rows_written": sum(r.rows_written for r in results)}
    elif args.command == "compact":
        out = {"generation": store.compact().generation.generation}
    else:
        store.visible_rows(args.report).write.mode("errorifexists").parquet(args.out)
        out = {"written": args.out}
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
