"""The refresh job: window, extract, enrich, aggregate, write, count, log.

A run derives its window from the store's log, builds the report rows, writes them under a
fresh run id, counts them on the write itself, and commits by appending one Done log row
with the bounds, run id and row count. Until that append, readers see the previous state;
a run stopped before it leaves files nobody reads, and a restart derives the same window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from daymark.functions.clocks import instant
from daymark.plans.config import ReportSpec
from daymark.plans.report import report_rows
from daymark.plans.series import DailySeries
from daymark.plans.store import DONE, MartStore, new_run_id
from daymark.plans.window import RefreshWindow, window_at
from daymark.sources.tables import EventSources


@dataclass(frozen=True)
class StagedRun:
    """A run whose rows are written but not yet committed."""

    spec: ReportSpec
    window: RefreshWindow
    run_id: str
    rows_written: int
    as_of: dt.datetime
    run_seq: int


@dataclass(frozen=True)
class RunResult:
    report_name: str
    run_id: str
    run_seq: int
    window: RefreshWindow
    rows_written: int


def stage_run(
    store: MartStore,
    sources: EventSources,
    spec: ReportSpec,
    as_of: dt.datetime,
    initial_start: dt.datetime | dt.date | None = None,
    series: DailySeries | None = None,
) -> StagedRun:
    """Resolve the window and write the run's rows; nothing becomes visible yet.

    The rows are taken from `series` if it covers the window, and computed from the events otherwise.
    Raises WindowError before writing anything when the report cannot run.
    """
    as_of = instant(as_of)
    last = store.last_run(spec.report_name)
    window = window_at(spec.report_name, last.success, as_of, spec.lookback_days, initial_start)
    run_seq = last.run_seq + 1
    run_id = new_run_id()
    settled = series is not None and series.covers(window)
    rows = series.rows(window) if settled else report_rows(sources, window, spec)
    written = store.write_run(rows, spec.report_name, run_id)
    return StagedRun(spec=spec, window=window, run_id=run_id, rows_written=written, as_of=as_of, run_seq=run_seq)


def commit_run(store: MartStore, staged: StagedRun) -> RunResult:
    """Append the run's Done log row, which makes its rows (and its delete) visible.

    The sequence number was taken when the run was staged; one writer per report keeps it
    unique.
    """
    spec = staged.spec
    run_seq = staged.run_seq
    store.commit_run(
        {
            "proc_name": spec.proc_name,
            "report_name": spec.report_name,
            "target_table": spec.target_table,
            "frequency": spec.frequency,
            "start_time": staged.window.start,
            "end_time": staged.window.end,
            "status": DONE,
            "last_update_ts": staged.as_of,
            "comments": spec.comments,
            "row_count": staged.rows_written,
            "run_id": staged.run_id,
            "run_seq": run_seq,
        }
    )
    return RunResult(spec.report_name, staged.run_id, run_seq, staged.window, staged.rows_written)


def refresh_report(
    store: MartStore,
    sources: EventSources,
    spec: ReportSpec,
    as_of: dt.datetime,
    initial_start: dt.datetime | dt.date | None = None,
    series: DailySeries | None = None,
) -> RunResult:
    """Run one refresh of `spec` at `as_of` and commit it."""
    return commit_run(store, stage_run(store, sources, spec, as_of, initial_start, series))


def adopt_tables(spark: SparkSession, root: str, mart_path: str, log_path: str) -> MartStore:
    """A new store at `root` over an existing mart table and run log, which stay read-only."""
    return MartStore.create(spark, root, base_mart=[mart_path], base_log=[log_path])
