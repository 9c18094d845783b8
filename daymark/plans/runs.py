"""Refresh runs against a mart store, and the reads that show their effect.

Jobs that write open a new store in a fresh folder under the session's checkpoint root
and adopt the given `kpi_mart` and `report_runs` tables as its read-only base, so the
input tables are never modified. The returned DataFrames read back what the runs wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import day_start, from_micros, instant, ts_lit
from daymark.plans.config import CHANNEL_MIX, DAILY_KPI, HISTORY_START, PILOT_ALERT, SCHEDULED_AS_OF, ReportSpec
from daymark.plans.refresh import RunResult, adopt_tables, refresh_report, stage_run
from daymark.plans.report import align_to_mart, prepare_sources
from daymark.plans.series import daily_series
from daymark.plans.steps import channel_daily_kpi_frame, scheduled_window
from daymark.plans.store import DONE, MartStore, delete_report_tail, visible_rows
from daymark.session import scratch_dir
from daymark.sources.routing import resolve_dataset
from daymark.sources.tables import EventSources, read_named, table_path

# First-load start of the pilot report, which has never succeeded.
PILOT_INITIAL_START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def adopted_store(spark: SparkSession, tables_dir: str, name: str) -> MartStore:
    """A fresh store over the folder's mart and run log."""
    return adopt_tables(
        spark,
        scratch_dir(spark, name),
        table_path(tables_dir, "kpi_mart"),
        table_path(tables_dir, "report_runs"),
    )


# ---- reads of the stored mart ----------------------------------------------------------
def visible_mart_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart as readers see it: committed runs minus rows later runs replaced."""
    return visible_rows(read_named(spark, tables_dir, "kpi_mart"), read_named(spark, tables_dir, "report_runs"))


def mart_snapshot_as_of_run(
    spark: SparkSession, tables_dir: str, report_name: str = "daily_kpi_report", run_seq: int = 150
) -> DataFrame:
    """One report as readers saw it right after its run `run_seq` committed."""
    log = read_named(spark, tables_dir, "report_runs").where(
        (F.col("report_name") == F.lit(report_name)) & (F.col("run_seq") <= F.lit(run_seq))
    )
    mart = read_named(spark, tables_dir, "kpi_mart").where(F.col("report_name") == F.lit(report_name))
    return visible_rows(mart, log)


def delete_report_tail_job(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The stored mart without the report's rows from the scheduled window's start on."""
    window = scheduled_window(spark, tables_dir, spec)
    return delete_report_tail(read_named(spark, tables_dir, "kpi_mart"), spec.report_name, window.start)


def insert_select(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Append the channel-level daily rows to the mart by column name; returns the whole table.

    Mart columns the rows do not name (dimensions, losses) are NULL.
    """
    window = scheduled_window(spark, tables_dir, spec)
    rows = channel_daily_kpi_frame(EventSources.from_dir(spark, tables_dir), window, spec).select(
        F.lit(spec.report_name).alias("report_name"),
        day_start(F.col("report_date")).alias("create_timestamp"),
        "channel_subtype",
        "count_of_payments",
        "transaction_amount_usd",
        ts_lit(window.end).alias("load_datetime"),
        F.lit("run-insert-check").alias("run_id"),
    )
    store = adopted_store(spark, tables_dir, "insert-select")
    store.write_run(align_to_mart(rows), spec.report_name, "run-insert-check")
    return store.stored_rows()


# ---- single runs ----------------------------------------------------------------------
def _run(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    spec: ReportSpec = DAILY_KPI,
    as_of: dt.datetime = SCHEDULED_AS_OF,
    initial_start: dt.datetime | None = None,
) -> tuple[MartStore, RunResult]:
    store = adopted_store(spark, tables_dir, name)
    result = refresh_report(store, EventSources.from_dir(spark, tables_dir), spec, as_of, initial_start)
    return store, result


def daily_kpi_refresh(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The whole daily job; returns the rows the run wrote under its fresh run id."""
    store, result = _run(spark, tables_dir, "daily-kpi-refresh", spec)
    return store.run_rows(result.report_name, result.run_id)


def rows_written(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """How many rows the daily run wrote, counted on the write and logged with the run."""
    store, result = _run(spark, tables_dir, "rows-written", spec)
    return spark.createDataFrame([(result.report_name, result.rows_written)], "report_name string, rows_written bigint")


def append_run_log(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The audit row the daily run appended (its commit)."""
    store, result = _run(spark, tables_dir, "append-run-log", spec)
    return store.log().where(F.col("run_id") == F.lit(result.run_id))


def replace_window(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The visible mart after the daily run replaced the report's tail."""
    store, _ = _run(spark, tables_dir, "replace-window", spec)
    return store.visible_rows()


def initial_kpi_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of a report with no successful run, from its initial start date."""
    store, result = _run(spark, tables_dir, "initial-load", PILOT_ALERT, initial_start=PILOT_INITIAL_START)
    return store.run_rows(result.report_name, result.run_id)


def kpi_refresh_empty_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run in which no event qualifies: the tail is still cleared and the run logged."""
    spec = DAILY_KPI.with_(event_types=("wire_recall",))
    store, _ = _run(spark, tables_dir, "empty-source", spec)
    return store.visible_rows(spec.report_name)


def kpi_refresh_open_receipt_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run with only the lower receipt bound: payments received after the window end
    but ingested before it count, on their own receipt day."""
    spec = DAILY_KPI.with_(receipt_upper_bound=False)
    store, result = _run(spark, tables_dir, "open-receipt", spec)
    return store.run_rows(result.report_name, result.run_id)


# ---- run sequences --------------------------------------------------------------------
def kpi_refresh_rerun_same_day(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Two runs on the same day; the second restates a window anchored on the first's end."""
    store, _ = _run(spark, tables_dir, "rerun-same-day", spec)
    refresh_report(store, EventSources.from_dir(spark, tables_dir), spec, SCHEDULED_AS_OF)
    return store.visible_rows(spec.report_name)


def kpi_refresh_crash_restart(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """A run stopped between its data write and its log append, then a restart that completes.

    The stopped run's files stay on disk but are never visible; the restart derives the
    same window and leaves the mart as a single successful run would.
    """
    store = adopted_store(spark, tables_dir, "crash-restart")
    sources = EventSources.from_dir(spark, tables_dir)
    stage_run(store, sources, spec, SCHEDULED_AS_OF)  # stopped before commit_run
    refresh_report(store, sources, spec, SCHEDULED_AS_OF)
    return store.visible_rows()


def kpi_refresh_catch_up(
    spark: SparkSession,
    tables_dir: str,
    spec: ReportSpec = DAILY_KPI,
    next_as_of: dt.datetime = dt.datetime(2026, 1, 5, 0, 5, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The next run after missed days: its window widens to everything since the last success."""
    store, _ = _run(spark, tables_dir, "catch-up", spec)
    result = refresh_report(store, EventSources.from_dir(spark, tables_dir), spec, next_as_of)
    return store.run_rows(result.report_name, result.run_id)


def multi_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two reports refreshed into one mart, each from its own run history."""
    store = adopted_store(spark, tables_dir, "multi-report")
    sources = EventSources.from_dir(spark, tables_dir)
    results = [refresh_report(store, sources, spec, SCHEDULED_AS_OF) for spec in (DAILY_KPI, CHANNEL_MIX)]
    rows = [store.run_rows(r.report_name, r.run_id) for r in results]
    return rows[0].unionByName(rows[1])


def replay_daily(
    store: MartStore,
    sources: EventSources,
    spec: ReportSpec,
    first_day: dt.date,
    last_day: dt.date,
    initial_start: dt.datetime,
    run_time: dt.time = dt.time(0, 5),
    fold_log_every: int = 100,
) -> list[RunResult]:
    """Run the daily refresh for every day in [first_day, last_day], in order.

    Each run commits before the next starts. Days already committed in the store (by run
    date, from the log) are skipped, so a replay stopped mid-way resumes where it stopped.
    The rows of all runs but the first are found in one pass beforehand; each run takes its window
    from the log and writes its own. Every `fold_log_every` runs the log is folded into one table,
    so that reading it takes a handful of files.
    """
    last_done = from_micros(
        store.log()
        .where((F.col("report_name") == F.lit(spec.report_name)) & (F.col("status") == F.lit(DONE)))
        .agg(F.unix_micros(F.max("last_update_ts")).alias("m"))
        .collect()[0]["m"]
    )
    days = [first_day + dt.timedelta(days=day) for day in range((last_day - first_day).days + 1)]
    runs = [instant(dt.datetime.combine(day, run_time)) for day in days]
    due = [as_of for as_of in runs if last_done is None or as_of > last_done]
    series = daily_series(sources, spec, due[1].date(), due[-1].date()) if len(due) > 1 else None
    results = []
    for as_of in due:
        results.append(refresh_report(store, sources, spec, as_of, initial_start, series))
        if fold_log_every and len(results) % fold_log_every == 0:
            store.fold_log()
    return results


def daily_backfill_replay(
    spark: SparkSession,
    tables_dir: str,
    spec: ReportSpec = DAILY_KPI,
    first_day: dt.date = dt.date(2025, 6, 10),
    last_day: dt.date = dt.date(2026, 1, 1),
    initial_start: dt.datetime = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Backfill a new deployment: replay the daily run over history from an empty mart and log.

    The inputs are prepared once (events narrowed to the report's types, loss measures
    computed, both checkpointed), and one pass over them finds the rows of the daily runs.
    """
    store = MartStore.create(spark, scratch_dir(spark, "backfill-replay"))
    sources = prepare_sources(EventSources.from_dir(spark, tables_dir), spec)
    replay_daily(store, sources, spec, first_day, last_day, initial_start)
    return store.visible_rows(spec.report_name)


def mart_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the mart keeping only visible rows, switch readers to it, and read it back."""
    store = adopted_store(spark, tables_dir, "compaction")
    compacted = store.compact()
    return compacted.stored_rows()


def mart_compaction_then_refresh(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """What readers see after the mart is compacted and the daily run then refreshes it."""
    store = adopted_store(spark, tables_dir, "compaction-refresh").compact()
    refresh_report(store, EventSources.from_dir(spark, tables_dir), spec, SCHEDULED_AS_OF)
    return store.visible_rows()


# ---- runs per environment ---------------------------------------------------------------
@dataclass(frozen=True)
class Environment:
    """Where the jobs of one environment read their tables and keep their mart and run log."""

    name: str
    tables_dir: str
    store_root: str


def refresh_for_project(
    spark: SparkSession,
    project_id: str,
    dev: Environment,
    prod: Environment,
    spec: ReportSpec = DAILY_KPI,
    as_of: dt.datetime = SCHEDULED_AS_OF,
    initial_start: dt.datetime | None = None,
) -> DataFrame:
    """Refresh the report in the environment a cloud project id selects; returns the run's rows.

    The other environment is neither read nor written. An id without an environment raises first.
    """
    chosen = resolve_dataset(project_id, dev, prod)
    store = MartStore.open(spark, chosen.store_root)
    result = refresh_report(store, EventSources.from_dir(spark, chosen.tables_dir), spec, as_of, initial_start)
    return store.run_rows(result.report_name, result.run_id).select(F.lit(chosen.name).alias("environment"), "*")


def routed_kpi_refresh(
    spark: SparkSession,
    tables_dir: str,
    project_ids: Sequence[str] = ("xmpl-31337-kpimart-dev-eu", "xmpl-31337-kpimart-DEV"),
) -> DataFrame:
    """The rows that the daily refresh writes for each cloud project id, with their environment.

    Both environments read the same events. The prod mart has its earlier runs; the dev mart is new, so
    its first run covers the whole history.
    """
    dev = Environment("dev", tables_dir, MartStore.create(spark, scratch_dir(spark, "dev-mart")).root)
    prod = Environment("prod", tables_dir, adopted_store(spark, tables_dir, "prod-mart").root)
    runs = [refresh_for_project(spark, project, dev, prod, initial_start=HISTORY_START) for project in project_ids]
    return reduce(DataFrame.unionByName, runs)
