"""Each step of the daily refresh as a job over a folder of tables.

These expose the intermediate results of a scheduled run of the daily KPI report (typed
reads, filters, version ranking, enrichment, aggregation, the window) so that each step
can be inspected and checked on its own. All take `(spark, tables_dir)` and return a
DataFrame without collecting it (the window lookup collects one row).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import millis_to_instant, utc_date
from daymark.operators.aggregate import kpi_aggregate, money_sum
from daymark.operators.enrich import attach_side_measures, enrich_left, loss_measures
from daymark.operators.filters import (
    filter_equals,
    filter_event_types,
    filter_from_date,
    filter_ingest_window,
    filter_received_window,
)
from daymark.operators.versions import latest_per_key, number_versions
from daymark.plans.config import DAILY_KPI, SCHEDULED_AS_OF, ReportSpec
from daymark.plans.extract import RESTATEMENT_COLUMNS, ingested_days, restate_window, window_versions
from daymark.plans.report import enriched_payments
from daymark.plans.window import (
    RefreshWindow,
    last_success_by_report,
    resolve_window,
    window_frame,
    windows_by_report,
)
from daymark.sources.routing import env_routed_projects
from daymark.sources.tables import EventSources, read_events, read_named


def scheduled_window(
    spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI, as_of: dt.datetime = SCHEDULED_AS_OF
) -> RefreshWindow:
    """The window a scheduled run of `spec` at `as_of` refreshes, from the run log."""
    runs = read_named(spark, tables_dir, "report_runs")
    return resolve_window(runs, spec.report_name, as_of, spec.lookback_days)


# ---- typed reads ------------------------------------------------------------------------
def payment_events_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event store with its declared schema; fails on a missing or mistyped column."""
    return read_named(spark, tables_dir, "payment_events")


def run_log_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log with its declared schema (run ids stay text)."""
    return read_named(spark, tables_dir, "report_runs")


def kpi_mart_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored mart row, all runs, with the declared mart schema."""
    return read_named(spark, tables_dir, "kpi_mart")


def env_routed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cloud project: environment token, routed environment, validity."""
    return env_routed_projects(read_named(spark, tables_dir, "cloud_projects"))


# ---- filters ----------------------------------------------------------------------------
def filter_event_types_job(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Events of the report's types, ignoring case but not white space."""
    events = read_named(spark, tables_dir, "payment_events")
    return filter_event_types(events, spec.event_types).select("event_id", "lifecycle_id", "event_type")


def filter_ingest_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events ingested inside the scheduled run's half-open window."""
    window = scheduled_window(spark, tables_dir)
    events = ingested_days(read_events(spark, tables_dir), window.start, window.end)
    return filter_ingest_window(events, window.start, window.end).select("event_id", "ingested_at")


def filter_received_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events received inside the scheduled run's window, on raw epoch milliseconds."""
    window = scheduled_window(spark, tables_dir)
    events = read_named(spark, tables_dir, "payment_events")
    return filter_received_window(events, window.start, window.end).select("event_id", "received_at_ms")


def filter_from_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows dated on or after the scheduled window's first day."""
    window = scheduled_window(spark, tables_dir)
    mart = read_named(spark, tables_dir, "kpi_mart")
    return filter_from_date(mart, window.start.date()).select("report_name", "create_timestamp", "run_id")


def filter_equals_job(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Run log rows of the report with status exactly Done."""
    runs = read_named(spark, tables_dir, "report_runs")
    return filter_equals(runs, {"report_name": spec.report_name, "status": "Done"})


# ---- versions ---------------------------------------------------------------------------
def rank_versions(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Every in-window payment version numbered newest first within its payment."""
    window = scheduled_window(spark, tables_dir, spec)
    events = read_events(spark, tables_dir)
    versions = window_versions(events, window, spec.event_types, spec.receipt_upper_bound)
    return number_versions(versions.select("lifecycle_id", "event_id", "occurred_at"), "lifecycle_id", "version_rank")


def late_event_restatement(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Newest in-window version of each payment, so late events restate reported days."""
    window = scheduled_window(spark, tables_dir, spec)
    events = read_events(spark, tables_dir)
    return restate_window(events, window, spec.event_types, spec.receipt_upper_bound).select(*RESTATEMENT_COLUMNS)


def current_payment_state(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Newest version of every payment over the whole history, with its version count."""
    events = filter_event_types(read_named(spark, tables_dir, "payment_events"), spec.event_types)
    columns = ("event_id", "occurred_at", "office_id", "amount_usd", "outcome_decision", "final_decision")
    return latest_per_key(events, "lifecycle_id", columns, versions_column="versions")


def event_clock_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt instant from epoch milliseconds and the UTC days of the three event clocks."""
    events = read_named(spark, tables_dir, "payment_events")
    received = millis_to_instant(F.col("received_at_ms"))
    return events.select(
        "event_id",
        "occurred_at",
        "received_at_ms",
        received.alias("received_at"),
        utc_date(received).alias("received_date"),
        utc_date(F.col("occurred_at")).alias("occurred_date"),
        utc_date(F.col("ingested_at")).alias("ingested_date"),
    )


# ---- joins and aggregation ----------------------------------------------------------------
def enrich_left_job(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Newest payment versions with their office's channel subtype (fan-out kept)."""
    window = scheduled_window(spark, tables_dir, spec)
    sources = EventSources.from_dir(spark, tables_dir)
    latest = restate_window(
        sources.events, window, spec.event_types, spec.receipt_upper_bound, columns=("event_id", "office_id", "amount_usd")
    )
    return enrich_left(latest, sources.lookup).select(
        "lifecycle_id", "event_id", "office_id", "report_date", "amount_usd", "channel_subtype"
    )


def attach_side_measures_job(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Each newest payment version's manual-authorisation loss amount and case count."""
    window = scheduled_window(spark, tables_dir, spec)
    sources = EventSources.from_dir(spark, tables_dir)
    latest = restate_window(sources.events, window, spec.event_types, spec.receipt_upper_bound, columns=("event_id",))
    measures = loss_measures(sources.loss_cases, spec.loss_types)
    return attach_side_measures(latest.select("lifecycle_id"), measures).select(
        "lifecycle_id", "loss_amount", "loss_count"
    )


def kpi_aggregate_job(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Payment count, amount and losses per report day, dimension set and channel subtype."""
    window = scheduled_window(spark, tables_dir, spec)
    return kpi_aggregate(enriched_payments(EventSources.from_dir(spark, tables_dir), window, spec))


def channel_daily_kpi_frame(sources: EventSources, window: RefreshWindow, spec: ReportSpec) -> DataFrame:
    """Per report day and channel subtype: payments (fan-out counted) and their exact amount."""
    latest = restate_window(
        sources.events, window, spec.event_types, spec.receipt_upper_bound, columns=("event_id", "office_id", "amount_usd")
    )
    return (
        enrich_left(latest.select("report_date", "office_id", "amount_usd"), sources.lookup)
        .groupBy("report_date", "channel_subtype")
        .agg(F.count(F.lit(1)).alias("count_of_payments"), money_sum("amount_usd").alias("transaction_amount_usd"))
    )


def channel_daily_kpi(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Daily payment count and amount per channel subtype: the refresh's minimum slice."""
    window = scheduled_window(spark, tables_dir, spec)
    return channel_daily_kpi_frame(EventSources.from_dir(spark, tables_dir), window, spec)


# ---- the window -----------------------------------------------------------------------------
def last_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's latest Done end time and number of distinct Done rows."""
    return last_success_by_report(read_named(spark, tables_dir, "report_runs"))


def refresh_window(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The scheduled run's window, as one row; raises when the report cannot run."""
    return window_frame(spark, scheduled_window(spark, tables_dir, spec))


def refresh_windows_all_reports(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = SCHEDULED_AS_OF, lookback_days: int = 120
) -> DataFrame:
    """Every logged report's window at the run date, or why it cannot run."""
    return windows_by_report(read_named(spark, tables_dir, "report_runs"), as_of, lookback_days)

