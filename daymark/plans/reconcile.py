"""Full rebuilds of the report, and the comparison of the incremental mart with one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import midnight, ts_lit, utc_date
from daymark.plans.config import DAILY_KPI, HISTORY_START, SCHEDULED_AS_OF, ReportSpec
from daymark.plans.report import report_rows
from daymark.plans.steps import scheduled_window
from daymark.plans.store import visible_rows
from daymark.plans.window import RefreshWindow
from daymark.schemas import MONEY_SUM
from daymark.sources.tables import EventSources, read_named


def full_rebuild(sources: EventSources, spec: ReportSpec, start, end) -> DataFrame:
    """The report rebuilt from all history in one pass over [start, end)."""
    return report_rows(sources, RefreshWindow(spec.report_name, None, start, end), spec)


def kpi_history_full_rebuild(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The report rebuilt from the start of the history to the scheduled run's day, without a run log."""
    return full_rebuild(EventSources.from_dir(spark, tables_dir), spec, HISTORY_START, midnight(SCHEDULED_AS_OF))


def daily_totals(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.groupBy(utc_date(F.col("create_timestamp")).alias("report_date")).agg(
        F.sum("count_of_payments").alias(f"{prefix}_payments"),
        F.sum("transaction_amount_usd").cast(MONEY_SUM).alias(f"{prefix}_amount"),
    )


def incremental_vs_full_reconciliation(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Per report day: the visible mart's payments and amount against a full rebuild's."""
    mart = read_named(spark, tables_dir, "kpi_mart").where(F.col("report_name") == spec.report_name)
    shown = visible_rows(mart, read_named(spark, tables_dir, "report_runs")).where(
        F.col("create_timestamp").isNotNull()
    )
    rebuilt = kpi_history_full_rebuild(spark, tables_dir, spec)
    joined = daily_totals(shown, "mart").join(daily_totals(rebuilt, "rebuilt"), "report_date", "full")
    mart_n = F.coalesce(F.col("mart_payments"), F.lit(0)).cast("long")
    rebuilt_n = F.coalesce(F.col("rebuilt_payments"), F.lit(0)).cast("long")
    return joined.select(
        "report_date",
        mart_n.alias("mart_payments"),
        rebuilt_n.alias("rebuilt_payments"),
        "mart_amount",
        "rebuilt_amount",
        ((mart_n == rebuilt_n) & F.col("mart_amount").eqNullSafe(F.col("rebuilt_amount"))).alias("matches"),
    )


def restatement_impact(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Per report day from the scheduled window's start: payments and amount readers see now
    against what the scheduled run would write, before running it (nothing is written).

    Days the run would empty and days it would add both appear; `changed` marks the days
    whose payments or amount the run restates.
    """
    window = scheduled_window(spark, tables_dir, spec)
    mart = read_named(spark, tables_dir, "kpi_mart").where(F.col("report_name") == spec.report_name)
    shown = visible_rows(mart, read_named(spark, tables_dir, "report_runs")).where(
        F.col("create_timestamp") >= ts_lit(window.start)
    )
    fresh = report_rows(EventSources.from_dir(spark, tables_dir), window, spec)
    joined = daily_totals(shown, "visible").join(daily_totals(fresh, "restated"), "report_date", "full")
    before = F.coalesce(F.col("visible_payments"), F.lit(0)).cast("long")
    after = F.coalesce(F.col("restated_payments"), F.lit(0)).cast("long")
    return joined.select(
        "report_date",
        before.alias("visible_payments"),
        after.alias("restated_payments"),
        (after - before).alias("payment_change"),
        "visible_amount",
        "restated_amount",
        (~((before == after) & F.col("visible_amount").eqNullSafe(F.col("restated_amount")))).alias("changed"),
    )
