"""Reports derived from the refresh's newest payment versions over the scheduled window.

Each groups the restated payments (or the channel-level daily rows) a different way:
screening dimensions, currency corridors, busiest offices, day-over-day change, channel
mix, losses per channel, and a weekly loss roll-up over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.functions.clocks import midnight, week_start
from daymark.operators.aggregate import money_sum
from daymark.operators.enrich import attach_side_measures, enrich_left, loss_measures
from daymark.plans.config import DAILY_KPI, HISTORY_START, SCHEDULED_AS_OF, ReportSpec
from daymark.plans.extract import restate_window
from daymark.plans.steps import channel_daily_kpi_frame, scheduled_window
from daymark.plans.window import RefreshWindow
from daymark.schemas import ALERT_DIMENSIONS, MONEY_SUM
from daymark.sources.tables import EventSources, read_events

TOP_OFFICES = 5


def _latest(spark: SparkSession, tables_dir: str, spec: ReportSpec, columns) -> DataFrame:
    window = scheduled_window(spark, tables_dir, spec)
    return restate_window(read_events(spark, tables_dir), window, spec.event_types, columns=columns)


def fraud_alert_kpi(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Daily payments and amounts by the screening and alert dimensions (no lookup, no fan-out)."""
    latest = _latest(spark, tables_dir, spec, ("amount_usd",) + ALERT_DIMENSIONS)
    return latest.groupBy("report_date", *ALERT_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("payments"), money_sum("amount_usd").alias("amount")
    )


def currency_corridor_kpi(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Monthly payment volume and value per sender and receiver currency, as written."""
    latest = _latest(
        spark, tables_dir, spec, ("amount_usd", "sender_transaction_currency", "receiver_transaction_currency")
    )
    return latest.groupBy(
        F.trunc("report_date", "month").alias("month"), "sender_transaction_currency", "receiver_transaction_currency"
    ).agg(F.count(F.lit(1)).alias("payments"), money_sum("amount_usd").alias("amount"))


def office_top_k_daily(
    spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI, k: int = TOP_OFFICES
) -> DataFrame:
    """The k busiest offices of each report day by surviving payments (ties: office id, binary)."""
    latest = _latest(spark, tables_dir, spec, ("office_id", "amount_usd")).where(F.col("office_id").isNotNull())
    per_office = latest.groupBy("report_date", "office_id").agg(
        F.count(F.lit(1)).alias("payments"), money_sum("amount_usd").alias("amount")
    )
    # Ranking runs on the per-office aggregate: at most one row per office and day.
    order = Window.partitionBy("report_date").orderBy(F.col("payments").desc(), F.col("office_id").asc())
    ranked = per_office.withColumn("office_rank", F.row_number().over(order))
    return ranked.where(F.col("office_rank") <= k).select("report_date", "office_rank", "office_id", "payments", "amount")


def kpi_day_over_day_change(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Per channel subtype and day: payments, the previous calendar day's payments, the change."""
    window = scheduled_window(spark, tables_dir, spec)
    daily = channel_daily_kpi_frame(EventSources.from_dir(spark, tables_dir), window, spec).select(
        "report_date", "channel_subtype", "count_of_payments"
    )
    previous = daily.select(
        F.date_add("report_date", 1).alias("_day"),
        F.col("channel_subtype").alias("_subtype"),
        F.col("count_of_payments").alias("previous_count"),
    )
    joined = daily.join(
        previous,
        (daily["report_date"] == previous["_day"]) & daily["channel_subtype"].eqNullSafe(previous["_subtype"]),
        "left",
    )
    return joined.select(
        "report_date",
        "channel_subtype",
        "count_of_payments",
        "previous_count",
        (F.col("count_of_payments") - F.col("previous_count")).alias("change"),
    )


def channel_mix_share(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Each channel subtype's share of the day's payments."""
    window = scheduled_window(spark, tables_dir, spec)
    daily = channel_daily_kpi_frame(EventSources.from_dir(spark, tables_dir), window, spec)
    totals = daily.groupBy(F.col("report_date").alias("_day")).agg(F.sum("count_of_payments").alias("day_total"))
    joined = daily.join(totals, daily["report_date"] == totals["_day"])
    return joined.select(
        "report_date",
        "channel_subtype",
        "count_of_payments",
        F.col("day_total").cast("long").alias("day_total"),
        (F.col("count_of_payments") / F.col("day_total")).alias("share"),
    )


def _with_losses(sources: EventSources, window: RefreshWindow, spec: ReportSpec, columns) -> DataFrame:
    latest = restate_window(sources.events, window, spec.event_types, spec.receipt_upper_bound, columns=columns)
    return attach_side_measures(latest, loss_measures(sources.loss_cases, spec.loss_types))


def loss_rate_by_channel(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Manual-authorisation loss against payment value per channel subtype over the window."""
    window = scheduled_window(spark, tables_dir, spec)
    sources = EventSources.from_dir(spark, tables_dir)
    rows = enrich_left(_with_losses(sources, window, spec, ("office_id", "amount_usd")), sources.lookup)
    grouped = rows.groupBy("channel_subtype").agg(
        F.count(F.lit(1)).alias("payments"),
        money_sum("amount_usd").alias("amount"),
        F.coalesce(F.sum("loss_count"), F.lit(0)).cast("long").alias("loss_count"),
        F.coalesce(F.sum("loss_amount"), F.lit(0)).cast(MONEY_SUM).alias("loss_amount"),
    )
    rate = F.when(
        F.col("amount").isNotNull() & (F.col("amount") != 0),
        F.col("loss_amount").cast("double") / F.col("amount").cast("double"),
    )
    return grouped.withColumn("loss_rate", rate)


def weekly_loss_rollup(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Weekly payments and manual-authorisation losses over the whole history (weeks start Monday)."""
    window = RefreshWindow(spec.report_name, None, HISTORY_START, midnight(SCHEDULED_AS_OF))
    rows = _with_losses(EventSources.from_dir(spark, tables_dir), window, spec, ("amount_usd",))
    return rows.groupBy(week_start(F.col("report_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        money_sum("amount_usd").alias("amount"),
        F.coalesce(F.sum("loss_count"), F.lit(0)).cast("long").alias("loss_count"),
        F.coalesce(F.sum("loss_amount"), F.lit(0)).cast(MONEY_SUM).alias("loss_amount"),
    )
