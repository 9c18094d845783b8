"""Approximate statistics over the event history: distinct payments, lag and amount quantiles,
heavy-hitter offices.

Distinct counts use HyperLogLog++ and quantiles use Spark's percentile sketch; both merge
partial sketches from every task, so no group is ever collected in one place. Heavy hitters
are counted exactly: a per-office count combines on the map side and has one row per
office, which is cheaper than a sketch and within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import millis_to_instant, utc_date
from daymark.functions.lags import ingest_lag_micros
from daymark.functions.text import matches_types
from daymark.operators.enrich import enrich_left
from daymark.plans.audits import WHITE_SPACE_EDGES
from daymark.plans.config import DAILY_KPI, ReportSpec
from daymark.plans.extract import restate_window
from daymark.plans.steps import scheduled_window
from daymark.session import ensure_checkpoint_dir
from daymark.sources.tables import EventSources, read_named

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five deviations away.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy, well inside 1% of n.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = (0.5, 0.9, 0.99, 0.999)
AMOUNT_QUANTILES = (0.5, 0.99)
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_payments_daily(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Estimated distinct payments received per UTC day over the whole history."""
    events = read_named(spark, tables_dir, "payment_events").where(
        matches_types(F.col("event_type"), spec.event_types)
        & F.col("lifecycle_id").isNotNull()
        & F.col("received_at_ms").isNotNull()
    )
    return events.groupBy(utc_date(millis_to_instant(F.col("received_at_ms"))).alias("received_date")).agg(
        F.approx_count_distinct("lifecycle_id", DISTINCT_RSD).alias("payments")
    )


def approx_ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate receipt-to-ingestion lag quantiles (seconds) per normalised event type."""
    events = read_named(spark, tables_dir, "payment_events").where(
        F.col("received_at_ms").isNotNull() & F.col("event_type").isNotNull()
    )
    lag_seconds = ingest_lag_micros(F.col("ingested_at"), F.col("received_at_ms")).cast("double") / F.lit(1e6)
    kind = F.lower(F.regexp_replace("event_type", WHITE_SPACE_EDGES, ""))
    grouped = events.groupBy(kind.alias("event_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(lag_seconds, list(LAG_QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return grouped.select(
        "event_type",
        "rows",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99", "p999"))],
    )


def approx_amount_quantiles_by_channel(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Approximate median and 99th percentile payment amount per channel subtype in the window."""
    window = scheduled_window(spark, tables_dir, spec)
    sources = EventSources.from_dir(spark, tables_dir)
    latest = restate_window(sources.events, window, spec.event_types, columns=("office_id", "amount_usd"))
    rows = enrich_left(latest, sources.lookup).where(F.col("amount_usd").isNotNull())
    grouped = rows.groupBy("channel_subtype").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx(F.col("amount_usd").cast("double"), list(AMOUNT_QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return grouped.select("channel_subtype", "payments", F.col("q")[0].alias("median"), F.col("q")[1].alias("p99"))


def heavy_hitter_offices(spark: SparkSession, tables_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Offices holding at least `share` of all event rows with a known office."""
    events = read_named(spark, tables_dir, "payment_events").where(F.col("office_id").isNotNull())
    ensure_checkpoint_dir(spark)
    # One row per office, read twice: for the total and for the result.
    per_office = events.groupBy("office_id").agg(F.count(F.lit(1)).alias("approx_rows")).checkpoint()
    total = per_office.agg(F.sum("approx_rows").alias("n")).collect()[0]["n"] or 0
    return per_office.where(F.col("approx_rows") >= F.lit(share * total)).select(
        "office_id", "approx_rows", (F.col("approx_rows") / F.lit(float(total))).alias("share")
    )
