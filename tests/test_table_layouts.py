"""Tables stored as files, folders, day-partitioned folders or not filled yet; logs folded by others."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daymark.functions.clocks import utc_date
from daymark.plans import audits, reconcile, reports, steps
from daymark.plans.config import CHANNEL_MIX, DAILY_KPI
from daymark.plans.refresh import refresh_report
from daymark.plans.store import MartStore, StoreCompacted
from daymark.schemas import KPI_MART, PAYMENT_EVENTS, REPORT_RUNS
from daymark.sources.tables import EventSources, SchemaMismatch

AS_OF = dt.datetime(2026, 1, 1, 6, tzinfo=dt.timezone.utc)
FIRST_DAY = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def rows_of(frame):
    return sorted(map(repr, frame.collect()))


@pytest.fixture(scope="module")
def by_day(spark, sf0001, tmp_path_factory):
    """The tables with the event store as a folder per ingestion day."""
    folder = tmp_path_factory.mktemp("by-day")
    for name in ("office_channels", "loss_cases", "report_runs"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    events = spark.read.parquet(f"{sf0001}/payment_events.parquet")
    days = events.withColumn("ingest_date", utc_date(F.col("ingested_at"))).repartition(1)
    days.write.partitionBy("ingest_date").parquet(f"{folder}/payment_events.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        steps.filter_ingest_window_job,
        steps.late_event_restatement,
        audits.lookup_fanout_audit,
        audits.unmatched_offices,
        audits.dimension_value_profile,
        audits.late_arrivals_by_day,
        audits.dropped_before_window,
        audits.pending_next_run,
        reports.fraud_alert_kpi,
        reports.currency_corridor_kpi,
        reports.office_top_k_daily,
    ],
)
def test_window_reads_skip_days(spark, sf0001, by_day, job):
    found = job(spark, by_day)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("formatted")
    assert "PartitionFilters: [isnotnull(ingest_date" in plan.getvalue()
    assert found.count() == job(spark, sf0001).count()


def test_empty_and_mistyped_tables(spark, tmp_path):
    for name in ("report_runs", "kpi_mart"):
        os.mkdir(tmp_path / f"{name}.parquet")
    assert steps.run_log_typed_read(spark, str(tmp_path)).schema == REPORT_RUNS
    assert steps.run_log_typed_read(spark, str(tmp_path)).count() == 0
    assert steps.kpi_mart_typed_read(spark, str(tmp_path)).schema == KPI_MART
    wrong = spark.createDataFrame([], PAYMENT_EVENTS).withColumn("event_id", F.col("event_id").cast("string"))
    wrong.write.parquet(f"{tmp_path}/payment_events.parquet")
    with pytest.raises(SchemaMismatch, match="event_id"):
        steps.payment_events_typed_read(spark, str(tmp_path))


def test_full_history_needs_no_run_log(spark, sf0001, tmp_path):
    for name in ("payment_events", "office_channels", "loss_cases"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    for job in (reconcile.kpi_history_full_rebuild, reports.weekly_loss_rollup):
        assert job(spark, str(tmp_path)).count() == job(spark, sf0001).count() > 0


def test_run_committed_after_another_process_folds_the_log(spark, sf0001, tmp_path):
    sources = EventSources.from_dir(spark, sf0001)
    daily = MartStore.create(spark, str(tmp_path / "store"))
    refresh_report(daily, sources, DAILY_KPI, AS_OF, FIRST_DAY)
    other = MartStore.open(spark, daily.root)
    daily.fold_log()
    run = refresh_report(other, sources, CHANNEL_MIX, AS_OF, FIRST_DAY)
    for store in (other, MartStore.open(spark, daily.root)):
        assert store.visible_rows(CHANNEL_MIX.report_name).count() == run.rows_written > 0
        assert store.visible_rows(DAILY_KPI.report_name).count() > 0
    stale = MartStore.open(spark, daily.root)
    other.compact()
    with pytest.raises(StoreCompacted):
        refresh_report(stale, sources, CHANNEL_MIX, AS_OF + dt.timedelta(days=1))
    assert other.visible_rows(CHANNEL_MIX.report_name).count() == run.rows_written


def test_straddling_payments(spark, sf0001, tmp_path):
    """Made-up events: one payment on both sides of the window start, one inside, one before it."""
    shutil.copy(f"{sf0001}/report_runs.parquet", tmp_path)
    window = steps.scheduled_window(spark, sf0001)
    before, inside = (window.start + dt.timedelta(days=days) for days in (-3, 3))
    made = [("both", before), ("both", inside), ("inside", inside), ("inside", inside), ("before", before)]
    rows = [
        {"event_id": i, "lifecycle_id": key, "event_type": "transfer_initiation", "occurred_at": at, "ingested_at": at,
         "received_at_ms": int(at.timestamp() * 1000)}
        for i, (key, at) in enumerate(made)
    ]
    full = [tuple(row.get(name) for name in PAYMENT_EVENTS.fieldNames()) for row in rows]
    spark.createDataFrame(full, PAYMENT_EVENTS).write.parquet(f"{tmp_path}/payment_events.parquet")
    found = audits.straddling_versions(spark, str(tmp_path)).collect()
    assert [row["lifecycle_id"] for row in found] == ["both"]


def test_every_report_keeps_the_same_copy_of_an_event(spark, sf0001, tmp_path):
    """Made-up copies of one event: one has an office and no amount, the other an amount and no office."""
    for name in ("report_runs", "office_channels", "loss_cases"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    at = steps.scheduled_window(spark, sf0001).start + dt.timedelta(days=3)
    event = {"event_id": 1, "lifecycle_id": "p", "event_type": "transfer_initiation", "occurred_at": at,
             "ingested_at": at, "received_at_ms": int(at.timestamp() * 1000)}
    copies = [{**event, "office_id": "OFFICE01"}, {**event, "amount_usd": Decimal("10.00")}]
    full = [tuple(row.get(name) for name in PAYMENT_EVENTS.fieldNames()) for row in copies]
    spark.createDataFrame(full, PAYMENT_EVENTS).write.parquet(f"{tmp_path}/payment_events.parquet")
    assert [row["office_id"] for row in steps.late_event_restatement(spark, str(tmp_path)).collect()] == ["OFFICE01"]
    for job in (reports.fraud_alert_kpi, reports.currency_corridor_kpi, reports.weekly_loss_rollup):
        assert [(row["payments"], row["amount"]) for row in job(spark, str(tmp_path)).collect()] == [(1, None)]
