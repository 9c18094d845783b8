"""Keep a whole-history report current by applying only what newly arrived events change.

Each run reads the events that arrived since the last one and finds the payments whose newest version
they replace. It stores these payments' old and new versions, then publishes how the report's groups
moved. The report is the sum of all published changes; the first run publishes the whole report.

Layout under the root folder, one folder a run:

    payments/<run end>-<id>/   versions that joined the report (step 1) or left it (step -1)
    changes/<run end>-<id>/    changes of the report's groups; writing them completes the run

A run that stops early leaves folders that nobody reads, and is done again by the next call.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import day_start, instant, midnight, millis_to_instant, ts_lit
from daymark.operators.enrich import attach_side_measures, broadcast_if_small, enrich_left
from daymark.operators.filters import filter_event_types
from daymark.operators.versions import latest_per_key
from daymark.plans.config import DAILY_KPI, HISTORY_START, SCHEDULED_AS_OF, ReportSpec
from daymark.plans.extract import VERSION_COLUMNS, with_receipt
from daymark.plans.report import prepare_sources
from daymark.schemas import DIMENSIONS, MONEY_SUM
from daymark.session import scratch_dir
from daymark.sources.tables import EventSources, written_folders

GROUP = ("create_timestamp", *DIMENSIONS, "channel_subtype")
FIRST_RUN = dt.datetime(2025, 12, 22, tzinfo=dt.timezone.utc)


def finished_runs(spark: SparkSession, root: str) -> dict[dt.datetime, str]:
    """The folder name of each finished run, by the run's end."""
    folders = written_folders(spark, f"{root}/changes", "_SUCCESS")
    return {dt.datetime.strptime(name.split("-")[0], "%Y%m%dT%H%M%S%z"): name for name in folders}


def _read(spark: SparkSession, root: str, kind: str, runs: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{root}/{kind}/{run}" for run in runs])


def moved_payments(arrived: DataFrame, standing: DataFrame | None) -> DataFrame:
    """Versions that the arrived ones bring into the report (`step` 1) or push out of it (-1).

    `standing` holds the versions of earlier runs; only those of the payments that arrived are used, and
    the others are left out where they are read, unless too many payments arrived to tell every task.
    """
    new = latest_per_key(arrived, "lifecycle_id", VERSION_COLUMNS)
    if standing is None:
        return new.withColumn("step", F.lit(1))
    new = new.checkpoint()
    touched = broadcast_if_small(new.select(F.col("lifecycle_id").alias("_id")))
    old = standing.where("step = 1").join(touched, F.expr("lifecycle_id <=> _id"), "left_semi").drop("step")
    old = latest_per_key(old, "lifecycle_id", VERSION_COLUMNS)
    newest = latest_per_key(old.unionByName(new), "lifecycle_id", VERSION_COLUMNS)
    # A payment that keeps its version is in both and cancels out.
    both = newest.withColumn("step", F.lit(1)).unionByName(old.withColumn("step", F.lit(-1)))
    return both.groupBy("lifecycle_id", *VERSION_COLUMNS).agg(F.sum("step").cast("int").alias("step")).where("step != 0")


def group_changes(moved: DataFrame, sources: EventSources) -> DataFrame:
    """How the moved versions change the measures of the report's groups; groups that stay are left out."""
    with_losses = attach_side_measures(with_receipt(moved), sources.measures)
    rows = enrich_left(with_losses, sources.lookup, fits_broadcast=sources.lookup_fits_broadcast)

    def total(measure: F.Column, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.col("step") * measure), F.lit(0)).cast(kind)

    changes = rows.withColumn("create_timestamp", day_start(F.col("report_date"))).groupBy(*GROUP).agg(
        total(F.lit(1), "long").alias("payments_change"),
        total(F.col("amount_usd"), MONEY_SUM.simpleString()).alias("amount_change"),
        total(F.col("loss_amount"), MONEY_SUM.simpleString()).alias("loss_amount_change"),
        total(F.col("loss_count"), "long").alias("loss_count_change"),
    )
    return changes.where(
        "payments_change != 0 OR amount_change != 0 OR loss_amount_change != 0 OR loss_count_change != 0"
    )


def apply_arrivals(
    root: str, sources: EventSources, run_ends: Sequence[dt.datetime], start: dt.datetime = HISTORY_START
) -> None:
    """Bring the report under `root` up to each run end in turn; finished runs are skipped.

    `sources` come from `prepare_sources`. An event arrives when it is both received and ingested.
    Events received or ingested before `start` never count, as in a full rebuild.
    """
    spark = sources.events.sparkSession
    received = millis_to_instant(F.col("received_at_ms"))
    events = sources.events.where((received >= ts_lit(start)) & (F.col("ingested_at") >= ts_lit(start)))
    events = events.withColumn("arrived_at", F.greatest(received, "ingested_at"))
    sources = replace(sources, measures=broadcast_if_small(sources.measures))
    done = finished_runs(spark, root)
    for end in sorted(map(instant, run_ends)):
        if end in done:
            continue
        since = max(done, default=instant(start))
        if end <= since:
            raise ValueError(f"a run that ends at {end} cannot follow one that ended at {since}")
        arrived = events.where((F.col("arrived_at") >= ts_lit(since)) & (F.col("arrived_at") < ts_lit(end)))
        standing = _read(spark, root, "payments", list(done.values())) if done else None
        run = f"{end:%Y%m%dT%H%M%S%z}-{uuid.uuid4().hex}"
        moved_payments(arrived, standing).write.parquet(f"{root}/payments/{run}")
        changes = group_changes(_read(spark, root, "payments", [run]), sources)
        changes.select(ts_lit(end).alias("run_end"), "*").write.parquet(f"{root}/changes/{run}")
        done[end] = run


def published_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes of all finished runs; the first run's are the whole report."""
    return _read(spark, root, "changes", list(finished_runs(spark, root).values()))


def standing_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the last finished run: the sum of all changes of each group."""
    sums = published_changes(spark, root).groupBy(*GROUP).agg(
        F.sum("payments_change").alias("count_of_payments"),
        F.sum("amount_change").cast(MONEY_SUM).alias("transaction_amount_usd"),
        F.sum("loss_amount_change").cast(MONEY_SUM).alias("loss_amount"),
        F.sum("loss_count_change").alias("loss_count"),
    )
    return sums.where("count_of_payments != 0")


def kpi_delta_refresh(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The changes that ten daily runs publish after the report first stood for the history before them."""
    root = scratch_dir(spark, "report-changes")
    tables = EventSources.from_dir(spark, tables_dir)
    events = tables.events.select("lifecycle_id", "event_type", "ingested_at", *VERSION_COLUMNS)
    sources = prepare_sources(replace(tables, events=events), spec)
    days = (midnight(SCHEDULED_AS_OF) - FIRST_RUN).days
    apply_arrivals(root, sources, [FIRST_RUN + dt.timedelta(days=day) for day in range(days + 1)])
    return published_changes(spark, root).where(F.col("run_end") > ts_lit(FIRST_RUN))
