"""An event table laid out by ingestion day gives the same report, reading only the window's days."""

from __future__ import annotations

import contextlib
import io
import shutil
import tempfile

from pyspark.sql import functions as F

from daymark.functions.clocks import utc_date
from daymark.plans.config import DAILY_KPI
from daymark.plans.report import report_rows
from daymark.plans.steps import scheduled_window
from daymark.sources.tables import EventSources


def test_partitioned_events_prune_and_match(spark, sf001):
    folder = tempfile.mkdtemp(prefix="daymark-partitioned-")
    for name in ("office_channels", "loss_cases", "report_runs"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    events.withColumn("ingest_date", utc_date(F.col("ingested_at"))).write.partitionBy("ingest_date").parquet(
        f"{folder}/payment_events.parquet"
    )
    window = scheduled_window(spark, sf001)
    plain = report_rows(EventSources.from_dir(spark, sf001), window, DAILY_KPI)
    pruned = report_rows(EventSources.from_dir(spark, folder), window, DAILY_KPI)
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, pruned.collect()))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.explain("formatted")
    assert "PartitionFilters: [isnotnull(ingest_date" in out.getvalue()
