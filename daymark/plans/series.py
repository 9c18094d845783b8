"""The report's rows for a series of daily runs, found in one pass over the events.

Consecutive daily runs read nearly the same window, and most of their rows are the same. Here each payment
version is kept with the runs in which it is the newest of its payment, and each group of the report
with the runs in which its figures hold. The rows of one run are then a filter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.clocks import midnight, millis_to_instant, ts_lit, utc_date
from daymark.operators.aggregate import kpi_aggregate
from daymark.operators.filters import filter_event_types
from daymark.operators.versions import latest_per_key
from daymark.plans.config import ReportSpec
from daymark.plans.extract import VERSION_COLUMNS, with_receipt
from daymark.plans.report import with_measures
from daymark.plans.window import RefreshWindow
from daymark.schemas import DIMENSIONS, MONEY_SUM
from daymark.session import scratch_dir
from daymark.sources.tables import EventSources

GROUP = ("create_timestamp", *DIMENSIONS, "channel_subtype")
MEASURES = {
    "count_of_payments": "bigint",
    "transaction_amount_usd": MONEY_SUM.simpleString(),
    "loss_amount": MONEY_SUM.simpleString(),
    "loss_count": "bigint",
}


@dataclass(frozen=True)
class DailySeries:
    """Rows of the runs that end on each day from `first_end` to `last_end` and follow a run the day before.

    `figures` has the report's groups with the range of run ends, `since` to before `until`, in which
    their measures hold.
    """

    figures: DataFrame
    spec: ReportSpec
    first_end: dt.date
    last_end: dt.date

    def covers(self, window: RefreshWindow) -> bool:
        starts = midnight(window.end.date() - dt.timedelta(days=self.spec.lookback_days + 1))
        return self.first_end <= window.end.date() <= self.last_end and window.start == starts

    def rows(self, window: RefreshWindow) -> DataFrame:
        """What `report_rows` gives for a window that the series covers."""
        end = F.lit(window.end.date())
        return self.figures.where((F.col("since") <= end) & (F.col("until") > end)).select(
            F.lit(self.spec.report_name).alias("report_name"),
            "create_timestamp",
            *DIMENSIONS,
            "transaction_amount_usd",
            "count_of_payments",
            "loss_amount",
            "loss_count",
            "channel_subtype",
            ts_lit(window.end).alias("load_datetime"),
        )


def newest_versions(sources: EventSources, spec: ReportSpec, first_end: dt.date, last_end: dt.date) -> DataFrame:
    """Each payment's newest version for every run end, as ranges of run ends (`since`, before `until`)."""
    received = utc_date(millis_to_instant(F.col("received_at_ms")))
    ingested = utc_date(F.col("ingested_at"))
    known = F.greatest(received, ingested) if spec.receipt_upper_bound else ingested
    # The runs whose window holds the version: from the day after it is known until its first day is too old.
    since = F.greatest(F.date_add(known, 1), F.lit(first_end))
    until = F.least(F.date_add(F.least(received, ingested), spec.lookback_days + 2), F.lit(last_end + dt.timedelta(days=1)))
    versions = (
        filter_event_types(sources.events, spec.event_types)
        .where(F.col("received_at_ms").isNotNull())
        .select("lifecycle_id", *VERSION_COLUMNS, since.alias("_in"), until.alias("_out"))
        .where("_in < _out")
    )
    # Of versions in the same windows only the newest counts, so a payment has few rows from here on.
    versions = latest_per_key(versions, ("lifecycle_id", "_in", "_out"), VERSION_COLUMNS)
    entered, left = (F.expr(f"collect_set({day}) OVER (PARTITION BY lifecycle_id)") for day in ("_in", "_out"))
    changes = versions.withColumn("_days", F.array_sort(F.array_union(entered, left)))
    within = changes.withColumn("_days", F.expr("filter(_days, day -> day BETWEEN _in AND _out)"))
    ranges = within.withColumn("_at", F.explode(F.expr("sequence(1, size(_days) - 1)"))).select(
        "lifecycle_id", *VERSION_COLUMNS, F.expr("_days[_at - 1]").alias("since"), F.expr("_days[_at]").alias("until")
    )
    return latest_per_key(ranges, ("lifecycle_id", "since", "until"), VERSION_COLUMNS)


def daily_series(sources: EventSources, spec: ReportSpec, first_end: dt.date, last_end: dt.date) -> DailySeries:
    """Find the rows of all daily runs that end from `first_end` to `last_end`.

    The figures are written to a scratch folder once.
    """
    newest = with_receipt(newest_versions(sources, spec, first_end, last_end))
    parts = kpi_aggregate(with_measures(newest, sources, spec), (*DIMENSIONS, "since", "until"))
    # Every part raises its group's figures on the day it begins and lowers them on the day it ends.
    known = {f"{name}_known": F.col(name).isNotNull().cast("int") for name in MEASURES}
    steps = parts.withColumns(known).withColumn("step", F.explode(F.array(F.lit(1), F.lit(-1))))
    day = F.when(F.col("step") == 1, F.col("since")).otherwise(F.col("until")).alias("since")
    sums = [F.sum(F.col("step") * F.coalesce(name, F.lit(0))).alias(name) for name in (*MEASURES, *known)]
    steps = steps.select(*GROUP, "step", *MEASURES, *known, day).groupBy(*GROUP, "since").agg(*sums)
    group = f"PARTITION BY {', '.join(GROUP)} ORDER BY since"
    totals = {name: F.expr(f"sum({name}) OVER ({group})") for name in (*MEASURES, *known)}
    figures = steps.select(
        *GROUP, "since", F.expr(f"lead(since) OVER ({group})").alias("until"), *[t.alias(n) for n, t in totals.items()]
    ).where("count_of_payments > 0")
    measures = [F.when(F.col(f"{n}_known") > 0, F.col(n)).cast(kind).alias(n) for n, kind in MEASURES.items()]
    path = f"{scratch_dir(newest.sparkSession, 'daily-series')}/figures"
    figures.select(*GROUP, "since", "until", *measures).write.parquet(path)
    return DailySeries(newest.sparkSession.read.parquet(path), spec, first_end, last_end)
