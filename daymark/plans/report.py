"""Build a report's rows for one refresh window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.clocks import ts_lit
from daymark.operators.aggregate import kpi_aggregate
from daymark.operators.enrich import BROADCAST_ROW_LIMIT, attach_side_measures, enrich_left, loss_measures
from daymark.operators.filters import filter_event_types
from daymark.plans.config import ReportSpec
from daymark.plans.extract import restate_window
from daymark.plans.layout import write_by_day
from daymark.plans.window import RefreshWindow
from daymark.schemas import DIMENSIONS, KPI_MART
from daymark.session import ensure_checkpoint_dir, scratch_dir
from daymark.sources.tables import EventSources


# Up to this many events, a series of runs reads one stored table faster than a folder for each day.
ROWS_WITHOUT_DAYS = 5_000_000


def enriched_payments(sources: EventSources, window: RefreshWindow, spec: ReportSpec) -> DataFrame:
    """Newest version per payment in the window, with loss measures and channel subtype."""
    return with_measures(restate_window(sources.events, window, spec.event_types, spec.receipt_upper_bound), sources, spec)


def with_measures(latest: DataFrame, sources: EventSources, spec: ReportSpec) -> DataFrame:
    """Payments with their loss measures and channel subtype."""
    measures = sources.measures if sources.measures is not None else loss_measures(sources.loss_cases, spec.loss_types)
    with_losses = attach_side_measures(latest, measures)
    return enrich_left(with_losses, sources.lookup, fits_broadcast=sources.lookup_fits_broadcast)


def prepare_sources(sources: EventSources, spec: ReportSpec, folder: str | None = None) -> EventSources:
    """Settle, once for a series of runs of `spec`, what every run would otherwise recompute.

    The events are narrowed to the report's types and written as a Parquet table
    partitioned by ingestion day under `folder` (by default a fresh folder under the
    session's checkpoint root), so each run reads only the days of its window and its time
    filters still reach the scan. A small event table is checkpointed instead. The per-payment
    loss measures are computed once and checkpointed, and the lookup's broadcast size check is
    made once.
    """
    spark = sources.events.sparkSession
    ensure_checkpoint_dir(spark)
    events = filter_event_types(sources.events, spec.event_types)
    if folder is None and events.count() <= ROWS_WITHOUT_DAYS:
        events = events.checkpoint()
    else:
        events = write_by_day(events, f"{folder or scratch_dir(spark, 'prepared-events')}/events")
    measures = loss_measures(sources.loss_cases, spec.loss_types).checkpoint(eager=True)
    fits = sources.lookup.where(F.col("lookup_key").isNotNull()).count() <= BROADCAST_ROW_LIMIT
    return EventSources(events, sources.lookup, sources.loss_cases, measures=measures, lookup_fits_broadcast=fits)


def report_rows(sources: EventSources, window: RefreshWindow, spec: ReportSpec) -> DataFrame:
    """The mart rows a run of `spec` over `window` writes, all mart columns but run_id."""
    grouped = kpi_aggregate(enriched_payments(sources, window, spec))
    return grouped.select(
        F.lit(spec.report_name).alias("report_name"),
        "create_timestamp",
        *DIMENSIONS,
        "transaction_amount_usd",
        "count_of_payments",
        "loss_amount",
        "loss_count",
        "channel_subtype",
        ts_lit(window.end).alias("load_datetime"),
    )


def align_to_mart(rows: DataFrame) -> DataFrame:
    """Bind rows to the mart by column name; mart columns the rows lack become NULL."""
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in KPI_MART.fields
        ]
    )
