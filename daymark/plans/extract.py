"""Re-read the refresh window and keep the newest version of each payment.

Filters run before ranking, so a newer event of another type never displaces a payment.
A version counts when its type is listed (lower-cased, untrimmed), it was ingested in
[start, end) and it was received in [start, end) (epoch milliseconds). Events received
before the start drop; events ingested at or after the end wait for a later run. Because the
whole lookback is re-read, late events restate days already reported.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.clocks import millis_to_instant, utc_date
from daymark.operators.filters import filter_event_types, filter_ingest_window, filter_received_window
from daymark.operators.versions import latest_per_key
from daymark.plans.window import RefreshWindow
from daymark.schemas import DIMENSIONS
from daymark.sources.tables import INGEST_DATE

VERSION_COLUMNS = ("event_id", "occurred_at", "received_at_ms", "office_id", "amount_usd") + DIMENSIONS


def ingested_days(events: DataFrame, start: dt.datetime, end: dt.datetime | None) -> DataFrame:
    """Skip whole days of an event table laid out by ingestion day that lie outside [start, end)."""
    if INGEST_DATE not in events.columns:
        return events
    events = events.where(F.col(INGEST_DATE) >= F.lit(start.date()))
    if end is None:
        return events
    return events.where(F.col(INGEST_DATE) <= F.lit((end - dt.timedelta(microseconds=1)).date()))


def window_versions(
    events: DataFrame,
    window: RefreshWindow,
    event_types: Iterable[str],
    receipt_upper_bound: bool = True,
) -> DataFrame:
    """Event rows of the listed types ingested and received inside the window, before ranking.

    When the events carry an `ingest_date` partition column (the UTC day of ingested_at),
    a predicate on it prunes whole partitions outside the window.
    """
    typed = filter_event_types(ingested_days(events, window.start, window.end), event_types)
    ingested = filter_ingest_window(typed, window.start, window.end)
    return filter_received_window(ingested, window.start, window.end if receipt_upper_bound else None)


def with_receipt(df: DataFrame) -> DataFrame:
    """Add the receipt instant and its UTC day (the report day)."""
    received = millis_to_instant(F.col("received_at_ms"))
    return df.withColumn("received_at", received).withColumn("report_date", utc_date(received))


def restate_window(
    events: DataFrame,
    window: RefreshWindow,
    event_types: Iterable[str],
    receipt_upper_bound: bool = True,
    columns: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Newest in-window version of every payment, with its receipt instant and report day.

    `columns` are the version's fields to return. Copies of one event are always told apart by all of
    VERSION_COLUMNS, so every report keeps the same copy.
    """
    others = [c for c in columns if c not in VERSION_COLUMNS]
    wanted = [c for c in VERSION_COLUMNS if c in columns or c == "received_at_ms"]
    versions = window_versions(events, window, event_types, receipt_upper_bound)
    newest = latest_per_key(versions, "lifecycle_id", [*VERSION_COLUMNS, *others])
    return with_receipt(newest.select("lifecycle_id", *wanted, *others))


RESTATEMENT_COLUMNS = (
    "lifecycle_id",
    "event_id",
    "occurred_at",
    "received_at",
    "report_date",
    "office_id",
    "amount_usd",
) + DIMENSIONS
