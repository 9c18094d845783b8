"""Row filters of the refresh. Each one is written so Parquet can push it down.

Time bounds are literals on the stored columns (not on expressions of them), so the scan
receives them as pushed filters and skips row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.clocks import millis, midnight, ts_lit
from daymark.functions.text import matches_types


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows whose columns equal the given values exactly (case-sensitive)."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def filter_event_types(df: DataFrame, types: Iterable[str], column: str = "event_type") -> DataFrame:
    """Keep rows whose lower-cased type is listed; NULL types and padded spellings drop."""
    return df.where(matches_types(F.col(column), types))


def filter_ingest_window(df: DataFrame, start: dt.datetime, end: dt.datetime, column: str = "ingested_at") -> DataFrame:
    """Keep rows ingested in the half-open window [start, end)."""
    return df.where((F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(end)))


def filter_received_window(
    df: DataFrame,
    start: dt.datetime,
    end: dt.datetime | None,
    column: str = "received_at_ms",
) -> DataFrame:
    """Keep rows received in [start, end), compared on the raw epoch-millisecond column.

    With `end` None only the lower bound applies. NULL receipt times drop.
    """
    cond = F.col(column) >= F.lit(millis(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(millis(end)))
    return df.where(cond)


def filter_from_date(df: DataFrame, day: dt.date | dt.datetime, column: str = "create_timestamp") -> DataFrame:
    """Keep rows whose UTC calendar day is on or after `day`; NULL times drop.

    `date(ts) >= day` is the same as `ts >= 00:00 UTC of day`, which Parquet can push down.
    """
    return df.where(F.col(column) >= ts_lit(midnight(day)))
