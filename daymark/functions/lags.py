"""Delays between event clocks, in microseconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def receipt_micros(received_at_ms: Column) -> Column:
    return received_at_ms * F.lit(1000)


def ingest_lag_micros(ingested_at: Column, received_at_ms: Column) -> Column:
    """ingested_at minus the receipt instant; NULL when either is NULL."""
    return F.unix_micros(ingested_at) - receipt_micros(received_at_ms)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")
