"""Clock arithmetic that never depends on the session time zone.

Events carry three clocks (occurred, received as epoch milliseconds, ingested) and the mart
a fourth (report day). Calendar days are UTC days, computed from epoch microseconds so the
session zone cannot shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a Python date, datetime or ISO text to an aware UTC datetime.

    Naive values are taken as UTC; dates become their UTC midnight.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)


def millis(value: dt.datetime | dt.date | str) -> int:
    """Epoch milliseconds of an instant."""
    delta = instant(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def micros(value: dt.datetime | dt.date | str) -> int:
    delta = instant(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(value: int | None) -> dt.datetime | None:
    """Aware UTC datetime from epoch microseconds (as collected from unix_micros)."""
    return None if value is None else _EPOCH + dt.timedelta(microseconds=value)


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros(value)))


def millis_to_instant(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(ms)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """Timestamp of 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def day_of(value: dt.datetime | dt.date | str) -> dt.date:
    """UTC calendar date of a Python instant."""
    return instant(value).date()


def midnight(value: dt.datetime | dt.date | str) -> dt.datetime:
    """00:00 UTC of the day an instant falls on."""
    return instant(day_of(value))


MICROS_PER_HOUR = 3_600_000_000


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour a timestamp falls in."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def week_start(day: Column) -> Column:
    """The Monday on or before a date (dates carry no zone)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
