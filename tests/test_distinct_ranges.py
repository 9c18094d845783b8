"""Distinct payments over ranges of days, against exact counts of the events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from daymark.plans import distinct_ranges
from daymark.sources.tables import read_named
from tests.compare import duckdb_over

EXACT = """
SELECT count(DISTINCT lifecycle_id) FROM payment_events
WHERE lower(event_type) = 'transfer_initiation' AND CAST(epoch_ms(received_at_ms) AS DATE) BETWEEN ? AND ?
"""


def test_random_ranges_within_three_percent(spark, sf001, tmp_path):
    """The events arrive in two loads, and the second is repeated."""
    events = read_named(spark, sf001, "payment_events")
    middle = F.lit("2025-09-15").cast("timestamp")
    folder = str(tmp_path / "sketches")
    distinct_ranges.add_payments(events.where(F.col("ingested_at") < middle), folder)
    for _ in range(2):
        distinct_ranges.add_payments(events.where(F.col("ingested_at") >= middle), folder)
    draw = random.Random(5)
    ranges = {(dt.date(1, 1, 1), dt.date(9999, 12, 31))}
    while len(ranges) < 21:
        first = dt.date(2025, 5, 1) + dt.timedelta(days=draw.randrange(240))
        ranges.add((first, first + dt.timedelta(days=draw.randrange(120))))
    asked = spark.createDataFrame(sorted(ranges), "first_day date, last_day date")
    got = distinct_ranges.distinct_payments(distinct_ranges.daily_sketches(spark, folder), asked).collect()
    assert {(r["first_day"], r["last_day"]) for r in got} == ranges and len(got) == len(ranges)
    database = duckdb_over(sf001)
    for first, last, payments in got:
        exact = database.execute(EXACT, [first, last]).fetchone()[0]
        assert abs(payments - exact) <= 0.03 * exact, (first, last)


def test_ranges_without_payments(spark, tmp_path):
    """Made-up events: one payment with versions on two days, and rows that do not count."""
    noon = 1_750_000_000_000
    rows = [("p", "TRANSFER_INITIATION", noon), ("p", "transfer_initiation", noon + 86_400_000)]
    rows += [(None, "transfer_initiation", noon), ("q", "other", noon), ("r", "transfer_initiation", None)]
    folder = str(tmp_path / "sketches")
    events = spark.createDataFrame(rows, "lifecycle_id string, event_type string, received_at_ms long")
    distinct_ranges.add_payments(events, folder)
    day = dt.datetime.fromtimestamp(noon / 1000, dt.timezone.utc).date()
    later = day + dt.timedelta(days=1)
    expected = {(day, later): 1, (later, later): 1, (later, day): 0, (None, day): 0, (dt.date(2030, 1, 1), dt.date(2031, 1, 1)): 0}
    asked = spark.createDataFrame([*expected, (day, later)], "first_day date, last_day date")
    sketches = distinct_ranges.daily_sketches(spark, folder)
    assert {(r[0], r[1]): r[2] for r in distinct_ranges.distinct_payments(sketches, asked).collect()} == expected
    nothing = distinct_ranges.distinct_payments(sketches.limit(0), asked)
    assert {r["payments"] for r in nothing.collect()} == {0}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_trailing_days(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    rows = distinct_ranges.distinct_payments_any_range(spark, tables).collect()
    days = {r["last_day"] for r in rows}
    assert len(rows) == len(days) * len(distinct_ranges.TRAILING_DAYS)
    database = duckdb_over(tables)
    for row in random.Random(1).sample(rows, 12):
        first = row["last_day"] - dt.timedelta(days=row["days"] - 1)
        exact = database.execute(EXACT, [first, row["last_day"]]).fetchone()[0]
        assert abs(row["payments"] - exact) <= max(0.5, 0.03 * exact)
