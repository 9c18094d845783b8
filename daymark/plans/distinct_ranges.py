"""Distinct payments over any range of days, from small daily sketches instead of the events.

Distinct counts of single days do not add up: a payment with versions on two days counts in both.
Sketches do merge. One sketch per day is kept in a folder, and any range is answered by merging its
days. New events are added as further sketches of the same days. An event that is added twice
changes nothing, so a load that failed can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import millis_to_instant, utc_date
from daymark.functions.text import matches_types
from daymark.plans.config import DAILY_KPI, ReportSpec
from daymark.session import scratch_dir
from daymark.sources.tables import read_named

# 2^14 registers: a standard error of 0.8% in at most 16 KB a day.
LOG_REGISTERS = 14
TRAILING_DAYS = (1, 7, 30, 90)


def add_payments(events: DataFrame, folder: str, spec: ReportSpec = DAILY_KPI) -> None:
    """Add the payments of `events` to the sketches in `folder`, by the UTC day they were received.

    Events of other types, and those without a payment id or a receipt time, do not count.
    """
    received = utc_date(millis_to_instant(F.col("received_at_ms")))
    payments = events.where(
        matches_types(F.col("event_type"), spec.event_types)
        & F.col("lifecycle_id").isNotNull()
        & F.col("received_at_ms").isNotNull()
    )
    sketches = payments.groupBy(received.alias("received_date")).agg(
        F.hll_sketch_agg("lifecycle_id", LOG_REGISTERS).alias("payments")
    )
    sketches.write.mode("append").parquet(folder)


def daily_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """One sketch per day: `received_date` and `payments`."""
    stored = spark.read.schema("received_date date, payments binary").parquet(folder)
    return stored.groupBy("received_date").agg(F.hll_union_agg("payments").alias("payments"))


def distinct_payments(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct payments in each range, as `ranges` with a column `payments`.

    `ranges` holds `first_day` and `last_day`, both included; its other columns are ignored, and equal
    ranges count as one. A range without payments, or with a NULL end, has 0.
    """
    wanted = ranges.select("first_day", "last_day").distinct()
    stored = sketches.agg(F.min("received_date").alias("_oldest"), F.max("received_date").alias("_newest"))
    # Days before the oldest sketch and after the newest are not listed, however long a range is.
    clipped = wanted.join(F.broadcast(stored), F.expr("first_day <= _newest AND last_day >= _oldest")).where(
        "first_day <= last_day"
    )
    days = F.sequence(F.greatest("first_day", "_oldest"), F.least("last_day", "_newest"))
    merged = (
        clipped.select("first_day", "last_day", F.explode(days).alias("received_date"))
        .join(sketches, "received_date")
        .groupBy("first_day", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("payments")).alias("payments"))
    )
    none = wanted.withColumn("payments", F.lit(0).cast("long"))
    return merged.unionByName(none).groupBy("first_day", "last_day").agg(F.max("payments").alias("payments"))


def distinct_payments_any_range(
    spark: SparkSession, tables_dir: str, trailing_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimated distinct payments of the last 1, 7, 30 and 90 days, for every day with payments.

    The events are read once, for the daily sketches; every range is merged from those.
    """
    folder = scratch_dir(spark, "payment-sketches")
    add_payments(read_named(spark, tables_dir, "payment_events"), folder)
    sketches = daily_sketches(spark, folder)
    lengths = F.explode(F.array(*[F.lit(days) for days in trailing_days]))
    ranges = sketches.select(F.col("received_date").alias("last_day"), lengths.alias("days")).select(
        F.expr("date_sub(last_day, days - 1)").alias("first_day"), "last_day"
    )
    counted = distinct_payments(sketches, ranges)
    return counted.select("last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "payments")
