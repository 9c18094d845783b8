"""Jobs on single payments: what was known of them and when, their paths, and likely repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.functions.text import matches_types
from daymark.plans.config import DAILY_KPI, ReportSpec
from daymark.plans.audits import unmatched_offices
from daymark.session import scratch_dir
from daymark.sources.tables import read_events, read_named

STATE = ("event_id", "occurred_at", "office_id", "amount_usd", "outcome_decision", "final_decision")
AGREEING = ("office_id", "amount_usd", "sender_transaction_currency", "receiver_transaction_currency")


def state_history(versions: DataFrame) -> DataFrame:
    """One row per payment and unbroken period in which its newest known version stayed the same.

    A period starts when a newer version is ingested and ends with the next one (NULL for the last).
    Late rows older than the known version, and repeated copies, start none.
    """
    newest_last = F.struct(F.col("occurred_at").isNotNull().alias("timed"), "occurred_at", "event_id", *STATE[2:])
    by_instant = versions.groupBy("lifecycle_id", F.col("ingested_at").alias("valid_from")).agg(
        F.max(newest_last).alias("latest")
    )
    in_order = Window.partitionBy("lifecycle_id").orderBy("valid_from")
    known = by_instant.withColumn("state", F.max("latest").over(in_order))
    changed = known.withColumn("before", F.lag("state").over(in_order)).where(~F.expr("state <=> before"))
    return changed.select(
        "lifecycle_id",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        *[F.col(f"state.{name}").alias(name) for name in STATE],
    )


def payment_state_history(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """What the event store knew of each payment and when, as a table that explains any past report."""
    versions = read_events(spark, tables_dir).where(
        matches_types(F.col("event_type"), spec.event_types) & F.col("lifecycle_id").isNotNull()
    )
    path = scratch_dir(spark, "payment-states")
    state_history(versions).write.parquet(path)
    return spark.read.parquet(path)


def repeated_payments(versions: DataFrame, seconds: int = 600) -> DataFrame:
    """Pairs of payments with versions that agree in office, amount and currencies within `seconds`.

    Time is cut into buckets of that length. The earlier version of a pair looks into its own bucket
    and the next one, so no version is compared with the whole history of its office.
    """
    micros = F.unix_micros("occurred_at")
    rows = (
        versions.dropna(subset=["lifecycle_id", "occurred_at", *AGREEING])
        .select("lifecycle_id", *AGREEING, micros.alias("at"))
        .distinct()
        .withColumn("bucket", F.floor(F.col("at") / (seconds * 1_000_000)))
    )
    later = rows.select(F.col("lifecycle_id").alias("other_id"), F.col("at").alias("other_at"), *AGREEING, "bucket")
    earlier = rows.withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") + 1)))
    gap = F.col("other_at") - F.col("at")
    return (
        earlier.join(later, [*AGREEING, "bucket"])
        .where((F.col("lifecycle_id") != F.col("other_id")) & gap.between(0, seconds * 1_000_000))
        .groupBy(
            F.least("lifecycle_id", "other_id").alias("first_lifecycle_id"),
            F.greatest("lifecycle_id", "other_id").alias("second_lifecycle_id"),
            *AGREEING,
        )
        .agg((F.min(gap) / 1_000_000).alias("gap_seconds"))
    )


def repeated_payment_candidates(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Payments that were probably sent twice: same office, amount and currencies within ten minutes."""
    events = read_events(spark, tables_dir)
    return repeated_payments(events.where(matches_types(F.col("event_type"), spec.event_types)))


def payment_paths(events: DataFrame, payment_types: tuple[str, ...]) -> DataFrame:
    """Each payment's event types in order, repeats in a row listed once, and the seconds it took.

    Repeats are dropped within each day of a payment first, so that one with a large share of all
    events is shortened by many tasks before its days meet.
    """
    step = F.lower("event_type")
    payments = events.where(matches_types(F.col("event_type"), payment_types)).select("lifecycle_id").dropna().distinct()
    steps = (
        events.select("lifecycle_id", "occurred_at", "event_id", step.alias("step"))
        .dropna(subset=["lifecycle_id", "occurred_at", "step"])
        .distinct()
        .withColumn("day", F.to_date("occurred_at"))
    )
    order = ["occurred_at", "event_id", "step"]
    own_day = Window.partitionBy("lifecycle_id", "day")
    daily = (
        steps.withColumn("last_at", F.max("occurred_at").over(own_day))
        .withColumn("before", F.lag("step").over(own_day.orderBy(*order)))
        .where(~F.expr("step <=> before"))
    )
    before = F.lag("step").over(Window.partitionBy("lifecycle_id").orderBy(*order))
    joined = (
        daily.withColumn("before", before)
        .groupBy("lifecycle_id")
        .agg(
            F.array_sort(F.collect_list(F.when(~F.expr("step <=> before"), F.struct(*order)))).alias("steps"),
            (F.unix_micros(F.max("last_at")) - F.unix_micros(F.min("occurred_at"))).alias("micros"),
        )
        .select("lifecycle_id", F.col("steps.step").alias("path"), (F.col("micros") / 1_000_000).alias("seconds"))
    )
    return payments.join(joined, "lifecycle_id", "left").withColumn(
        "path", F.coalesce("path", F.array().cast("array<string>"))
    )


def payment_path_profile(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The sequences of events that payments go through, how many take each, and their mean duration."""
    paths = payment_paths(read_events(spark, tables_dir), spec.event_types)
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("payments"), F.avg("seconds").alias("mean_seconds"))


def near_codes(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of an `office_id` and a `known_code` at most one edit apart, ignoring case.

    Two codes one edit apart have a form in common: themselves, or without one of their characters.
    Codes meet by these forms only, and the distance is then computed.
    """

    def forms(code: str) -> F.Column:
        low = F.lower(code)
        shorter = F.expr(
            f"transform(sequence(1, greatest(1, length(`{code}`))),"
            f" i -> concat(left(lower(`{code}`), i - 1), substring(lower(`{code}`), i + 1)))"
        )
        return F.explode(F.array_distinct(F.concat(F.array(low), shorter))).alias("form")

    met = unknown.select("office_id", forms("office_id")).join(known.select("known_code", forms("known_code")), "form")
    edits = F.levenshtein(F.lower("office_id"), F.lower("known_code"))
    return met.select("office_id", "known_code").distinct().withColumn("edits", edits).where("edits <= 1")


def office_code_repair(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """The known office codes that each unmatched code was probably meant to be, and what hangs on it."""
    unmatched = unmatched_offices(spark, tables_dir, spec)
    known = read_named(spark, tables_dir, "office_channels").select(F.col("lookup_key").alias("known_code"))
    near = near_codes(unmatched, known.dropna().distinct())
    candidates = F.count(F.lit(1)).over(Window.partitionBy("office_id"))
    return near.withColumn("candidates", candidates).join(unmatched, "office_id").select(
        "office_id", "known_code", "edits", "candidates", "payments", "amount"
    )
