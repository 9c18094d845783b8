"""Data-quality audits of the refresh inputs: why payments go missing, multiply or shift.

Each job reads the folder's tables and returns a small report. They run over whole tables
with aggregations that combine on the map side, so a hot key or value does not end up in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import millis_to_instant, ts_lit, utc_date
from daymark.functions.lags import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div, ingest_lag_micros, receipt_micros
from daymark.functions.text import matches_types
from daymark.operators.aggregate import money_sum
from daymark.plans.config import DAILY_KPI, ReportSpec
from daymark.plans.extract import ingested_days, restate_window, window_versions
from daymark.plans.steps import scheduled_window
from daymark.schemas import DIMENSIONS, PAYMENT_EVENTS
from daymark.sources.tables import read_events, read_named

WHITE_SPACE_EDGES = r"^\s+|\s+$"


def _initiation(spec: ReportSpec = DAILY_KPI):
    return F.coalesce(matches_types(F.col("event_type"), spec.event_types), F.lit(False))


def row_fingerprints(columns) -> tuple[F.Column, F.Column]:
    """Two independent hashes of a whole row (64 and 32 bits) that tell NULL from any value.

    Each column is hashed with its NULL flag, so NULLs in different columns never cancel out.
    Two different rows of one event share both only with probability about 2^-96.
    """
    parts = [F.struct(F.col(c).isNull(), F.col(c)) for c in columns]
    return F.xxhash64(*parts), F.hash(*parts)


def duplicate_event_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once: copies, distinct ingest times, whether all copies are equal.

    Copies are compared by row fingerprints, so the aggregation keeps fixed-width buffers
    (hash aggregation, combined on the map side) instead of carrying whole rows through the
    shuffle.
    """
    events = read_named(spark, tables_dir, "payment_events")
    wide, narrow = row_fingerprints(PAYMENT_EVENTS.fieldNames())
    rows = events.select("event_id", "ingested_at", wide.alias("fp64"), narrow.alias("fp32"))
    # Distinct ingest times in two steps: the (event, time) grouping spreads one event's copies
    # over tasks, and the per-event step then only adds up partial counts.
    per_time = rows.groupBy("event_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fp64").alias("lo64"),
        F.max("fp64").alias("hi64"),
        F.min("fp32").alias("lo32"),
        F.max("fp32").alias("hi32"),
    )
    return (
        per_time.groupBy("event_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_ingest_times"),
            ((F.min("lo64") == F.max("hi64")) & (F.min("lo32") == F.max("hi32"))).alias("exact_copies"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("copies") > 1)
    )


def event_type_spelling_profile(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Every stored spelling of event_type, its row count, and whether the type filter keeps it."""
    events = read_named(spark, tables_dir, "payment_events")
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "event_type",
        "rows",
        F.lower(F.regexp_replace("event_type", WHITE_SPACE_EDGES, "")).alias("normalized"),
        _initiation(spec).alias("kept"),
    )


def lookup_fanout_audit(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Offices with several lookup rows, and how many extra rows they add to the window's payments."""
    lookup = read_named(spark, tables_dir, "office_channels")
    per_channel = (
        lookup.where(F.col("lookup_key").isNotNull()).groupBy("lookup_key", "channel").agg(F.count(F.lit(1)).alias("n"))
    )
    multi = (
        per_channel.groupBy("lookup_key")
        .agg(F.sum("n").alias("lookup_rows"), F.count("channel").alias("distinct_channels"))
        .where(F.col("lookup_rows") > 1)
    )
    window = scheduled_window(spark, tables_dir, spec)
    payments = (
        restate_window(read_events(spark, tables_dir), window, spec.event_types, columns=("office_id",))
        .groupBy("office_id")
        .agg(F.count(F.lit(1)).alias("affected_payments"))
    )
    joined = multi.join(payments, multi["lookup_key"] == payments["office_id"], "left")
    affected = F.coalesce(F.col("affected_payments"), F.lit(0)).cast("long")
    return joined.select(
        "lookup_key",
        "lookup_rows",
        "distinct_channels",
        affected.alias("affected_payments"),
        (affected * (F.col("lookup_rows") - 1)).alias("extra_rows"),
    )


def unmatched_offices(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Offices of the window's payments that match no lookup key exactly."""
    window = scheduled_window(spark, tables_dir, spec)
    latest = restate_window(
        read_events(spark, tables_dir), window, spec.event_types, columns=("office_id", "amount_usd")
    ).where(F.col("office_id").isNotNull())
    keys = read_named(spark, tables_dir, "office_channels").select(F.col("lookup_key").alias("office_id")).distinct()
    return (
        latest.join(keys, "office_id", "left_anti")
        .groupBy("office_id")
        .agg(F.count(F.lit(1)).alias("payments"), money_sum("amount_usd").alias("amount"))
    )


def lookup_key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row telling whether the office lookup has exactly one row per key."""
    lookup = read_named(spark, tables_dir, "office_channels")
    per_pair = lookup.groupBy("lookup_key", "channel").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_pair.groupBy("lookup_key").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"))
    summary = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("lookup_key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(F.when(F.col("lookup_key").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("duplicated_keys"),
        F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("repeated_rows"),
    )
    return summary.withColumn("is_unique", (F.col("duplicated_keys") == 0) & (F.col("null_keys") == 0))


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occurred day: events received before they occurred, and the largest skew in ms."""
    events = read_named(spark, tables_dir, "payment_events")
    skew = F.unix_micros(F.col("occurred_at")) - receipt_micros(F.col("received_at_ms"))
    return (
        events.where(F.col("occurred_at").isNotNull() & F.col("received_at_ms").isNotNull() & (skew > 0))
        .groupBy(utc_date(F.col("occurred_at")).alias("occurred_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max(floor_div(skew, 1000)).alias("max_skew_ms"))
    )


# Ingest-lag buckets, each including its lower bound: (label, lower bound in micros).
LAG_BUCKETS = (
    ("lt_1m", None),
    ("1m_1h", 60 * 1_000_000),
    ("1h_1d", MICROS_PER_HOUR),
    ("1d_7d", MICROS_PER_DAY),
    ("7d_30d", 7 * MICROS_PER_DAY),
    ("30d_120d", 30 * MICROS_PER_DAY),
    ("ge_120d", 120 * MICROS_PER_DAY),
)


def lag_bucket(lag: F.Column) -> F.Column:
    """Bucket label of an ingest lag in micros; 'unknown' when the lag is NULL."""
    label = F.when(lag.isNull(), F.lit("unknown"))
    for name, lower in reversed(LAG_BUCKETS):
        label = label.when(lag >= F.lit(lower), F.lit(name)) if lower is not None else label.otherwise(F.lit(name))
    return label


def ingest_lag_profile(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Rows per receipt-to-ingestion delay bucket, for all events and for payment versions."""
    events = read_named(spark, tables_dir, "payment_events")
    lag = ingest_lag_micros(F.col("ingested_at"), F.col("received_at_ms"))
    counts = events.groupBy(lag_bucket(lag).alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_initiation(spec)).alias("initiation_rows")
    )
    labels = [name for name, _ in LAG_BUCKETS] + ["unknown"]
    buckets = spark.createDataFrame([(name,) for name in labels], "lag_bucket string")
    return buckets.join(F.broadcast(counts), "lag_bucket", "left").select(
        "lag_bucket",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("initiation_rows"), F.lit(0)).cast("long").alias("initiation_rows"),
    )


LOOKBACK_CANDIDATES = (1, 7, 14, 30, 60, 90, 120, 150, 180, 365)


def lookback_coverage(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Share of payment versions ingested within each candidate lookback of their receipt."""
    events = read_named(spark, tables_dir, "payment_events").where(
        _initiation(spec) & F.col("received_at_ms").isNotNull()
    )
    lag = ingest_lag_micros(F.col("ingested_at"), F.col("received_at_ms"))
    counts = events.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(lag <= F.lit(days * MICROS_PER_DAY)).alias(f"d{days}") for days in LOOKBACK_CANDIDATES],
    )
    pairs = ", ".join(f"{days}, d{days}" for days in LOOKBACK_CANDIDATES)
    long_form = counts.selectExpr("total", f"stack({len(LOOKBACK_CANDIDATES)}, {pairs}) AS (lookback_days, rows_within)")
    return long_form.select(
        F.col("lookback_days").cast("int").alias("lookback_days"),
        F.col("rows_within").cast("long").alias("rows_within"),
        F.try_divide(F.col("rows_within").cast("double"), F.col("total").cast("double")).alias("share"),
    )


def loss_case_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss cases that cannot be attached to any payment event, with the reason."""
    cases = read_named(spark, tables_dir, "loss_cases")
    ids = (
        read_named(spark, tables_dir, "payment_events")
        .where(F.col("lifecycle_id").isNotNull())
        .select("lifecycle_id")
        .distinct()
    )
    columns = ["case_id", "lifecycle_id", "loss_type", "loss_amount_usd"]
    null_id = cases.where(F.col("lifecycle_id").isNull()).select(*columns, F.lit("null_id").alias("reason"))
    no_payment = (
        cases.where(F.col("lifecycle_id").isNotNull())
        .join(ids, "lifecycle_id", "left_anti")
        .select(*columns, F.lit("no_payment").alias("reason"))
    )
    return null_id.unionByName(no_payment)


def dimension_value_profile(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Surviving payments per stored value of each report dimension (NULL and variants kept)."""
    window = scheduled_window(spark, tables_dir, spec)
    latest = restate_window(read_events(spark, tables_dir), window, spec.event_types)
    long_form = latest.select(*DIMENSIONS).unpivot([], list(DIMENSIONS), "dimension", "value")
    return long_form.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("payments"))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Per report day: in-window payment versions, how many arrived a day or more late, max lag."""
    window = scheduled_window(spark, tables_dir, spec)
    versions = window_versions(read_events(spark, tables_dir), window, spec.event_types)
    lag = ingest_lag_micros(F.col("ingested_at"), F.col("received_at_ms"))
    return versions.groupBy(utc_date(millis_to_instant(F.col("received_at_ms"))).alias("report_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag >= F.lit(MICROS_PER_DAY)).alias("late_rows"),
        F.max(floor_div(F.greatest(lag, F.lit(0)), MICROS_PER_DAY)).alias("max_lag_days"),
    )


def dropped_before_window(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Payment versions ingested in the window but received before it (or never), which drop."""
    window = scheduled_window(spark, tables_dir, spec)
    events = ingested_days(read_events(spark, tables_dir), window.start, window.end)
    start_ms = F.lit(int(window.start.timestamp() * 1000))
    rows = events.where(
        _initiation(spec)
        & (F.col("ingested_at") >= ts_lit(window.start))
        & (F.col("ingested_at") < ts_lit(window.end))
        & (F.col("received_at_ms").isNull() | (F.col("received_at_ms") < start_ms))
    )
    # Two steps, so a hot receipt day (or the NULL one) spreads its payments over tasks.
    per_payment = rows.groupBy(
        utc_date(millis_to_instant(F.col("received_at_ms"))).alias("received_date"), "lifecycle_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("amount"))
    return per_payment.groupBy("received_date").agg(
        F.sum("n").alias("rows"),
        F.count("lifecycle_id").alias("payments"),
        money_sum("amount").alias("amount"),
    )


def pending_next_run(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Payment versions received in the window but ingested after its end: a later run's work."""
    window = scheduled_window(spark, tables_dir, spec)
    events = ingested_days(read_events(spark, tables_dir), window.end, None)
    rows = events.where(
        _initiation(spec)
        & (F.col("received_at_ms") >= F.lit(int(window.start.timestamp() * 1000)))
        & (F.col("received_at_ms") < F.lit(int(window.end.timestamp() * 1000)))
        & (F.col("ingested_at") >= ts_lit(window.end))
    )
    return rows.groupBy(utc_date(millis_to_instant(F.col("received_at_ms"))).alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def straddling_versions(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Payments with versions both before the window start and inside the window."""
    window = scheduled_window(spark, tables_dir, spec)
    start_ms = int(window.start.timestamp() * 1000)
    end_ms = int(window.end.timestamp() * 1000)
    events = read_named(spark, tables_dir, "payment_events").where(
        _initiation(spec) & F.col("lifecycle_id").isNotNull() & F.col("received_at_ms").isNotNull()
    )
    inside = (
        (F.col("received_at_ms") >= start_ms)
        & (F.col("received_at_ms") < end_ms)
        & (F.col("ingested_at") >= ts_lit(window.start))
        & (F.col("ingested_at") < ts_lit(window.end))
    )
    return (
        events.groupBy("lifecycle_id")
        .agg(
            F.count_if(F.col("received_at_ms") < start_ms).alias("versions_before"),
            F.count_if(inside).alias("versions_inside"),
        )
        .where((F.col("versions_before") > 0) & (F.col("versions_inside") > 0))
    )


QUALITY_REASONS = (
    "null_event_type",
    "type_needs_trim",
    "null_lifecycle_id",
    "null_occurred_at",
    "null_received_at",
    "received_before_occurred",
    "null_office_id",
    "null_amount",
    "repeated_event_id",
)


def row_reasons() -> list[tuple[str, F.Column]]:
    """The per-row problem conditions (all reasons but repeated_event_id)."""
    received_before = F.unix_micros(F.col("occurred_at")) > receipt_micros(F.col("received_at_ms"))
    return [
        ("null_event_type", F.col("event_type").isNull()),
        ("type_needs_trim", F.col("event_type") != F.regexp_replace("event_type", WHITE_SPACE_EDGES, "")),
        ("null_lifecycle_id", F.col("lifecycle_id").isNull()),
        ("null_occurred_at", F.col("occurred_at").isNull()),
        ("null_received_at", F.col("received_at_ms").isNull()),
        ("received_before_occurred", F.coalesce(received_before, F.lit(False))),
        ("null_office_id", F.col("office_id").isNull()),
        ("null_amount", F.col("amount_usd").isNull()),
    ]


def reason_totals(events: DataFrame, spec: ReportSpec = DAILY_KPI, group=None) -> DataFrame:
    """Rows and payment-version rows meeting each row-local reason (one row per group).

    Without `group` this is a global aggregate: partial sums per task, no shuffle of rows.
    """
    init = _initiation(spec)
    aggs = []
    for name, cond in row_reasons():
        cond = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(cond).alias(f"{name}__rows"), F.count_if(cond & init).alias(f"{name}__init")]
    return events.groupBy(*(group or [])).agg(*aggs)


def event_copies(events: DataFrame, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Per event id: its rows and its payment-version rows."""
    return events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(_initiation(spec)).alias("n_init"))


def quality_profile(totals: DataFrame, per_event: DataFrame) -> DataFrame:
    """One row per reason from the row-local totals and the per-event copy counts.

    Repeats are rows beyond an event's first (and payment-version rows beyond its first).
    """
    names = [name for name, _ in row_reasons()]
    pairs = ", ".join(f"'{name}', {name}__rows, {name}__init" for name in names)
    local = totals.selectExpr(f"stack({len(names)}, {pairs}) AS (reason, rows, initiation_rows)")
    repeats = per_event.agg(
        F.lit("repeated_event_id").alias("reason"),
        F.sum(F.col("n") - 1).alias("rows"),
        F.sum(F.greatest(F.col("n_init") - 1, F.lit(0))).alias("initiation_rows"),
    )
    return local.unionByName(repeats).select(
        "reason",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("initiation_rows"), F.lit(0)).cast("long").alias("initiation_rows"),
    )


def event_quality_profile(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Event rows the refresh drops or treats specially, per reason (a row counts under each it meets)."""
    events = read_named(spark, tables_dir, "payment_events")
    return quality_profile(reason_totals(events, spec), event_copies(events, spec))
