"""Tune the lookback: how short can it be before a daily replay drifts from a full rebuild?

A daily replay with lookback L leaves, for each report day d, the rows of the last run whose
window starts on or before d. For a daily schedule from `first_day` to `last_day` (run dates)
with first window [initial_start, first_day), run k > 1 refreshes [run date - 1 - L, run date),
so report day d shows the run with window:

* [initial_start, first_day) while d + L + 1 is before the second run date,
* [d, d + L + 1) while that window ends by the last run date,
* [last_day - 1 - L, last_day) after that.

The rows for day d are then the payments whose newest version inside that window was
received on d. A longer lookback only widens the window, so each version is the newest for one range
of lookbacks: from the one that first reaches it to the one that reaches a newer version. One pass
finds these ranges, and with them the final state of the replay for every lookback. It equals what
`daily_backfill_replay` leaves on disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import instant, millis_to_instant, utc_date
from daymark.operators.enrich import enrich_left
from daymark.operators.filters import filter_event_types
from daymark.operators.versions import latest_per_key, newest_first
from daymark.plans.config import DAILY_KPI, HISTORY_START, ReportSpec
from daymark.plans.extract import restate_window
from daymark.plans.reconcile import daily_totals, full_rebuild
from daymark.plans.window import RefreshWindow
from daymark.schemas import MONEY_SUM
from daymark.sources.tables import EventSources

SEARCH_CANDIDATES = (1, 7, 14, 30, 60, 90, 120, 150, 180, 212)
# "Nearly every report day": the share of days whose payments and amount must match.
MATCH_SHARE = 0.98

REPLAY_FIRST_DAY = dt.date(2025, 6, 10)
REPLAY_LAST_DAY = dt.date(2026, 1, 1)

SHOWN = ("received_at_ms", "event_id", "office_id", "amount_usd")
LONGEST = 1_000_000  # days; longer than any history


def _arrivals(sources: EventSources, spec: ReportSpec) -> DataFrame:
    """Versions with the day of receipt and ingestion; the newest of each payment and pair of days."""
    versions = filter_event_types(sources.events, spec.event_types).where(F.col("received_at_ms").isNotNull())
    days = versions.withColumn("received_day", utc_date(millis_to_instant(F.col("received_at_ms")))).withColumn(
        "ingested_day", utc_date(F.col("ingested_at"))
    )
    newest = latest_per_key(days, ("lifecycle_id", "received_day", "ingested_day"), ("occurred_at", *SHOWN))
    return newest.withColumn("earlier", F.least("received_day", "ingested_day")).withColumn(
        "later", F.greatest("received_day", "ingested_day")
    )


def shown_by_lookback(
    sources: EventSources, spec: ReportSpec, first_day: dt.date, last_day: dt.date, initial_start: dt.datetime
) -> DataFrame:
    """Per report day and range of lookbacks (`shortest` to `longest`), the payments and amount which a
    daily replay with any of them leaves visible; a day's totals are the sums over the ranges that hold."""
    first, last = F.lit(first_day), F.lit(last_day)
    window = RefreshWindow(spec.report_name, None, instant(initial_start), instant(first_day))
    opening = restate_window(sources.events, window, spec.event_types, spec.receipt_upper_bound, columns=SHOWN).select(
        "report_date", "office_id", "amount_usd", F.lit(0).alias("shortest"), (F.datediff(first, "report_date") - 1).alias("longest")
    )

    arrivals = _arrivals(sources, spec)
    newer = f"ORDER BY {newest_first(SHOWN)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Windows that begin on a day on which the payment was received: they end later with a longer lookback.
    received = F.expr("collect_set(received_day) OVER (PARTITION BY lifecycle_id)")
    begun = (
        arrivals.where(F.col("later") < last)
        .withColumn("days", received)
        .withColumn("day", F.explode(F.expr("filter(days, day -> day <= earlier)")))
        .withColumn("replaced", F.expr(f"min(later) OVER (PARTITION BY lifecycle_id, day {newer})"))
        .where("received_day = day")
    )
    sliding = begun.select(
        F.col("day").alias("report_date"),
        "office_id",
        "amount_usd",
        F.greatest(F.datediff("later", "day"), F.datediff(first, "day")).alias("shortest"),
        (F.least(F.datediff("replaced", "day"), F.datediff(last, "day")) - 1).alias("longest"),
    )
    # The last run's window: it begins earlier with a longer lookback.
    ended = "later" if spec.receipt_upper_bound else "ingested_day"
    closing = (
        arrivals.where(F.col(ended) < last)
        .withColumn("replaced", F.expr(f"max(earlier) OVER (PARTITION BY lifecycle_id {newer})"))
        .select(
            F.col("received_day").alias("report_date"),
            "office_id",
            "amount_usd",
            F.greatest(F.datediff(last, "earlier") - 1, F.datediff(last, "received_day")).alias("shortest"),
            F.coalesce(F.datediff(last, "replaced") - 2, F.lit(LONGEST)).alias("longest"),
        )
    )
    rows = opening.unionByName(sliding).unionByName(closing).where("shortest <= longest")
    enriched = enrich_left(rows, sources.lookup, fits_broadcast=sources.lookup_fits_broadcast)
    # Lookup fan-out is counted and the amount is exact, like the mart's sums.
    return enriched.groupBy("report_date", "shortest", "longest").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").cast(MONEY_SUM).alias("amount")
    )


def _totals(shown: DataFrame, *keys: str) -> DataFrame:
    return shown.groupBy(*keys).agg(F.sum("payments").alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def replayed_days(
    sources: EventSources,
    spec: ReportSpec,
    lookback: int,
    first_day: dt.date,
    last_day: dt.date,
    initial_start: dt.datetime,
) -> DataFrame:
    """Per report day, the payments and amount a daily replay with `lookback` leaves visible."""
    shown = shown_by_lookback(sources, spec, first_day, last_day, initial_start)
    return _totals(shown.where(F.lit(lookback).between(F.col("shortest"), F.col("longest"))), "report_date")


def compare_with_rebuild(replayed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per lookback and day: both sides' payments and amounts, and whether they match."""
    r = replayed.select("lookback", "report_date", F.col("payments").alias("replay_payments"), F.col("amount").alias("replay_amount"))
    joined = r.join(rebuilt, ["lookback", "report_date"], "full")
    same = (F.coalesce(F.col("replay_payments"), F.lit(0)) == F.coalesce(F.col("rebuilt_payments"), F.lit(0))) & F.col(
        "replay_amount"
    ).eqNullSafe(F.col("rebuilt_amount"))
    return joined.withColumn("matches", same)


def lookback_search(
    spark: SparkSession,
    tables_dir: str,
    spec: ReportSpec = DAILY_KPI,
    candidates: tuple[int, ...] = SEARCH_CANDIDATES,
    match_share: float = MATCH_SHARE,
) -> DataFrame:
    """The shortest lookback, to the day, whose daily replay matches a full rebuild.

    Tries `candidates` from the shortest, then halves the gap below the first that matches; a
    longer lookback is taken to match no fewer days. Returns every lookback tried up to the chosen
    one: report days, days matching the rebuild, the share, and whether it is the chosen lookback.
    A lookback that reaches back over the whole history matches by construction and shows nothing,
    so none is chosen when only such lookbacks would match: the history is then too short to tell.
    """
    from daymark.plans.report import prepare_sources

    sources = prepare_sources(EventSources.from_dir(spark, tables_dir), spec)
    end = instant(REPLAY_LAST_DAY)
    rebuilt = daily_totals(full_rebuild(sources, spec, HISTORY_START, end), "rebuilt").checkpoint(eager=True)
    telling = (REPLAY_LAST_DAY - HISTORY_START.date()).days - 1
    lookbacks = F.explode(F.sequence("shortest", F.least("longest", F.lit(telling - 1)))).alias("lookback")
    shown = shown_by_lookback(sources, spec, REPLAY_FIRST_DAY, REPLAY_LAST_DAY, HISTORY_START)
    replayed = _totals(shown.where(F.col("shortest") < telling).select("*", lookbacks), "lookback", "report_date")
    every = spark.range(telling).select(F.col("id").cast("int").alias("lookback"))
    shares = compare_with_rebuild(replayed, rebuilt.crossJoin(F.broadcast(every))).groupBy("lookback").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("matches").alias("matching")
    )
    by_lookback = {row["lookback"]: (row["days"], row["matching"]) for row in shares.collect()}
    tried = {}

    def matches(lookback: int) -> bool:
        days, matching = by_lookback.get(lookback, (0, 0))
        tried[lookback] = (days, matching, matching / days if days else 1.0)
        return tried[lookback][2] >= match_share

    usable = [lookback for lookback in sorted(candidates) if lookback < telling]
    chosen = next((lookback for lookback in usable if matches(lookback)), None)
    if chosen is not None:
        short = max([lookback for lookback in tried if lookback < chosen], default=0)
        while chosen - short > 1:
            middle = (chosen + short) // 2
            if matches(middle):
                chosen = middle
            else:
                short = middle
    results = [
        (lookback, *found, lookback == chosen)
        for lookback, found in sorted(tried.items())
        if chosen is None or lookback <= chosen
    ]
    return spark.createDataFrame(
        results, "lookback_days int, report_days bigint, matching_days bigint, match_share double, chosen boolean"
    )
