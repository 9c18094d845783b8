"""Joins that enrich payments: the office lookup and the loss side measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.text import matches_types
from daymark.schemas import MONEY_SUM

# A lookup is broadcast only when it has at most this many rows (a few short strings each,
# so well under the executors' broadcast budget); larger lookups take a shuffle join, where
# adaptive execution splits a hot office's partition.
BROADCAST_ROW_LIMIT = 500_000

MANUAL_AUTHORISATION = ("manual_authorisation",)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when a count proves it has at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def enrich_left(
    rows: DataFrame,
    lookup: DataFrame,
    key: str = "office_id",
    lookup_key: str = "lookup_key",
    value: str = "channel",
    alias: str = "channel_subtype",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    fits_broadcast: bool | None = None,
) -> DataFrame:
    """Left-join the lookup's `value` onto `rows` by exact key equality.

    A key with k lookup rows yields k output rows (repeated lookup rows included); rows with
    no match, or a NULL key, appear once with NULL. NULL lookup keys match nothing. The
    lookup is broadcast when it has at most `max_broadcast_rows` rows; pass `fits_broadcast`
    when that was already checked.
    """
    side = lookup.where(F.col(lookup_key).isNotNull()).select(
        F.col(lookup_key).alias("_lookup_key"), F.col(value).alias(alias)
    )
    if fits_broadcast is None:
        fits_broadcast = side.count() <= max_broadcast_rows
    if fits_broadcast:
        side = F.broadcast(side)
    return rows.join(side, rows[key] == side["_lookup_key"], "left").drop("_lookup_key")


def loss_measures(loss_cases: DataFrame, loss_types: Iterable[str] = MANUAL_AUTHORISATION) -> DataFrame:
    """Per payment: the count of its loss cases of the given types and their summed amount.

    Types compare lower-cased without trimming; NULL amounts are ignored, so a payment whose
    cases all lack an amount has a NULL loss_amount. Cases with a NULL payment id are dropped.
    """
    return (
        loss_cases.where(matches_types(F.col("loss_type"), loss_types) & F.col("lifecycle_id").isNotNull())
        .groupBy("lifecycle_id")
        .agg(
            F.sum("loss_amount_usd").cast(MONEY_SUM).alias("loss_amount"),
            F.count(F.lit(1)).alias("loss_count"),
        )
    )


def attach_side_measures(rows: DataFrame, measures: DataFrame, key: str = "lifecycle_id") -> DataFrame:
    """Left-join per-payment measures; payments without any get NULL measures.

    `rows` usually comes out of `latest_per_key`, already hash-partitioned by the key, so
    only the measures side is shuffled for this join.
    """
    return rows.join(measures, key, "left")
