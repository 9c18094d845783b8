"""The report's grain: payment count, amount and losses per report day and dimension set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.clocks import day_start
from daymark.schemas import DIMENSIONS, MONEY_SUM


def money_sum(column: str) -> F.Column:
    """Exact decimal sum, NULL when every value is NULL."""
    return F.sum(column).cast(MONEY_SUM)


def kpi_aggregate(
    rows: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    day: str = "report_date",
    subtype: str = "channel_subtype",
) -> DataFrame:
    """Group enriched payment rows by day, dimensions and channel subtype.

    Values group as they are (no trimming or case folding; NULL is its own value). Every
    row counts, so lookup fan-out multiplies counts. Sums are NULL when all inputs are NULL.
    Spark aggregates partially on the map side, so a hot group is reduced before the shuffle.
    """
    grouped = rows.groupBy(day, *dimensions, subtype).agg(
        F.count(F.lit(1)).alias("count_of_payments"),
        money_sum("amount_usd").alias("transaction_amount_usd"),
        money_sum("loss_amount").alias("loss_amount"),
        F.sum("loss_count").cast("long").alias("loss_count"),
    )
    return grouped.select(
        day_start(F.col(day)).alias("create_timestamp"),
        *dimensions,
        subtype,
        "count_of_payments",
        "transaction_amount_usd",
        "loss_amount",
        "loss_count",
    )
