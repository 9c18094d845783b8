"""Explain a day's change in payments by the few dimension values that account for it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import ts_lit
from daymark.plans.config import DAILY_KPI, ReportSpec
from daymark.plans.report import report_rows
from daymark.plans.steps import scheduled_window
from daymark.schemas import DIMENSIONS
from daymark.session import ensure_checkpoint_dir
from daymark.sources.tables import EventSources

LEAST_SHARE = 0.25
LARGEST_SET = 3
SAME_MOVEMENT = 0.95


def change_drivers(
    groups: DataFrame,
    dimensions: Sequence[str],
    least_share: float = LEAST_SHARE,
    largest_set: int = LARGEST_SET,
) -> DataFrame:
    """Sets of up to `largest_set` dimension values in whose groups much of a change took place.

    `groups` has one row per combination of `dimensions`, with the payments `before` and `after`. A
    set's movement is the sum of its groups' changes, each without its sign, so it can't grow when a
    condition is added. Sets are built level by level from those with at least `least_share` of all
    movement. There are at most 1 / least_share such sets for each choice of dimensions, however large
    the report is. A set is left out if it moved about as much (95%) as it does without one of its
    conditions: that condition adds nothing.

    Returns conditions (dimension and value, NULL a value of its own), before, after, change, movement
    and share (of all movement).
    """
    ensure_checkpoint_dir(groups.sparkSession)
    items = [
        F.struct(F.lit(at).alias("at"), F.lit(name).alias("dimension"), F.col(name).cast("string").alias("value"))
        for at, name in enumerate(dimensions)
    ]
    rows = groups.where("before != after").select(
        "before", "after", F.abs(F.col("after") - F.col("before")).alias("movement"), F.array(*items).alias("items")
    )
    total = rows.agg(F.sum("movement")).first()[0] or 0
    measures = ["before", "after", "movement"]
    level = rows.select(*measures, "items", F.array().cast(rows.schema["items"].dataType).alias("conditions"))
    levels = []
    for _ in range(largest_set):
        later = F.expr("filter(items, i -> i.at > coalesce(try_element_at(conditions, -1).at, -1))")
        longer = level.withColumn("item", F.explode(later)).withColumn(
            "conditions", F.concat("conditions", F.array("item"))
        )
        sums = longer.groupBy("conditions").agg(*[F.sum(name).alias(name) for name in measures])
        levels.append(sums.where(F.col("movement") >= least_share * total).checkpoint())
        level = longer.drop("item").join(F.broadcast(levels[-1].select("conditions")), "conditions", "left_semi")
    found = reduce(DataFrame.unionByName, levels)
    without_one = F.expr("transform(conditions, c -> filter(conditions, other -> other.at != c.at))")
    smaller = found.select("conditions", "movement", F.explode(without_one).alias("fewer")).join(
        found.select(F.col("conditions").alias("fewer"), F.col("movement").alias("whole")), "fewer"
    )
    told_by_fewer = smaller.where(F.col("movement") >= SAME_MOVEMENT * F.col("whole")).select("conditions")
    return found.join(told_by_fewer, "conditions", "left_anti").select(
        F.expr("transform(conditions, c -> struct(c.dimension, c.value))").alias("conditions"),
        "before",
        "after",
        (F.col("after") - F.col("before")).alias("change"),
        "movement",
        (F.col("movement") / total if total else F.lit(None).cast("double")).alias("share"),
    )


def kpi_change_drivers(
    spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI, day: dt.datetime | None = None
) -> DataFrame:
    """What moved the report's payments between a day (by default the window's last) and the day before."""
    window = scheduled_window(spark, tables_dir, spec)
    day = day or window.end - dt.timedelta(days=1)
    rows = report_rows(EventSources.from_dir(spark, tables_dir), window, spec)

    def payments(on: dt.datetime) -> F.Column:
        count = F.when(F.col("create_timestamp") == ts_lit(on), F.col("count_of_payments"))
        return F.coalesce(F.sum(count), F.lit(0))

    dimensions = [*DIMENSIONS, "channel_subtype"]
    both_days = F.col("create_timestamp").between(ts_lit(day - dt.timedelta(days=1)), ts_lit(day))
    groups = rows.where(both_days).groupBy(*dimensions).agg(
        payments(day - dt.timedelta(days=1)).alias("before"), payments(day).alias("after")
    )
    ensure_checkpoint_dir(spark)
    return change_drivers(groups.checkpoint(), dimensions).select(F.lit(day.date()).alias("report_date"), "*")
