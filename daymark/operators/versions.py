"""Pick or number the versions of each payment, newest first.

Versions of a payment are ordered by occurred_at descending with NULL times last, then by
event_id descending. Copies of one event are interchangeable. NULL keys form one group.

Both operators stay safe when one key holds a large share of the rows:

* `latest_per_key` keeps the first row per key in every map task before the shuffle (a
  partial group limit, or a map-side combined aggregation when versions are counted), so a
  hot key reaches the shuffle as one row per task.
* `number_versions` numbers the versions of each key in one task, unless a count shows a key too large
  for that; then every hour of a key is numbered on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_TIME = "occurred_at"
ORDER_TIEBREAK = "event_id"
ROWS_PER_TASK = 5_000_000


def version_order() -> list:
    """Leading fields of a struct whose maximum is the newest version (NULL times lose)."""
    return [
        F.col(ORDER_TIME).isNotNull().alias("_has_time"),
        F.col(ORDER_TIME).alias("_time"),
        F.col(ORDER_TIEBREAK).alias("_tiebreak"),
    ]


def newest_first(columns: Sequence[str]) -> str:
    """SQL order of versions, newest first; copies of one event are told apart by `columns`."""
    return ", ".join(f"`{c}` DESC NULLS LAST" for c in (ORDER_TIME, ORDER_TIEBREAK, *columns))


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "lifecycle_id",
    columns: Sequence[str] = (),
    versions_column: str | None = None,
) -> DataFrame:
    """One row per key (one column or several, NULL keys together): the newest version's `columns`.

    Versions tied on time and event id (copies of one event) are told apart by `columns`
    in the given order, NULL lowest, so the choice is deterministic.

    Without `versions_column` this is `row_number() <= 1` over the version order; Spark plans
    a partial group limit in every map task, so a hot key reaches the shuffle as one row per
    task. With `versions_column` (the key's row count, copies included) it is one aggregation,
    `max` over an ordering struct plus a count, which also combines on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys]
    if versions_column is None:
        # One expression: a series of runs builds this plan again and again.
        group = ", ".join(f"`{c}`" for c in keys)
        ranked = df.withColumn("_rank", F.expr(f"row_number() OVER (PARTITION BY {group} ORDER BY {newest_first(payload)})"))
        return ranked.where(F.col("_rank") == 1).select(*keys, *payload)
    newest = F.max(F.struct(*version_order(), *[F.col(c) for c in payload])).alias("_newest")
    out = df.groupBy(*keys).agg(newest, F.count(F.lit(1)).alias(versions_column))
    return out.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in payload], F.col(versions_column))


def number_versions(
    df: DataFrame, key: str = "lifecycle_id", rank_column: str = "version_rank", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Every row with its 1-based position among its key's versions, newest first.

    If some key has more than `rows_per_task` rows, each hour of a key is numbered on its own, and the
    rows of the key's later hours are added.
    """
    order = [F.col(ORDER_TIME).desc_nulls_last(), F.col(ORDER_TIEBREAK).desc_nulls_last()]
    largest = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if largest <= rows_per_task:
        place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return df.withColumn(rank_column, place)
    hour = F.date_trunc("hour", ORDER_TIME)
    later_hours = (
        Window.partitionBy("_key").orderBy(F.desc_nulls_last("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(F.col(key).alias("_key"), hour.alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_key", "_hour", F.coalesce(F.sum("_rows").over(later_hours), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(key, hour).orderBy(*order))
    same_hour = F.col(key).eqNullSafe(F.col("_key")) & hour.eqNullSafe(F.col("_hour"))
    return (
        df.withColumn("_within", within)
        .join(offsets, same_hour)
        .select(*df.columns, (F.col("_before") + F.col("_within")).cast("int").alias(rank_column))
    )
