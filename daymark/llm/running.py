"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def running_total(
    rows: DataFrame, group: str, value: str, order: str, name: str, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Add column `name`: the sum of `value` over the rows of the same group that come before.

    Rows of a group are ordered by the hash block of `order`, then by `order` itself, so a group
    with most of the rows is summed in many tasks: each block on its own, plus the total of the
    blocks before it. `group` must not be NULL. `rows` is read three times; pass a checkpointed
    or stored table.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before_block = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy(group, "_block")
        .agg(F.sum(value).alias("_sum"))
        .select(group, "_block", F.coalesce(F.sum("_sum").over(before_block), F.lit(0)).alias("_start"))
    )
    before_row = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(before_row), F.lit(0))
    return (
        blocked.withColumn("_within", within)
        .join(starts, [group, "_block"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_block", "_start", "_within")
    )
