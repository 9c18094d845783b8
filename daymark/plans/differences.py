"""Find the rows in which two copies of a report differ, and read only the days that hold them.

Each copy is stored by report day and has a small table of checksums, one row a day, that can be made
where the copy is. Comparing two copies compares those tables first, so copies in different places
that are nearly equal exchange little more than their checksums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymark.functions.clocks import utc_date
from daymark.plans.config import DAILY_KPI, ReportSpec
from daymark.plans.reconcile import kpi_history_full_rebuild
from daymark.plans.store import visible_rows
from daymark.schemas import DIMENSIONS
from daymark.session import scratch_dir
from daymark.sources.tables import read_named

DAY = "report_day"
NO_DAY = "none"
FIGURES = ("transaction_amount_usd", "count_of_payments", "loss_amount", "loss_count")
COMPARED = ("create_timestamp", *DIMENSIONS, "channel_subtype", *FIGURES)


@dataclass(frozen=True)
class StoredCopy:
    """Where a copy of a report and its checksums are stored, and the schema of its rows."""

    rows: str
    checksums: str
    schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.rows)


def store_copy(rows: DataFrame, folder: str, columns: Sequence[str] = COMPARED) -> StoredCopy:
    """Store the columns to compare by report day in an unused `folder`, then their checksums."""
    day = F.coalesce(utc_date(F.col("create_timestamp")).cast("string"), F.lit(NO_DAY))
    by_day = rows.select(*columns, day.alias(DAY)).repartitionByRange(DAY, *columns)
    copy = StoredCopy(f"{folder}/rows", f"{folder}/checksums", by_day.schema)
    by_day.write.partitionBy(DAY).parquet(copy.rows)
    day_checksums(copy.read(rows.sparkSession), columns).write.parquet(copy.checksums)
    return copy


def day_checksums(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per day, the number of rows and the sums of two hashes of each row; their order does not matter.

    The hashes skip NULL values, so each value is hashed with a sign of whether it is there.
    """
    values = [part for name in columns for part in (F.col(name), F.col(name).isNull())]
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]
    sums = [F.sum(row_hash.cast("decimal(20,0)")).alias(f"sum_{i}") for i, row_hash in enumerate(hashes)]
    return rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"), *sums)


def differing_days(spark: SparkSession, left: StoredCopy, right: StoredCopy) -> list[str]:
    """The days whose checksums differ or that only one copy has. There is one value a calendar day at most."""
    sides = [spark.read.parquet(copy.checksums) for copy in (left, right)]
    once = sides[0].unionByName(sides[1]).groupBy(*sides[0].columns).count().where("count = 1")
    return sorted(row[DAY] for row in once.select(DAY).distinct().collect())


def stored_days(spark: SparkSession, copy: StoredCopy, days: Sequence[str]) -> DataFrame:
    """The rows of some days of a copy. Files of other days are not read."""
    return copy.read(spark).where(F.col(DAY).isin(list(days))).drop(DAY)


def differing_rows(spark: SparkSession, left: StoredCopy, right: StoredCopy) -> DataFrame:
    """Rows that one copy has more often than the other, with how often each has them.

    A row with a changed figure appears twice: as it is on the left, and as it is on the right.
    """
    days = differing_days(spark, left, right)
    sides = [
        stored_days(spark, copy, days).withColumn("_left", F.lit(is_left)) for copy, is_left in ((left, True), (right, False))
    ]
    columns = [name for name in sides[0].columns if name != "_left"]
    counted = sides[0].unionByName(sides[1]).groupBy(*columns).agg(
        F.count_if("_left").alias("left_rows"), F.count_if(~F.col("_left")).alias("right_rows")
    )
    return counted.where("left_rows <> right_rows")


def mart_copy_differences(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Rows in which the published report (left) differs from one rebuilt from all events (right)."""
    mart = read_named(spark, tables_dir, "kpi_mart").where(F.col("report_name") == spec.report_name)
    published = visible_rows(mart, read_named(spark, tables_dir, "report_runs"))
    left = store_copy(published, scratch_dir(spark, "published-copy"))
    right = store_copy(kpi_history_full_rebuild(spark, tables_dir, spec), scratch_dir(spark, "rebuilt-copy"))
    return differing_rows(spark, left, right)
