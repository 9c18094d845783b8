"""Differences between two stored copies of a report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daymark.plans import differences
from daymark.plans.reconcile_sql import MART_COPY_DIFFERENCES_SQL
from daymark.sources.tables import read_named
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_differences_match_their_sql(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    found = differences.mart_copy_differences(spark, tables)
    assert_same_rows(found, duckdb_over(tables), MART_COPY_DIFFERENCES_SQL)


def test_every_changed_day_is_found_and_no_other_is_read(spark, sf0001, tmp_path):
    """The second copy has changes made up for the test: a figure, a missing row, a repeated one, a NULL moved."""
    columns = ["create_timestamp", "entity", "portfolio", "count_of_payments"]
    rows = read_named(spark, sf0001, "kpi_mart").select(*columns).where("create_timestamp IS NOT NULL")
    days = [r[0] for r in rows.select("create_timestamp").distinct().orderBy("create_timestamp").limit(5).collect()]
    day = [F.col("create_timestamp") == F.lit(d) for d in days]
    one = rows.where(day[0]).limit(1)
    extra = spark.createDataFrame([(None, "a", None, 1), (days[4], None, "b", 2)], rows.schema)
    moved = spark.createDataFrame([(None, "a", None, 1), (days[4], "b", None, 2)], rows.schema)
    figures = F.when(day[1], F.col("count_of_payments") + 1).otherwise(F.col("count_of_payments"))
    changed = rows.where(~day[2]).withColumn("count_of_payments", figures).unionByName(one).unionByName(moved)
    left = differences.store_copy(rows.unionByName(extra), str(tmp_path / "left"), columns)
    right = differences.store_copy(changed, str(tmp_path / "right"), columns)

    expected = sorted(str(days[i].date()) for i in (0, 1, 2, 4))
    assert differences.differing_days(spark, left, right) == expected
    read = differences.stored_days(spark, left, expected)
    assert read.where(~F.to_date("create_timestamp").cast("string").isin(expected)).isEmpty()
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [report_day" in plan

    found = differences.differing_rows(spark, left, right)
    more_left = rows.unionByName(extra).exceptAll(changed)
    more_right = changed.exceptAll(rows.unionByName(extra))
    assert found.where("left_rows > right_rows").select(*columns).exceptAll(more_left).isEmpty()
    assert found.where("left_rows < right_rows").select(*columns).exceptAll(more_right).isEmpty()
    assert found.agg(F.sum(F.abs(F.expr("left_rows - right_rows")))).first()[0] == more_left.count() + more_right.count()


def test_equal_and_empty_copies(spark, sf0001, tmp_path):
    rows = read_named(spark, sf0001, "kpi_mart")
    copies = [
        differences.store_copy(part, str(tmp_path / name))
        for name, part in (("a", rows), ("b", rows.orderBy(F.rand(1))), ("none", rows.limit(0)))
    ]
    assert differences.differing_rows(spark, copies[0], copies[1]).isEmpty()
    assert differences.differing_rows(spark, copies[0], copies[2]).agg(F.sum("left_rows")).first()[0] == rows.count()
