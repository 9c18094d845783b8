"""A refresh routed by project id writes a full rebuild in dev and the daily refresh in prod."""

from __future__ import annotations

from daymark.plans.reconcile_sql import KPI_HISTORY_FULL_REBUILD_SQL
from daymark.plans.runs import routed_kpi_refresh
from daymark.plans.runs_sql import DAILY_KPI_REFRESH_SQL
from tests.compare import assert_same_rows, duckdb_over


def test_each_project_gets_its_environment(spark, sf001):
    rows = routed_kpi_refresh(spark, sf001).drop("run_id")
    con = duckdb_over(sf001)
    assert assert_same_rows(rows.where("environment = 'dev'").drop("environment"), con, KPI_HISTORY_FULL_REBUILD_SQL)
    assert assert_same_rows(rows.where("environment = 'prod'").drop("environment"), con, DAILY_KPI_REFRESH_SQL)
