"""Refresh jobs over the test tables against reference SQL (all columns but the fresh run id)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daymark.functions.clocks import instant
from daymark.plans import runs, runs_sql
from daymark.plans.store import MartStore
from daymark.session import scratch_dir
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    ("daily_kpi_refresh", runs.daily_kpi_refresh, runs_sql.DAILY_KPI_REFRESH_SQL),
    ("initial_kpi_load", runs.initial_kpi_load, runs_sql.INITIAL_KPI_LOAD_SQL),
    ("kpi_refresh_open_receipt_bound", runs.kpi_refresh_open_receipt_bound, runs_sql.KPI_REFRESH_OPEN_RECEIPT_BOUND_SQL),
    ("kpi_refresh_catch_up", runs.kpi_refresh_catch_up, runs_sql.KPI_REFRESH_CATCH_UP_SQL),
    ("multi_report_refresh", runs.multi_report_refresh, runs_sql.MULTI_REPORT_REFRESH_SQL),
    ("replace_window", runs.replace_window, runs_sql.REPLACE_WINDOW_SQL),
    ("kpi_refresh_crash_restart", runs.kpi_refresh_crash_restart, runs_sql.KPI_REFRESH_CRASH_RESTART_SQL),
    ("kpi_refresh_empty_source", runs.kpi_refresh_empty_source, runs_sql.KPI_REFRESH_EMPTY_SOURCE_SQL),
    ("kpi_refresh_rerun_same_day", runs.kpi_refresh_rerun_same_day, runs_sql.KPI_REFRESH_RERUN_SAME_DAY_SQL),
    ("mart_compaction_then_refresh", runs.mart_compaction_then_refresh, runs_sql.MART_COMPACTION_THEN_REFRESH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_run_matches_reference_sql(spark, request, dataset, name, job, query):
    tables = request.getfixturevalue(dataset)
    df = job(spark, tables)
    assert_same_rows(df.drop("run_id"), duckdb_over(tables), query)


def test_single_runs_write_one_fresh_run_id(spark, sf001):
    df = runs.daily_kpi_refresh(spark, sf001)
    ids = [r[0] for r in df.select("run_id").distinct().collect()]
    assert len(ids) == 1
    known = duckdb_over(sf001).execute("SELECT count(*) FROM report_runs WHERE run_id = ?", [ids[0]]).fetchone()[0]
    assert known == 0


def test_rows_written_and_log_row(spark, sf001):
    con = duckdb_over(sf001)
    assert_same_rows(runs.rows_written(spark, sf001), con, runs_sql.ROWS_WRITTEN_SQL)
    log = runs.append_run_log(spark, sf001).collect()
    assert len(log) == 1
    row = log[0]
    expected_rows = con.execute(runs_sql.ROWS_WRITTEN_SQL).fetchone()[1]
    max_seq = con.execute("SELECT max(run_seq) FROM report_runs WHERE report_name = 'daily_kpi_report'").fetchone()[0]
    assert (row["proc_name"], row["report_name"], row["target_table"], row["frequency"], row["status"]) == (
        "daily_kpi_report_proc", "daily_kpi_report", "kpi_mart", "Daily", "Done"
    )
    assert str(row["start_time"]) == "2025-08-31 00:00:00" and str(row["end_time"]) == "2026-01-01 00:00:00"
    assert str(row["last_update_ts"]) == "2026-01-01 00:05:00"
    assert row["row_count"] == expected_rows and row["run_seq"] == max_seq + 1


def test_insert_select_matches_reference_sql(spark, sf001):
    assert_same_rows(runs.insert_select(spark, sf001), duckdb_over(sf001), runs_sql.INSERT_SELECT_SQL)


def test_multi_report_runs_have_their_own_ids(spark, sf001):
    df = runs.multi_report_refresh(spark, sf001)
    pairs = df.groupBy("report_name").agg(F.count_distinct("run_id").alias("n")).collect()
    assert sorted((r[0], r[1]) for r in pairs) == [("channel_mix_report", 1), ("daily_kpi_report", 1)]


def test_project_id_selects_the_environment(spark, sf0001):
    dev, prod = (
        runs.Environment(name, sf0001, MartStore.create(spark, scratch_dir(spark, f"{name}-mart")).root)
        for name in ("dev", "prod")
    )
    start = instant("2025-12-01")
    written = runs.refresh_for_project(spark, "acme-1-mart-dev-eu", dev, prod, initial_start=start)
    assert [row[0] for row in written.select("environment").distinct().collect()] == ["dev"]
    assert MartStore.open(spark, dev.store_root).visible_rows().count() == written.count()
    assert MartStore.open(spark, prod.store_root).log().isEmpty()
    with pytest.raises(ValueError, match="no environment"):
        runs.refresh_for_project(spark, "acme-mart-dev", dev, prod, initial_start=start)
