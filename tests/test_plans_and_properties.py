"""Plan shape of the core refresh, and the store's visibility rule as a property."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daymark.plans.config import DAILY_KPI
from daymark.plans.report import report_rows
from daymark.plans.steps import scheduled_window
from daymark.plans.store import visible_rows
from daymark.schemas import KPI_MART, REPORT_RUNS
from daymark.sources.tables import EventSources

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 1, 1, tzinfo=UTC)
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_refresh_plan_pushes_time_bounds_and_stays_in_the_jvm(spark, sf001):
    window = scheduled_window(spark, sf001)
    plan = plan_text(report_rows(EventSources.from_dir(spark, sf001), window, DAILY_KPI))
    assert "GreaterThanOrEqual(ingested_at" in plan and "LessThan(ingested_at" in plan
    assert "GreaterThanOrEqual(received_at_ms,1756598400000)" in plan
    assert "LessThan(received_at_ms,1767225600000)" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # The newest version is limited per key in each task before the shuffle, and the KPI grain
    # aggregates partially before its shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("partial_count") >= 1


def test_scan_reads_only_needed_columns(spark, sf001):
    from daymark.plans.steps import channel_daily_kpi

    plan = plan_text(channel_daily_kpi(spark, sf001))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line and "event_id" in line)
    assert "remittance_info" not in schema_line and "fraud_type" not in schema_line


RUN = st.tuples(
    st.sampled_from(["a", "b"]),
    st.integers(0, 10),  # window start day
    st.sampled_from(["Done", "Failed", None]),  # None: never logged
    st.lists(st.one_of(st.none(), st.integers(0, 12)), max_size=4),  # report days of its rows
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RUN, min_size=1, max_size=6))
def test_visible_rows_equal_a_literal_delete_then_insert(spark, runs):
    model: list[tuple] = []
    mart_rows, log_rows = [], []
    seq = {"a": 0, "b": 0}
    for i, (report, start, status, days) in enumerate(runs):
        run_id = f"r{i}"
        for day in days:
            created = None if day is None else BASE + dt.timedelta(days=day)
            values = {"report_name": report, "create_timestamp": created, "run_id": run_id, "load_datetime": BASE}
            mart_rows.append(tuple(values.get(n) for n in KPI_MART.fieldNames()))
        if status is not None:
            seq[report] += 1
            start_ts = BASE + dt.timedelta(days=start)
            log_rows.append(("p", report, "kpi_mart", "Daily", start_ts, start_ts, status, BASE, "made up", 0, run_id, seq[report]))
        if status == "Done":
            model = [r for r in model if not (r[0] == report and r[1] is not None and r[1] >= start)]
            model += [(report, day, run_id) for day in days]
    mart = spark.createDataFrame(mart_rows, KPI_MART)
    log = spark.createDataFrame(log_rows, REPORT_RUNS)
    got = [
        (r["report_name"], None if r["create_timestamp"] is None else (r["create_timestamp"].replace(tzinfo=UTC) - BASE).days, r["run_id"])
        for r in visible_rows(mart, log).collect()
    ]
    assert sorted(got, key=repr) == sorted(model, key=repr)
