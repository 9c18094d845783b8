"""Reference SQL (DuckDB) for the refresh runs in `runs.py`, without the fresh run id.

Run ids are generated per run, so these state every other column of what the runs write or
leave visible; the tests compare them with the jobs' output minus run_id. `insert_select`
uses a fixed run id and is stated in full.
"""

from daymark.plans.history_sql import VISIBLE_CTE
from daymark.plans.steps_sql import CHANNEL_DAILY_KPI_SQL, DIMENSION_LIST, LOSSES_CTE, VERSION_TIEBREAK, latest_cte

MART_COLUMNS_NO_RUN = (
    "report_name, create_timestamp, " + DIMENSION_LIST + ", transaction_amount_usd, count_of_payments, "
    "loss_amount, loss_count, channel_subtype, load_datetime"
)

# The packaged run's window start: 120 days before the day of the report's last Done end.
LAST_DONE_START = (
    "(SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(end_time)) AS DATE) - 120 AS TIMESTAMP)) "
    "FROM report_runs WHERE report_name = '{report}' AND status = 'Done')"
)


def run_rows_sql(report: str, start_sql: str, end: str, receipt_upper: bool = True, types: str = "'transfer_initiation'") -> str:
    """Rows a run of `report` over [start, end) writes, mart columns without run_id."""
    cte = latest_cte(VERSION_TIEBREAK).replace(
        "SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(end_time)) AS DATE) - 120 AS TIMESTAMP)) AS ws,\n"
        "         TIMESTAMPTZ '2026-01-01 00:00:00+00' AS we\n"
        "  FROM report_runs\n"
        "  WHERE report_name = 'daily_kpi_report' AND status = 'Done'",
        f"SELECT {start_sql} AS ws, TIMESTAMPTZ '{end} 00:00:00+00' AS we",
    ).replace("IN ('transfer_initiation')", f"IN ({types})")
    if not receipt_upper:
        cte = cte.replace("AND e.received_at_ms < epoch_ms(win.we)", "")
    return (
        "WITH " + cte + "," + LOSSES_CTE + f""",
enriched AS (
  SELECT l.*, s.loss_amount, s.loss_count, o.channel AS channel_subtype
  FROM latest l
  LEFT JOIN losses s ON l.lifecycle_id = s.lifecycle_id
  LEFT JOIN office_channels o ON l.office_id = o.lookup_key
)
SELECT '{report}' AS report_name,
       CAST(report_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS create_timestamp, {DIMENSION_LIST},
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS transaction_amount_usd,
       count(*) AS count_of_payments,
       CAST(sum(loss_amount) AS DECIMAL(28,2)) AS loss_amount,
       CAST(sum(loss_count) AS BIGINT) AS loss_count,
       channel_subtype,
       TIMESTAMPTZ '{end} 00:00:00+00' AS load_datetime
FROM enriched
GROUP BY report_date, {DIMENSION_LIST}, channel_subtype"""
    )


def union_all(*queries: str) -> str:
    """Concatenate queries (each may have its own WITH clause)."""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in queries)


DAILY_KPI_REFRESH_SQL = run_rows_sql("daily_kpi_report", LAST_DONE_START.format(report="daily_kpi_report"), "2026-01-01")

ROWS_WRITTEN_SQL = (
    "SELECT 'daily_kpi_report' AS report_name, count(*) AS rows_written FROM (" + DAILY_KPI_REFRESH_SQL + ")"
)

INITIAL_KPI_LOAD_SQL = run_rows_sql("pilot_alert_report", "TIMESTAMPTZ '2025-09-01 00:00:00+00'", "2026-01-01")

KPI_REFRESH_OPEN_RECEIPT_BOUND_SQL = run_rows_sql(
    "daily_kpi_report", LAST_DONE_START.format(report="daily_kpi_report"), "2026-01-01", receipt_upper=False
)

KPI_REFRESH_CATCH_UP_SQL = run_rows_sql("daily_kpi_report", "TIMESTAMPTZ '2025-09-03 00:00:00+00'", "2026-01-05")

MULTI_REPORT_REFRESH_SQL = union_all(
    DAILY_KPI_REFRESH_SQL,
    run_rows_sql("channel_mix_report", LAST_DONE_START.format(report="channel_mix_report"), "2026-01-01"),
)

# Visible rows of one report before a run, minus the tail the run replaces (from `start` on).
_SURVIVORS = (
    "WITH " + VISIBLE_CTE + """
SELECT {columns} FROM visible
WHERE NOT coalesce(report_name = '{report}'
                   AND CAST(timezone('UTC', create_timestamp) AS DATE) >= DATE '{start}', false)
  {only}"""
)


def survivors_sql(report: str, start: str, only_report: bool) -> str:
    return _SURVIVORS.format(
        columns=MART_COLUMNS_NO_RUN,
        report=report,
        start=start,
        only=f"AND report_name = '{report}'" if only_report else "",
    )


REPLACE_WINDOW_SQL = union_all(survivors_sql("daily_kpi_report", "2025-08-31", False), DAILY_KPI_REFRESH_SQL)

KPI_REFRESH_CRASH_RESTART_SQL = REPLACE_WINDOW_SQL

MART_COMPACTION_THEN_REFRESH_SQL = REPLACE_WINDOW_SQL

KPI_REFRESH_EMPTY_SOURCE_SQL = survivors_sql("daily_kpi_report", "2025-08-31", True)

KPI_REFRESH_RERUN_SAME_DAY_SQL = union_all(
    survivors_sql("daily_kpi_report", "2025-08-31", True),
    f"SELECT * FROM ({DAILY_KPI_REFRESH_SQL}) WHERE CAST(timezone('UTC', create_timestamp) AS DATE) < DATE '2025-09-03'",
    run_rows_sql("daily_kpi_report", "TIMESTAMPTZ '2025-09-03 00:00:00+00'", "2026-01-01"),
)

INSERT_SELECT_SQL = (
    "SELECT * FROM kpi_mart\nUNION ALL\n"
    + "SELECT 'daily_kpi_report' AS report_name, CAST(report_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS create_timestamp, "
    + ", ".join(f"NULL::VARCHAR AS {d}" for d in DIMENSION_LIST.split(", "))
    + ", transaction_amount_usd, count_of_payments, NULL::DECIMAL(28,2) AS loss_amount, NULL::BIGINT AS loss_count, "
    + "channel_subtype, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS load_datetime, 'run-insert-check' AS run_id\n"
    + "FROM ("
    + CHANNEL_DAILY_KPI_SQL
    + ")"
)
