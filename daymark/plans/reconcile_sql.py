"""Reference SQL (DuckDB) for the full rebuild and the reconciliation in `reconcile.py`."""

from daymark.plans.history_sql import VISIBLE_CTE
from daymark.plans.runs_sql import DAILY_KPI_REFRESH_SQL
from daymark.plans.steps_sql import DIMENSION_LIST, LOSSES_CTE, VERSION_TIEBREAK, latest_cte

_HISTORY_LATEST = latest_cte(VERSION_TIEBREAK).replace(
    "SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(end_time)) AS DATE) - 120 AS TIMESTAMP)) AS ws",
    "SELECT TIMESTAMPTZ '2025-06-01 00:00:00+00' AS ws",
)

REBUILD_CTE = _HISTORY_LATEST + "," + LOSSES_CTE + f""",
enriched AS (
  SELECT l.*, s.loss_amount, s.loss_count, o.channel AS channel_subtype
  FROM latest l
  LEFT JOIN losses s ON l.lifecycle_id = s.lifecycle_id
  LEFT JOIN office_channels o ON l.office_id = o.lookup_key
),
rebuilt AS (
  SELECT 'daily_kpi_report' AS report_name,
         CAST(report_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS create_timestamp, {DIMENSION_LIST},
         CAST(sum(amount_usd) AS DECIMAL(28,2)) AS transaction_amount_usd,
         count(*) AS count_of_payments,
         CAST(sum(loss_amount) AS DECIMAL(28,2)) AS loss_amount,
         CAST(sum(loss_count) AS BIGINT) AS loss_count,
         channel_subtype,
         TIMESTAMPTZ '2026-01-01 00:00:00+00' AS load_datetime
  FROM enriched
  GROUP BY report_date, {DIMENSION_LIST}, channel_subtype
)"""

KPI_HISTORY_FULL_REBUILD_SQL = "WITH " + REBUILD_CTE + "\nSELECT * FROM rebuilt"

INCREMENTAL_VS_FULL_RECONCILIATION_SQL = "WITH " + REBUILD_CTE + "," + VISIBLE_CTE + """,
m AS (
  SELECT CAST(timezone('UTC', create_timestamp) AS DATE) AS report_date, sum(count_of_payments) AS p,
         CAST(sum(transaction_amount_usd) AS DECIMAL(28,2)) AS a
  FROM visible WHERE report_name = 'daily_kpi_report' AND create_timestamp IS NOT NULL GROUP BY 1
), r AS (
  SELECT CAST(timezone('UTC', create_timestamp) AS DATE) AS report_date, sum(count_of_payments) AS p,
         CAST(sum(transaction_amount_usd) AS DECIMAL(28,2)) AS a
  FROM rebuilt GROUP BY 1
)
SELECT coalesce(m.report_date, r.report_date) AS report_date,
       CAST(coalesce(m.p, 0) AS BIGINT) AS mart_payments, CAST(coalesce(r.p, 0) AS BIGINT) AS rebuilt_payments,
       m.a AS mart_amount, r.a AS rebuilt_amount,
       coalesce(m.p, 0) = coalesce(r.p, 0) AND m.a IS NOT DISTINCT FROM r.a AS matches
FROM m FULL JOIN r ON m.report_date = r.report_date"""

RESTATEMENT_IMPACT_SQL = "WITH " + VISIBLE_CTE + """,
win AS (
  SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(end_time)) AS DATE) - 120 AS TIMESTAMP)) AS ws
  FROM report_runs WHERE report_name = 'daily_kpi_report' AND status = 'Done'
),
v AS (
  SELECT CAST(timezone('UTC', create_timestamp) AS DATE) AS report_date, sum(count_of_payments) AS p,
         CAST(sum(transaction_amount_usd) AS DECIMAL(28,2)) AS a
  FROM visible, win WHERE report_name = 'daily_kpi_report' AND create_timestamp >= win.ws GROUP BY 1
),
r AS (
  SELECT CAST(timezone('UTC', create_timestamp) AS DATE) AS report_date, sum(count_of_payments) AS p,
         CAST(sum(transaction_amount_usd) AS DECIMAL(28,2)) AS a
  FROM (""" + DAILY_KPI_REFRESH_SQL + """) GROUP BY 1
)
SELECT coalesce(v.report_date, r.report_date) AS report_date,
       CAST(coalesce(v.p, 0) AS BIGINT) AS visible_payments, CAST(coalesce(r.p, 0) AS BIGINT) AS restated_payments,
       CAST(coalesce(r.p, 0) - coalesce(v.p, 0) AS BIGINT) AS payment_change,
       v.a AS visible_amount, r.a AS restated_amount,
       NOT (coalesce(v.p, 0) = coalesce(r.p, 0) AND v.a IS NOT DISTINCT FROM r.a) AS changed
FROM v FULL JOIN r ON v.report_date = r.report_date"""

# Rows of the published report and of a full rebuild that one has more often than the other.
_COMPARED = (
    f"create_timestamp, {DIMENSION_LIST}, channel_subtype, "
    "transaction_amount_usd, count_of_payments, loss_amount, loss_count"
)
MART_COPY_DIFFERENCES_SQL = "WITH " + REBUILD_CTE + "," + VISIBLE_CTE + f"""
SELECT {_COMPARED}, CAST(sum(l) AS BIGINT) AS left_rows, CAST(sum(r) AS BIGINT) AS right_rows
FROM (
  SELECT {_COMPARED}, 1 AS l, 0 AS r FROM visible WHERE report_name = 'daily_kpi_report'
  UNION ALL
  SELECT {_COMPARED}, 0, 1 FROM rebuilt
)
GROUP BY ALL HAVING sum(l) <> sum(r)
"""
