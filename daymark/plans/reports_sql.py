"""Reference SQL (DuckDB) for the derived reports in `reports.py`, packaged daily run."""

from daymark.plans.steps_sql import CHANNEL_DAILY_KPI_SQL, LATEST_CTE, LOSSES_CTE, latest_cte

FRAUD_ALERT_TIEBREAK = (
    "received_at_ms", "amount_usd", "result_type", "decision_status", "final_decision", "fraud_indicator",
    "fraud_type", "alert_status", "alert_indicator",
)

FRAUD_ALERT_KPI_SQL = "WITH " + latest_cte(FRAUD_ALERT_TIEBREAK) + """
SELECT report_date, result_type, decision_status, final_decision, fraud_indicator, fraud_type, alert_status,
       alert_indicator, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount
FROM latest GROUP BY ALL"""

CURRENCY_CORRIDOR_KPI_SQL = "WITH " + LATEST_CTE + """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, sender_transaction_currency,
       receiver_transaction_currency, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount
FROM latest GROUP BY ALL"""

OFFICE_TOP_K_DAILY_SQL = "WITH " + LATEST_CTE + """,
per_office AS (
  SELECT report_date, office_id, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount
  FROM latest WHERE office_id IS NOT NULL GROUP BY ALL
), office_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY report_date ORDER BY payments DESC, office_id COLLATE "binary")
                AS INTEGER) AS office_rank
  FROM per_office
)
SELECT report_date, office_rank, office_id, payments, amount FROM office_ranked WHERE office_rank <= 5"""

KPI_DAY_OVER_DAY_CHANGE_SQL = "WITH daily AS (" + CHANNEL_DAILY_KPI_SQL + """
)
SELECT d.report_date, d.channel_subtype, d.count_of_payments, p.count_of_payments AS previous_count,
       d.count_of_payments - p.count_of_payments AS change
FROM daily d LEFT JOIN daily p
  ON p.report_date = d.report_date - 1 AND p.channel_subtype IS NOT DISTINCT FROM d.channel_subtype"""

CHANNEL_MIX_SHARE_SQL = "WITH daily AS (" + CHANNEL_DAILY_KPI_SQL + """
)
SELECT report_date, channel_subtype, count_of_payments,
       CAST(sum(count_of_payments) OVER (PARTITION BY report_date) AS BIGINT) AS day_total,
       count_of_payments / sum(count_of_payments) OVER (PARTITION BY report_date) AS share
FROM daily"""

LOSS_RATE_BY_CHANNEL_SQL = "WITH " + LATEST_CTE + "," + LOSSES_CTE + """,
rows AS (
  SELECT l.amount_usd, s.loss_amount, s.loss_count, o.channel AS channel_subtype
  FROM latest l LEFT JOIN losses s ON l.lifecycle_id = s.lifecycle_id
  LEFT JOIN office_channels o ON l.office_id = o.lookup_key
), g AS (
  SELECT channel_subtype, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount,
         CAST(coalesce(sum(loss_count), 0) AS BIGINT) AS loss_count,
         CAST(coalesce(sum(loss_amount), 0) AS DECIMAL(28,2)) AS loss_amount
  FROM rows GROUP BY channel_subtype
)
SELECT *, CASE WHEN amount IS NOT NULL AND amount <> 0 THEN CAST(loss_amount AS DOUBLE) / CAST(amount AS DOUBLE) END
          AS loss_rate
FROM g"""

WEEKLY_LOSS_ROLLUP_SQL = (
    "WITH "
    + LATEST_CTE.replace(
        "SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(end_time)) AS DATE) - 120 AS TIMESTAMP)) AS ws",
        "SELECT TIMESTAMPTZ '2025-06-01 00:00:00+00' AS ws",
    )
    + ","
    + LOSSES_CTE
    + """
SELECT CAST(date_trunc('week', l.report_date) AS DATE) AS week_start, count(*) AS payments,
       CAST(sum(l.amount_usd) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(s.loss_count), 0) AS BIGINT) AS loss_count,
       CAST(coalesce(sum(s.loss_amount), 0) AS DECIMAL(28,2)) AS loss_amount
FROM latest l LEFT JOIN losses s ON l.lifecycle_id = s.lifecycle_id
GROUP BY 1"""
)

