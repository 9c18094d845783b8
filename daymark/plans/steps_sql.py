"""Reference SQL (DuckDB) for the refresh steps of the packaged daily run.

Each constant states, over the tables registered under their own names, what the step of
the same name in `steps.py` returns for report daily_kpi_report run at 2026-01-01 00:05 UTC
with a 120-day lookback. The tests run both and compare the rows.
"""

# Window of the packaged run: 120 days before the day of the last Done end, to 2026-01-01.
DAILY_WINDOW_CTE = """
win AS (
  SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(end_time)) AS DATE) - 120 AS TIMESTAMP)) AS ws,
         TIMESTAMPTZ '2026-01-01 00:00:00+00' AS we
  FROM report_runs
  WHERE report_name = 'daily_kpi_report' AND status = 'Done'
)"""

# In-window payment versions, before ranking.
WINDOW_VERSIONS_CTE = DAILY_WINDOW_CTE + """,
versions AS (
  SELECT e.*
  FROM payment_events e, win
  WHERE lower(e.event_type) IN ('transfer_initiation')
    AND e.ingested_at >= win.ws AND e.ingested_at < win.we
    AND e.received_at_ms >= epoch_ms(win.ws) AND e.received_at_ms < epoch_ms(win.we)
)"""

def latest_cte(tiebreak: tuple[str, ...]) -> str:
    """Window CTEs ending in `latest`: the newest in-window version per payment.

    Copies of one event (same time and id) are told apart by `tiebreak`, NULL lowest,
    in the order the query carries those columns.
    """
    order = ", ".join(f"{c} DESC NULLS LAST" for c in tiebreak)
    return WINDOW_VERSIONS_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lifecycle_id
                               ORDER BY occurred_at DESC NULLS LAST, event_id DESC, {order}) AS rn
  FROM versions
),
latest AS (
  SELECT *, epoch_ms(received_at_ms) AT TIME ZONE 'UTC' AS received_at,
         CAST(epoch_ms(received_at_ms) AS DATE) AS report_date
  FROM ranked WHERE rn = 1
)"""


VERSION_TIEBREAK = (
    "received_at_ms", "office_id", "amount_usd", "entity", "portfolio", "channel", "class", "final_portfolio",
    "channel_type", "payment_source", "outcome_decision", "country_code", "customer_type", "new_beneficiary_flag",
    "receiver_transaction_currency", "sender_transaction_currency", "transaction_type",
)

# Newest in-window version per payment, with receipt instant and report day.
LATEST_CTE = latest_cte(VERSION_TIEBREAK)

DIMENSION_LIST = (
    "entity, portfolio, channel, class, final_portfolio, channel_type, payment_source, outcome_decision, "
    "country_code, customer_type, new_beneficiary_flag, receiver_transaction_currency, "
    "sender_transaction_currency, transaction_type"
)

LOSSES_CTE = """
losses AS (
  SELECT lifecycle_id, CAST(sum(loss_amount_usd) AS DECIMAL(28,2)) AS loss_amount, count(*) AS loss_count
  FROM loss_cases
  WHERE lower(loss_type) = 'manual_authorisation' AND lifecycle_id IS NOT NULL
  GROUP BY lifecycle_id
)"""

ENRICHED_CTE = LATEST_CTE + "," + LOSSES_CTE + """,
enriched AS (
  SELECT l.*, s.loss_amount, s.loss_count, o.channel AS channel_subtype
  FROM latest l
  LEFT JOIN losses s ON l.lifecycle_id = s.lifecycle_id
  LEFT JOIN office_channels o ON l.office_id = o.lookup_key
)"""

PAYMENT_EVENTS_TYPED_READ_SQL = "SELECT * FROM payment_events"
RUN_LOG_TYPED_READ_SQL = "SELECT * FROM report_runs"
KPI_MART_TYPED_READ_SQL = "SELECT * FROM kpi_mart"

ENV_ROUTED_SCAN_SQL = """
SELECT project_id,
       CASE WHEN len(string_split(project_id, '-')) >= 4 THEN string_split(project_id, '-')[4] END AS env_token,
       CASE WHEN len(string_split(project_id, '-')) >= 4 THEN
            CASE WHEN string_split(project_id, '-')[4] = 'dev' THEN 'dev' ELSE 'prod' END END AS environment,
       len(string_split(project_id, '-')) >= 4 AS valid
FROM cloud_projects"""

FILTER_EVENT_TYPES_SQL = """
SELECT event_id, lifecycle_id, event_type FROM payment_events
WHERE lower(event_type) IN ('transfer_initiation')"""

FILTER_INGEST_WINDOW_SQL = "WITH " + DAILY_WINDOW_CTE + """
SELECT event_id, ingested_at FROM payment_events, win
WHERE ingested_at >= win.ws AND ingested_at < win.we"""

FILTER_RECEIVED_WINDOW_SQL = "WITH " + DAILY_WINDOW_CTE + """
SELECT event_id, received_at_ms FROM payment_events, win
WHERE received_at_ms >= epoch_ms(win.ws) AND received_at_ms < epoch_ms(win.we)"""

FILTER_FROM_DATE_SQL = "WITH " + DAILY_WINDOW_CTE + """
SELECT report_name, create_timestamp, run_id FROM kpi_mart, win
WHERE CAST(timezone('UTC', create_timestamp) AS DATE) >= CAST(timezone('UTC', win.ws) AS DATE)"""

FILTER_EQUALS_SQL = """
SELECT * FROM report_runs WHERE report_name = 'daily_kpi_report' AND status = 'Done'"""

RANK_VERSIONS_SQL = "WITH " + WINDOW_VERSIONS_CTE + """
SELECT lifecycle_id, event_id, occurred_at,
       CAST(row_number() OVER (PARTITION BY lifecycle_id
                               ORDER BY occurred_at DESC NULLS LAST, event_id DESC) AS INTEGER) AS version_rank
FROM versions"""

LATE_EVENT_RESTATEMENT_SQL = "WITH " + LATEST_CTE + f"""
SELECT lifecycle_id, event_id, occurred_at, received_at, report_date, office_id, amount_usd, {DIMENSION_LIST}
FROM latest"""

CURRENT_PAYMENT_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lifecycle_id
                               ORDER BY occurred_at DESC NULLS LAST, event_id DESC,
                                        office_id DESC NULLS LAST, amount_usd DESC NULLS LAST,
                                        outcome_decision DESC NULLS LAST, final_decision DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY lifecycle_id) AS versions
  FROM payment_events
  WHERE lower(event_type) IN ('transfer_initiation')
)
SELECT lifecycle_id, event_id, occurred_at, office_id, amount_usd, outcome_decision, final_decision, versions
FROM ranked WHERE rn = 1"""

EVENT_CLOCK_COLUMNS_SQL = """
SELECT event_id, occurred_at, received_at_ms,
       epoch_ms(received_at_ms) AT TIME ZONE 'UTC' AS received_at,
       CAST(epoch_ms(received_at_ms) AS DATE) AS received_date,
       CAST(timezone('UTC', occurred_at) AS DATE) AS occurred_date,
       CAST(timezone('UTC', ingested_at) AS DATE) AS ingested_date
FROM payment_events"""

ENRICH_LEFT_SQL = "WITH " + LATEST_CTE + """
SELECT l.lifecycle_id, l.event_id, l.office_id, l.report_date, l.amount_usd, o.channel AS channel_subtype
FROM latest l LEFT JOIN office_channels o ON l.office_id = o.lookup_key"""

ATTACH_SIDE_MEASURES_SQL = "WITH " + LATEST_CTE + "," + LOSSES_CTE + """
SELECT l.lifecycle_id, s.loss_amount, s.loss_count
FROM latest l LEFT JOIN losses s ON l.lifecycle_id = s.lifecycle_id"""

KPI_AGGREGATE_SQL = "WITH " + ENRICHED_CTE + f"""
SELECT CAST(report_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS create_timestamp, {DIMENSION_LIST}, channel_subtype,
       count(*) AS count_of_payments,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS transaction_amount_usd,
       CAST(sum(loss_amount) AS DECIMAL(28,2)) AS loss_amount,
       CAST(sum(loss_count) AS BIGINT) AS loss_count
FROM enriched
GROUP BY ALL"""

CHANNEL_DAILY_KPI_SQL = "WITH " + LATEST_CTE + """
SELECT l.report_date, o.channel AS channel_subtype, count(*) AS count_of_payments,
       CAST(sum(l.amount_usd) AS DECIMAL(28,2)) AS transaction_amount_usd
FROM latest l LEFT JOIN office_channels o ON l.office_id = o.lookup_key
GROUP BY ALL"""

LAST_SUCCESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM report_runs)
SELECT report_name,
       max(CASE WHEN status = 'Done' THEN end_time END) AS last_success,
       count(CASE WHEN status = 'Done' THEN 1 END) AS done_runs
FROM d GROUP BY report_name"""

REFRESH_WINDOW_SQL = """
WITH last AS (
  SELECT max(end_time) AS last_success FROM report_runs
  WHERE report_name = 'daily_kpi_report' AND status = 'Done'
)
SELECT 'daily_kpi_report' AS report_name, last_success,
       timezone('UTC', CAST(CAST(timezone('UTC', last_success) AS DATE) - 120 AS TIMESTAMP)) AS window_start,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS window_end,
       CAST(DATE '2026-01-01' - (CAST(timezone('UTC', last_success) AS DATE) - 120) AS INTEGER) AS window_days
FROM last"""

REFRESH_WINDOWS_ALL_REPORTS_SQL = """
WITH last AS (
  SELECT report_name, max(CASE WHEN status = 'Done' THEN end_time END) AS last_success
  FROM report_runs GROUP BY report_name
), classified AS (
  SELECT *, CASE WHEN last_success IS NULL THEN 'no_success'
                 WHEN TIMESTAMPTZ '2026-01-01 00:05:00+00' < last_success THEN 'as_of_before_last_success'
                 ELSE 'ok' END AS status
  FROM last
)
SELECT report_name, last_success,
       CASE WHEN status = 'ok' THEN
            timezone('UTC', CAST(CAST(timezone('UTC', last_success) AS DATE) - 120 AS TIMESTAMP)) END AS window_start,
       CASE WHEN status = 'ok' THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS window_end,
       status
FROM classified"""

EVENT_STORE_DAY_LAYOUT_SQL = (
    "SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date FROM (" + PAYMENT_EVENTS_TYPED_READ_SQL + ")"
)
