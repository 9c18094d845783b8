"""Reference SQL (DuckDB) for the final results of the streaming jobs over the whole table."""

from daymark.plans.audits_sql import EVENT_QUALITY_PROFILE_SQL
from daymark.plans.steps_sql import CURRENT_PAYMENT_STATE_SQL

STREAMING_LATEST_PAYMENT_STATE_SQL = CURRENT_PAYMENT_STATE_SQL

# Copies with the same ingest time are interchangeable; the job keeps the smallest row in
# schema order (NULL first), stated here so the comparison is exact.
STREAMING_EVENT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at,
                               lifecycle_id ASC NULLS FIRST, event_type ASC NULLS FIRST, occurred_at ASC NULLS FIRST, received_at_ms ASC NULLS FIRST, office_id ASC NULLS FIRST, amount_usd ASC NULLS FIRST, entity ASC NULLS FIRST, portfolio ASC NULLS FIRST, channel ASC NULLS FIRST, class ASC NULLS FIRST, channel_type ASC NULLS FIRST, payment_source ASC NULLS FIRST, country_code ASC NULLS FIRST, customer_type ASC NULLS FIRST, new_beneficiary_flag ASC NULLS FIRST, receiver_transaction_currency ASC NULLS FIRST, sender_transaction_currency ASC NULLS FIRST, transaction_type ASC NULLS FIRST, result_type ASC NULLS FIRST, alert_indicator ASC NULLS FIRST, final_portfolio ASC NULLS FIRST, outcome_decision ASC NULLS FIRST, decision_status ASC NULLS FIRST, final_decision ASC NULLS FIRST, fraud_indicator ASC NULLS FIRST, fraud_type ASC NULLS FIRST, alert_status ASC NULLS FIRST, remittance_info ASC NULLS FIRST) AS rn
  FROM payment_events
) WHERE rn = 1"""

STREAMING_EVENT_QUALITY_PROFILE_SQL = EVENT_QUALITY_PROFILE_SQL

STREAMING_LATE_ARRIVAL_MONITOR_SQL = """
WITH x AS (
  SELECT date_trunc('hour', timezone('UTC', ingested_at)) AT TIME ZONE 'UTC' AS ingest_hour,
         coalesce(epoch_us(ingested_at) - received_at_ms * 1000 >= 86400000000, false) AS late,
         coalesce(lower(event_type) = 'transfer_initiation', false) AS init
  FROM payment_events
)
SELECT ingest_hour, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE late AND init) AS initiation_late_rows
FROM x GROUP BY ingest_hour"""

STREAMING_DAILY_CHANNEL_KPI_SQL = """
WITH timely AS (
  SELECT * FROM payment_events
  WHERE lower(event_type) IN ('transfer_initiation') AND received_at_ms IS NOT NULL
    AND epoch_us(ingested_at) - received_at_ms * 1000 <= 120 * 86400000000
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lifecycle_id
                               ORDER BY occurred_at DESC NULLS LAST, event_id DESC,
                                        received_at_ms DESC, office_id DESC NULLS LAST,
                                        amount_usd DESC NULLS LAST) AS rn
  FROM timely
)
SELECT CAST(epoch_ms(r.received_at_ms) AS DATE) AS report_date, o.channel AS channel_subtype,
       count(*) AS count_of_payments, CAST(sum(r.amount_usd) AS DECIMAL(28,2)) AS transaction_amount_usd
FROM ranked r LEFT JOIN office_channels o ON r.office_id = o.lookup_key
WHERE r.rn = 1
GROUP BY ALL"""
