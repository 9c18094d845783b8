"""Reference SQL (DuckDB) for the input audits in `audits.py`, packaged daily run."""

from daymark.plans.steps_sql import DAILY_WINDOW_CTE, LATEST_CTE, WINDOW_VERSIONS_CTE

INIT = "coalesce(lower(event_type) = 'transfer_initiation', false)"
LAG_US = "(epoch_us(ingested_at) - received_at_ms * 1000)"

DUPLICATE_EVENT_DELIVERY_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT ingested_at) AS distinct_ingest_times,
       count(DISTINCT e) = 1 AS exact_copies,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM payment_events e
GROUP BY event_id HAVING count(*) > 1"""

EVENT_TYPE_SPELLING_PROFILE_SQL = f"""
SELECT event_type, count(*) AS rows,
       lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS normalized,
       {INIT} AS kept
FROM payment_events GROUP BY event_type"""

LOOKUP_FANOUT_AUDIT_SQL = "WITH " + LATEST_CTE + """,
multi AS (
  SELECT lookup_key, count(*) AS lookup_rows, count(DISTINCT channel) AS distinct_channels
  FROM office_channels WHERE lookup_key IS NOT NULL GROUP BY lookup_key HAVING count(*) > 1
),
hits AS (SELECT office_id, count(*) AS n FROM latest GROUP BY office_id)
SELECT m.lookup_key, m.lookup_rows, m.distinct_channels,
       coalesce(h.n, 0) AS affected_payments, coalesce(h.n, 0) * (m.lookup_rows - 1) AS extra_rows
FROM multi m LEFT JOIN hits h ON h.office_id = m.lookup_key"""

UNMATCHED_OFFICES_SQL = "WITH " + LATEST_CTE + """
SELECT office_id, count(*) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount
FROM latest
WHERE office_id IS NOT NULL AND office_id NOT IN (SELECT lookup_key FROM office_channels WHERE lookup_key IS NOT NULL)
GROUP BY office_id"""

LOOKUP_KEY_UNIQUENESS_CHECK_SQL = """
WITH pairs AS (SELECT lookup_key, channel, count(*) AS n FROM office_channels GROUP BY ALL),
keys AS (SELECT lookup_key, sum(n) AS n FROM pairs GROUP BY lookup_key)
SELECT (SELECT count(*) FROM office_channels) AS total_rows,
       (SELECT count(*) FROM office_channels WHERE lookup_key IS NULL) AS null_keys,
       (SELECT count(*) FROM keys WHERE lookup_key IS NOT NULL AND n > 1) AS duplicated_keys,
       CAST((SELECT coalesce(sum(n - 1), 0) FROM pairs) AS BIGINT) AS repeated_rows,
       (SELECT count(*) FROM keys WHERE lookup_key IS NOT NULL AND n > 1) = 0
         AND (SELECT count(*) FROM office_channels WHERE lookup_key IS NULL) = 0 AS is_unique"""

CLOCK_SKEW_REPORT_SQL = """
SELECT CAST(timezone('UTC', occurred_at) AS DATE) AS occurred_date, count(*) AS rows,
       max(CAST(floor((epoch_us(occurred_at) - received_at_ms * 1000) / 1000) AS BIGINT)) AS max_skew_ms
FROM payment_events
WHERE occurred_at IS NOT NULL AND received_at_ms IS NOT NULL
  AND epoch_us(occurred_at) > received_at_ms * 1000
GROUP BY 1"""

INGEST_LAG_PROFILE_SQL = f"""
WITH b AS (
  SELECT CASE WHEN received_at_ms IS NULL THEN 'unknown'
              WHEN {LAG_US} >= 120 * 86400000000 THEN 'ge_120d'
              WHEN {LAG_US} >= 30 * 86400000000 THEN '30d_120d'
              WHEN {LAG_US} >= 7 * 86400000000 THEN '7d_30d'
              WHEN {LAG_US} >= 86400000000 THEN '1d_7d'
              WHEN {LAG_US} >= 3600000000 THEN '1h_1d'
              WHEN {LAG_US} >= 60000000 THEN '1m_1h'
              ELSE 'lt_1m' END AS lag_bucket,
         {INIT} AS init
  FROM payment_events
), labels(lag_bucket) AS (
  VALUES ('lt_1m'), ('1m_1h'), ('1h_1d'), ('1d_7d'), ('7d_30d'), ('30d_120d'), ('ge_120d'), ('unknown')
)
SELECT l.lag_bucket, count(b.lag_bucket) AS rows, count(b.lag_bucket) FILTER (WHERE b.init) AS initiation_rows
FROM labels l LEFT JOIN b ON b.lag_bucket = l.lag_bucket GROUP BY l.lag_bucket"""

LOOKBACK_COVERAGE_SQL = f"""
WITH x AS (SELECT {LAG_US} AS lag FROM payment_events WHERE {INIT} AND received_at_ms IS NOT NULL),
c(lookback_days) AS (VALUES (1), (7), (14), (30), (60), (90), (120), (150), (180), (365))
SELECT CAST(c.lookback_days AS INTEGER) AS lookback_days,
       (SELECT count(*) FROM x WHERE lag <= c.lookback_days * 86400000000) AS rows_within,
       (SELECT count(*) FROM x WHERE lag <= c.lookback_days * 86400000000) / (SELECT count(*) FROM x)::DOUBLE AS share
FROM c"""

LOSS_CASE_ORPHANS_SQL = """
SELECT case_id, lifecycle_id, loss_type, loss_amount_usd,
       CASE WHEN lifecycle_id IS NULL THEN 'null_id' ELSE 'no_payment' END AS reason
FROM loss_cases
WHERE lifecycle_id IS NULL
   OR lifecycle_id NOT IN (SELECT lifecycle_id FROM payment_events WHERE lifecycle_id IS NOT NULL)"""

_DIMENSIONS = (
    "entity", "portfolio", "channel", "class", "final_portfolio", "channel_type", "payment_source",
    "outcome_decision", "country_code", "customer_type", "new_beneficiary_flag", "receiver_transaction_currency",
    "sender_transaction_currency", "transaction_type",
)

DIMENSION_VALUE_PROFILE_SQL = "WITH " + LATEST_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS value, count(*) AS payments FROM latest GROUP BY {d}" for d in _DIMENSIONS
)

LATE_ARRIVALS_BY_DAY_SQL = "WITH " + WINDOW_VERSIONS_CTE + f"""
SELECT CAST(epoch_ms(received_at_ms) AS DATE) AS report_date, count(*) AS rows,
       count(*) FILTER (WHERE {LAG_US} >= 86400000000) AS late_rows,
       max(CAST(floor(greatest({LAG_US}, 0) / 86400000000) AS BIGINT)) AS max_lag_days
FROM versions GROUP BY 1"""

DROPPED_BEFORE_WINDOW_SQL = "WITH " + DAILY_WINDOW_CTE + f"""
SELECT CAST(epoch_ms(received_at_ms) AS DATE) AS received_date, count(*) AS rows,
       count(DISTINCT lifecycle_id) AS payments, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount
FROM payment_events, win
WHERE {INIT} AND ingested_at >= win.ws AND ingested_at < win.we
  AND (received_at_ms IS NULL OR received_at_ms < epoch_ms(win.ws))
GROUP BY 1"""

PENDING_NEXT_RUN_SQL = "WITH " + DAILY_WINDOW_CTE + f"""
SELECT CAST(epoch_ms(received_at_ms) AS DATE) AS received_date, count(*) AS rows,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM payment_events, win
WHERE {INIT} AND received_at_ms >= epoch_ms(win.ws) AND received_at_ms < epoch_ms(win.we)
  AND ingested_at >= win.we
GROUP BY 1"""

STRADDLING_VERSIONS_SQL = "WITH " + DAILY_WINDOW_CTE + f"""
SELECT lifecycle_id,
       count(*) FILTER (WHERE received_at_ms < epoch_ms(win.ws)) AS versions_before,
       count(*) FILTER (WHERE received_at_ms >= epoch_ms(win.ws) AND received_at_ms < epoch_ms(win.we)
                         AND ingested_at >= win.ws AND ingested_at < win.we) AS versions_inside
FROM payment_events, win
WHERE {INIT} AND lifecycle_id IS NOT NULL AND received_at_ms IS NOT NULL
GROUP BY lifecycle_id
HAVING versions_before > 0 AND versions_inside > 0"""

EVENT_QUALITY_PROFILE_SQL = f"""
WITH f AS (
  SELECT event_id, {INIT} AS init,
         event_type IS NULL AS null_event_type,
         coalesce(event_type <> regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'), false) AS type_needs_trim,
         lifecycle_id IS NULL AS null_lifecycle_id,
         occurred_at IS NULL AS null_occurred_at,
         received_at_ms IS NULL AS null_received_at,
         coalesce(epoch_us(occurred_at) > received_at_ms * 1000, false) AS received_before_occurred,
         office_id IS NULL AS null_office_id,
         amount_usd IS NULL AS null_amount
  FROM payment_events
), per_event AS (
  SELECT event_id, count(*) AS n, count(*) FILTER (WHERE init) AS n_init FROM f GROUP BY event_id
), reasons AS (
  SELECT reason, flag, init FROM f
  UNPIVOT (flag FOR reason IN (null_event_type, type_needs_trim, null_lifecycle_id, null_occurred_at,
                               null_received_at, received_before_occurred, null_office_id, null_amount))
)
SELECT reason, count(*) FILTER (WHERE flag) AS rows, count(*) FILTER (WHERE flag AND init) AS initiation_rows
FROM reasons GROUP BY reason
UNION ALL
SELECT 'repeated_event_id', CAST(sum(n - 1) AS BIGINT), CAST(sum(greatest(n_init - 1, 0)) AS BIGINT) FROM per_event"""
