"""Reference SQL (DuckDB) for the jobs on single payments in `payments.py`."""

from daymark.plans.audits_sql import UNMATCHED_OFFICES_SQL

PAYMENT_STATE_HISTORY_SQL = """
WITH v AS (
  SELECT lifecycle_id, ingested_at, event_id, occurred_at, office_id, amount_usd, outcome_decision, final_decision,
         row_number() OVER (PARTITION BY lifecycle_id
           ORDER BY occurred_at NULLS FIRST, event_id, office_id NULLS FIRST, amount_usd NULLS FIRST,
                    outcome_decision NULLS FIRST, final_decision NULLS FIRST, ingested_at DESC) AS age
  FROM payment_events WHERE lower(event_type) = 'transfer_initiation' AND lifecycle_id IS NOT NULL
), newer AS (
  SELECT v.*, max(age) OVER (PARTITION BY lifecycle_id ORDER BY ingested_at
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest
  FROM v
), started AS (SELECT * FROM newer WHERE age = newest)
SELECT lifecycle_id, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY lifecycle_id ORDER BY ingested_at) AS valid_to,
       event_id, occurred_at, office_id, amount_usd, outcome_decision, final_decision
FROM started s
WHERE NOT EXISTS (
  SELECT 1 FROM v WHERE v.lifecycle_id = s.lifecycle_id AND v.ingested_at < s.ingested_at
    AND v.event_id = s.event_id AND v.occurred_at IS NOT DISTINCT FROM s.occurred_at
    AND v.office_id IS NOT DISTINCT FROM s.office_id AND v.amount_usd IS NOT DISTINCT FROM s.amount_usd
    AND v.outcome_decision IS NOT DISTINCT FROM s.outcome_decision
    AND v.final_decision IS NOT DISTINCT FROM s.final_decision)"""

REPEATED_PAYMENT_CANDIDATES_SQL = """
WITH v AS (
  SELECT DISTINCT lifecycle_id, occurred_at, office_id, amount_usd, sender_transaction_currency,
         receiver_transaction_currency
  FROM payment_events WHERE lower(event_type) = 'transfer_initiation')
SELECT a.lifecycle_id AS first_lifecycle_id, b.lifecycle_id AS second_lifecycle_id, a.office_id, a.amount_usd,
       a.sender_transaction_currency, a.receiver_transaction_currency,
       min(abs(epoch_us(a.occurred_at) - epoch_us(b.occurred_at))) / 1000000 AS gap_seconds
FROM v a JOIN v b USING (office_id, amount_usd, sender_transaction_currency, receiver_transaction_currency)
WHERE a.lifecycle_id < b.lifecycle_id AND abs(epoch_us(a.occurred_at) - epoch_us(b.occurred_at)) <= 600000000
GROUP BY ALL"""

PAYMENT_PATH_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT lifecycle_id FROM payment_events
           WHERE lower(event_type) = 'transfer_initiation' AND lifecycle_id IS NOT NULL),
e AS (SELECT DISTINCT lifecycle_id, occurred_at, event_id, lower(event_type) AS step FROM payment_events
      WHERE event_type IS NOT NULL AND occurred_at IS NOT NULL),
o AS (SELECT *, lag(step) OVER (PARTITION BY lifecycle_id ORDER BY occurred_at, event_id, step) AS before FROM e),
s AS (SELECT lifecycle_id,
             list(step ORDER BY occurred_at, event_id, step) FILTER (WHERE step IS DISTINCT FROM before) AS path,
             (epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 1000000 AS seconds
      FROM o GROUP BY lifecycle_id)
SELECT coalesce(path, CAST([] AS VARCHAR[])) AS path, count(*) AS payments, avg(seconds) AS mean_seconds
FROM p LEFT JOIN s USING (lifecycle_id) GROUP BY 1"""

OFFICE_CODE_REPAIR_SQL = f"""
WITH u AS ({UNMATCHED_OFFICES_SQL}),
k AS (SELECT DISTINCT lookup_key AS known_code FROM office_channels WHERE lookup_key IS NOT NULL),
n AS (SELECT office_id, known_code, CAST(levenshtein(lower(office_id), lower(known_code)) AS INTEGER) AS edits
      FROM u, k WHERE levenshtein(lower(office_id), lower(known_code)) <= 1)
SELECT office_id, known_code, edits, count(*) OVER (PARTITION BY office_id) AS candidates, payments, amount
FROM n JOIN u USING (office_id)"""
