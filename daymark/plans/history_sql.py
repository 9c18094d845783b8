"""Reference SQL (DuckDB) for the run-log and mart reports in `history.py` and `runs.py`."""

from daymark.plans.steps_sql import DAILY_WINDOW_CTE

# Committed runs with their cutoff, and the mart rows readers see.
VISIBLE_CTE = """
done AS (
  SELECT DISTINCT report_name, run_id, run_seq, start_time FROM report_runs
  WHERE status = 'Done' AND run_id IS NOT NULL
), cut AS (
  SELECT d.report_name, d.run_id,
         (SELECT min(l.start_time) FROM done l WHERE l.report_name = d.report_name AND l.run_seq > d.run_seq) AS cutoff
  FROM done d
), runs AS (
  SELECT report_name, run_id, CASE WHEN count(*) FILTER (WHERE cutoff IS NULL) > 0 THEN NULL ELSE max(cutoff) END AS cutoff
  FROM cut GROUP BY report_name, run_id
), visible AS (
  SELECT m.* FROM kpi_mart m JOIN runs r ON m.report_name = r.report_name AND m.run_id = r.run_id
  WHERE NOT coalesce(r.cutoff IS NOT NULL
                     AND CAST(timezone('UTC', m.create_timestamp) AS DATE) >= CAST(timezone('UTC', r.cutoff) AS DATE), false)
)"""

VISIBLE_MART_READ_SQL = "WITH " + VISIBLE_CTE + "\nSELECT * FROM visible"

MART_COMPACTION_SQL = VISIBLE_MART_READ_SQL

MART_SNAPSHOT_AS_OF_RUN_SQL = (
    "WITH "
    + VISIBLE_CTE.replace(
        "WHERE status = 'Done' AND run_id IS NOT NULL",
        "WHERE status = 'Done' AND run_id IS NOT NULL AND report_name = 'daily_kpi_report' AND run_seq <= 150",
    )
    + "\nSELECT * FROM visible WHERE report_name = 'daily_kpi_report'"
)

DELETE_REPORT_TAIL_SQL = "WITH " + DAILY_WINDOW_CTE + """
SELECT m.* FROM kpi_mart m, win
WHERE NOT coalesce(m.report_name = 'daily_kpi_report'
                   AND CAST(timezone('UTC', m.create_timestamp) AS DATE) >= CAST(timezone('UTC', win.ws) AS DATE), false)"""

RUN_HISTORY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM report_runs)
SELECT report_name, count(*) AS logged_rows,
       count(*) FILTER (WHERE status = 'Done') AS done_runs,
       count(*) FILTER (WHERE status = 'Failed') AS failed_runs,
       count(*) FILTER (WHERE NOT coalesce(status IN ('Done', 'Failed'), false)) AS other_runs,
       min(end_time) AS first_end,
       max(end_time) FILTER (WHERE status = 'Done') AS last_success,
       CAST(coalesce(sum(row_count) FILTER (WHERE status = 'Done'), 0) AS BIGINT) AS rows_written,
       max(run_seq) AS max_run_seq
FROM d GROUP BY report_name"""

MISSED_RUN_DAYS_SQL = """
WITH daily AS (SELECT *, CAST(timezone('UTC', end_time) AS DATE) AS day FROM report_runs WHERE frequency = 'Daily'),
done AS (SELECT DISTINCT report_name, day FROM daily WHERE status = 'Done' AND end_time IS NOT NULL),
spans AS (SELECT report_name, min(day) AS first, max(day) AS last FROM done GROUP BY report_name),
cal AS (SELECT report_name, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS missed_date FROM spans)
SELECT c.report_name, c.missed_date,
       EXISTS (SELECT 1 FROM daily f WHERE f.report_name = c.report_name AND f.status <> 'Done'
               AND f.end_time IS NOT NULL AND f.day = c.missed_date) AS had_failure
FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.report_name = c.report_name AND d.day = c.missed_date)"""

ORPHAN_MART_RUNS_SQL = """
WITH per_run AS (SELECT report_name, run_id, count(*) AS rows FROM kpi_mart GROUP BY ALL)
SELECT p.report_name, p.run_id, p.rows,
       (SELECT min(status) FROM report_runs r WHERE r.report_name = p.report_name AND r.run_id = p.run_id
          AND r.status <> 'Done') AS log_status
FROM per_run p
WHERE NOT EXISTS (SELECT 1 FROM report_runs r WHERE r.report_name = p.report_name AND r.run_id = p.run_id
                  AND r.status = 'Done')"""

SUPERSEDED_ROW_VOLUME_SQL = "WITH " + VISIBLE_CTE + """,
v AS (SELECT report_name, count(*) AS n FROM visible GROUP BY report_name)
SELECT m.report_name, count(*) AS stored_rows, coalesce(any_value(v.n), 0) AS visible_rows,
       count(*) - coalesce(any_value(v.n), 0) AS hidden_rows, count(DISTINCT m.run_id) AS runs_on_disk
FROM kpi_mart m LEFT JOIN v ON v.report_name = m.report_name
GROUP BY m.report_name"""

REPORT_DAY_COVERAGE_SQL = "WITH " + VISIBLE_CTE + "," + DAILY_WINDOW_CTE + """,
days AS (
  SELECT CAST(unnest(generate_series(CAST(timezone('UTC', ws) AS DATE), CAST(timezone('UTC', we) AS DATE) - 1,
                                     INTERVAL 1 DAY)) AS DATE) AS report_date FROM win
), per_day AS (
  SELECT CAST(timezone('UTC', create_timestamp) AS DATE) AS report_date, count(*) AS n, sum(count_of_payments) AS p
  FROM visible WHERE report_name = 'daily_kpi_report' GROUP BY 1
)
SELECT d.report_date, coalesce(p.n, 0) AS mart_rows, CAST(coalesce(p.p, 0) AS BIGINT) AS payments
FROM days d LEFT JOIN per_day p ON p.report_date = d.report_date"""

COMMITTED_RUN_AUDIT_SQL = """
WITH runs AS (
    SELECT DISTINCT report_name, run_id, run_seq, start_time, end_time, row_count
    FROM report_runs WHERE status = 'Done' AND run_id IS NOT NULL
), counted AS (
    SELECT r.*, count(m.report_name) AS stored_rows,
        count(m.report_name) FILTER (
            m.create_timestamp IS NULL
            OR m.create_timestamp < date_trunc('day', r.start_time)
            OR m.create_timestamp >= r.end_time
        ) AS rows_outside_window,
        count(m.report_name) FILTER (
            r.end_time IS NOT NULL AND m.load_datetime IS DISTINCT FROM r.end_time
        ) AS rows_other_load_time
    FROM runs r LEFT JOIN kpi_mart m ON m.report_name = r.report_name AND m.run_id = r.run_id
    GROUP BY ALL
)
SELECT *, coalesce(
    stored_rows = row_count AND rows_outside_window = 0 AND rows_other_load_time = 0, false
) AS consistent
FROM counted
"""

REPORT_DAY_REVISIONS_SQL = """
WITH runs AS (
    SELECT DISTINCT report_name, run_id, run_seq, start_time, end_time FROM report_runs
    WHERE status = 'Done' AND run_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
), days AS (
    SELECT *, unnest(generate_series(date_trunc('day', start_time), end_time, INTERVAL 1 DAY)) AS midnight FROM runs
), covered AS (
    SELECT DISTINCT report_name, run_id, run_seq, end_time, CAST(midnight AS DATE) AS report_date
    FROM days WHERE midnight < end_time
), shown AS (
    SELECT c.*, coalesce(sum(m.count_of_payments), 0) AS payments, coalesce(sum(m.transaction_amount_usd), 0) AS amount
    FROM covered c LEFT JOIN kpi_mart m
        ON m.report_name = c.report_name AND m.run_id = c.run_id AND CAST(m.create_timestamp AS DATE) = c.report_date
    GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER day AS nth,
        row_number() OVER day > 1 AND (payments <> lag(payments) OVER day OR amount <> lag(amount) OVER day) AS revised
    FROM shown WINDOW day AS (PARTITION BY report_name, report_date ORDER BY run_seq, run_id, end_time)
)
SELECT report_name, report_date, count(DISTINCT run_id) AS runs,
    CAST(min_by(payments, nth) AS BIGINT) AS first_payments, CAST(max_by(payments, nth) AS BIGINT) AS latest_payments,
    CAST(min_by(amount, nth) AS DECIMAL(28, 2)) AS first_amount, CAST(max_by(amount, nth) AS DECIMAL(28, 2)) AS latest_amount,
    count(*) FILTER (WHERE revised) AS revisions, max_by(end_time, nth) FILTER (WHERE revised) AS last_revised
FROM compared GROUP BY report_name, report_date
"""
