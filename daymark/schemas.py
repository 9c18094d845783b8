"""Declared schemas of the tables the jobs read and write.

Every read applies these; nothing is inferred. Money is decimal so sums do not depend on
row order, and times are UTC instants (TimestampType).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
LONG = T.LongType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# The 14 report dimensions carried from the payment version into the mart, in mart order.
DIMENSIONS = (
    "entity",
    "portfolio",
    "channel",
    "class",
    "final_portfolio",
    "channel_type",
    "payment_source",
    "outcome_decision",
    "country_code",
    "customer_type",
    "new_beneficiary_flag",
    "receiver_transaction_currency",
    "sender_transaction_currency",
    "transaction_type",
)

# Screening and alert dimensions the report once grouped by.
ALERT_DIMENSIONS = (
    "result_type",
    "decision_status",
    "final_decision",
    "fraud_indicator",
    "fraud_type",
    "alert_status",
    "alert_indicator",
)


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAYMENT_EVENTS = _struct(
    [
        ("event_id", LONG),
        ("lifecycle_id", S),
        ("event_type", S),
        ("occurred_at", TS),
        ("received_at_ms", LONG),
        ("ingested_at", TS),
        ("office_id", S),
        ("amount_usd", MONEY),
        ("entity", S),
        ("portfolio", S),
        ("channel", S),
        ("class", S),
        ("channel_type", S),
        ("payment_source", S),
        ("country_code", S),
        ("customer_type", S),
        ("new_beneficiary_flag", S),
        ("receiver_transaction_currency", S),
        ("sender_transaction_currency", S),
        ("transaction_type", S),
        ("result_type", S),
        ("alert_indicator", S),
        ("final_portfolio", S),
        ("outcome_decision", S),
        ("decision_status", S),
        ("final_decision", S),
        ("fraud_indicator", S),
        ("fraud_type", S),
        ("alert_status", S),
        ("remittance_info", S),
    ]
)

OFFICE_CHANNELS = _struct([("lookup_key", S), ("channel", S)])

LOSS_CASES = _struct(
    [
        ("case_id", LONG),
        ("lifecycle_id", S),
        ("reported_at", TS),
        ("loss_type", S),
        ("loss_amount_usd", MONEY),
        ("recovered_amount_usd", MONEY),
        ("case_status", S),
    ]
)

REPORT_RUNS = _struct(
    [
        ("proc_name", S),
        ("report_name", S),
        ("target_table", S),
        ("frequency", S),
        ("start_time", TS),
        ("end_time", TS),
        ("status", S),
        ("last_update_ts", TS),
        ("comments", S),
        ("row_count", LONG),
        ("run_id", S),
        ("run_seq", LONG),
    ]
)

KPI_MART = _struct(
    [("report_name", S), ("create_timestamp", TS)]
    + [(d, S) for d in DIMENSIONS]
    + [
        ("transaction_amount_usd", MONEY_SUM),
        ("count_of_payments", LONG),
        ("loss_amount", MONEY_SUM),
        ("loss_count", LONG),
        ("channel_subtype", S),
        ("load_datetime", TS),
        ("run_id", S),
    ]
)

CLOUD_PROJECTS = _struct([("project_id", S), ("role", S)])

MART_COLUMNS = tuple(KPI_MART.fieldNames())
RUN_LOG_COLUMNS = tuple(REPORT_RUNS.fieldNames())
# Columns of a run's rows as stored under the mart's report_name=/run_id= folders.
MART_DATA_COLUMNS = tuple(c for c in MART_COLUMNS if c not in ("report_name", "run_id"))

TABLE_SCHEMAS = {
    "payment_events": PAYMENT_EVENTS,
    "office_channels": OFFICE_CHANNELS,
    "loss_cases": LOSS_CASES,
    "report_runs": REPORT_RUNS,
    "kpi_mart": KPI_MART,
    "cloud_projects": CLOUD_PROJECTS,
}
