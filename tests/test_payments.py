"""Jobs on single payments against their SQL, and the report kept by changes against full rebuilds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daymark.plans import changes, payments, payments_sql
from daymark.plans.config import DAILY_KPI, HISTORY_START
from daymark.plans.reconcile import full_rebuild
from daymark.plans.report import prepare_sources
from daymark.schemas import PAYMENT_EVENTS
from daymark.sources.tables import EventSources
from tests.compare import assert_same_rows, duckdb_over

UTC = dt.timezone.utc
JOBS = ["payment_state_history", "repeated_payment_candidates", "payment_path_profile", "office_code_repair"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_its_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    rows = getattr(payments, name)(spark, folder)
    if name == "payment_path_profile":
        rows = rows.withColumn("path", F.to_json("path"))
        sql = f"SELECT CAST(to_json(path) AS VARCHAR) AS path, payments, mean_seconds FROM ({payments_sql.PAYMENT_PATH_PROFILE_SQL})"
    else:
        sql = getattr(payments_sql, f"{name.upper()}_SQL")
    assert_same_rows(rows, duckdb_over(folder), sql, float_digits=5)


def made_up_events(spark, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in PAYMENT_EVENTS.fieldNames()) for row in rows], PAYMENT_EVENTS)


def test_repeated_payments_in_one_busy_office_match_brute_force(spark):
    """Made-up payments: a third of them in one office with one amount."""
    random.seed(3)
    start = dt.datetime(2025, 9, 1, tzinfo=UTC)
    rows = [
        {"lifecycle_id": f"p{random.randrange(900)}", "occurred_at": start + dt.timedelta(seconds=random.randrange(900_000)),
         "office_id": "busy" if random.random() < 0.34 else f"o{random.randrange(20)}", "amount_usd": Decimal(random.choice([5, 7])),
         "sender_transaction_currency": "EUR", "receiver_transaction_currency": "USD", "event_id": i, "ingested_at": start}
        for i in range(2000)
    ]
    rows[1] = {**rows[0], "lifecycle_id": "exactly", "occurred_at": rows[0]["occurred_at"] + dt.timedelta(minutes=10)}
    expected: dict = {}
    for a in rows:
        for b in rows:
            gap = (b["occurred_at"] - a["occurred_at"]).total_seconds()
            same = all(a[c] == b[c] for c in payments.AGREEING)
            if same and a["lifecycle_id"] < b["lifecycle_id"] and abs(gap) <= 600:
                key = (a["lifecycle_id"], b["lifecycle_id"], a["office_id"], a["amount_usd"])
                expected[key] = min(abs(gap), expected.get(key, 600))
    found = payments.repeated_payments(made_up_events(spark, rows)).collect()
    assert {tuple(row)[:4]: row["gap_seconds"] for row in found} == expected
    assert len(found) == len(expected) > 100


def test_the_report_kept_by_changes_equals_full_rebuilds(spark, odd, tmp_path, monkeypatch):
    root = str(tmp_path / "report")
    sources = prepare_sources(EventSources.from_dir(spark, odd), DAILY_KPI)
    ends = [dt.datetime(2025, month, 20, tzinfo=UTC) for month in (9, 10, 11)]
    measures = ["count_of_payments", "transaction_amount_usd", "loss_amount", "loss_count"]

    def shown(rows):
        zeros = [F.coalesce(name, F.lit(0)).alias(name) for name in measures]
        return sorted(map(repr, rows.select(*changes.GROUP, *zeros).collect()))

    def stop(*_):
        raise KeyboardInterrupt

    changes.apply_arrivals(root, sources, ends[:1])
    with monkeypatch.context() as patch:
        patch.setattr(changes, "group_changes", stop)  # stopped after its payments were written
        with pytest.raises(KeyboardInterrupt):
            changes.apply_arrivals(root, sources, ends[:2])
    for end in ends[1:]:
        changes.apply_arrivals(root, sources, [ends[0], end])
        assert shown(changes.standing_report(spark, root)) == shown(full_rebuild(sources, DAILY_KPI, HISTORY_START, end))
    moved = changes.published_changes(spark, root).where(F.col("run_end") == F.lit(ends[2]))
    assert moved.where("payments_change < 0").count() > 0
    with pytest.raises(ValueError):
        changes.apply_arrivals(root, sources, [dt.datetime(2025, 10, 1, tzinfo=UTC)])


def test_payments_that_stay_are_left_out_before_the_shuffle(spark, capsys):
    start = dt.datetime(2025, 9, 1, tzinfo=UTC)
    rows = [{"lifecycle_id": f"p{i}" if i else None, "event_id": i, "occurred_at": start, "ingested_at": start} for i in range(50)]
    standing = made_up_events(spark, rows).withColumn("step", F.lit(1))
    arrived = made_up_events(spark, [{**row, "event_id": row["event_id"] + 100} for row in rows[:2]])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for Spark's own choice
    try:
        moved = changes.moved_payments(arrived, standing)
        moved.explain()
        found = moved.select("lifecycle_id", "event_id", "step").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert set(map(tuple, found)) == {(None, 0, -1), (None, 100, 1), ("p1", 1, -1), ("p1", 101, 1)}
