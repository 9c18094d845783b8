"""Refresh runs on small hand-built tables: window edges, ties, NULLs, late events, fan-out,
and run sequences (rerun, crash before commit, empty source, missed days, first run)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daymark.functions.clocks import millis
from daymark.plans.config import ReportSpec
from daymark.plans.refresh import refresh_report, stage_run
from daymark.plans.store import MartStore
from daymark.plans.window import NoSuccessfulRun, resolve_window
from daymark.schemas import KPI_MART, LOSS_CASES, OFFICE_CHANNELS, PAYMENT_EVENTS, REPORT_RUNS
from daymark.sources.tables import EventSources

UTC = dt.timezone.utc
SPEC = ReportSpec(report_name="kpi", proc_name="kpi_proc", event_types=("payment",))
AS_OF = dt.datetime(2024, 6, 1, 0, 5, tzinfo=UTC)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# event_id, lifecycle_id, event_type, occurred_at, received_at, ingested_at, office_id, amount, why
EVENTS = [
    (1, "A", "payment", "2024-03-01 10:00", "2024-03-01 10:00", "2024-03-01 10:01", "o1", "10.00"),  # superseded
    (2, "A", "PAYMENT", "2024-03-02 10:00", "2024-03-02 10:00", "2024-03-02 10:01", "o1", "12.00"),  # case ignored
    (3, "A", "login", "2024-03-03 10:00", "2024-03-03 10:00", "2024-03-03 10:01", "o1", "99.00"),  # other type
    (4, "B", "payment", "2024-02-01 00:00", "2024-02-01 00:00", "2024-02-01 00:00", "o2", "20.00"),  # start inclusive
    (5, "C", "payment", "2024-05-31 23:59", "2024-05-31 23:59", "2024-06-01 00:00", "o1", "30.00"),  # end exclusive
    (6, "D", "payment", "2024-01-31 23:00", "2024-01-31 23:59:59.999", "2024-02-01 00:10", "o1", "40.00"),  # 1 ms early
    (7, "E", "payment", "2024-04-01 09:00", "2024-04-01 09:00", "2024-04-01 09:01", "o9", "50.00"),  # loses the tie
    (8, "E", "payment", "2024-04-01 09:00", "2024-04-01 09:00", "2024-04-01 09:01", "o9", "55.00"),  # no lookup match
    (9, "F", "payment", None, "2024-04-02 09:00", "2024-04-02 09:01", "o1", "60.00"),  # NULL time sorts last
    (10, "F", "payment", "2024-04-02 08:00", "2024-04-02 08:00", "2024-04-02 08:01", None, "65.00"),  # NULL office
    (11, None, "payment", "2024-04-03 08:00", "2024-04-03 08:00", "2024-04-03 08:01", "o1", "70.00"),  # NULL ids
    (12, None, "payment", "2024-04-03 09:00", "2024-04-03 09:00", "2024-04-03 09:01", "o1", None),  # NULL amount
    (13, "G", None, "2024-04-04 09:00", "2024-04-04 09:00", "2024-04-04 09:01", "o1", "80.00"),  # NULL type
    (14, "H", "payment", "2024-02-10 09:00", "2024-02-10 09:00", "2024-05-20 09:00", "o3", "90.00"),  # late, fans out
    (15, "I", "payment", "2024-05-31 23:00", "2024-06-01 00:00", "2024-05-31 23:30", "o1", "95.00"),  # at end bound
]

LOOKUP = [("o1", "web"), ("o2", "branch"), ("o3", "web"), ("o3", "mobile"), (None, "orphan")]

RUNS = [
    ("kpi_proc", "kpi", "kpi_mart", "Daily", "2024-01-01", "2024-05-30 00:00", "Done", "r0", 1),
    ("kpi_proc", "kpi", "kpi_mart", "Daily", "2024-01-31", "2024-05-31 13:45", "Done", "r1", 2),
    ("kpi_proc", "kpi", "kpi_mart", "Daily", "2024-02-01", "2024-06-01 00:00", "Failed", "rf", 3),
    ("other_proc", "other", "kpi_mart", "Daily", "2024-01-01", "2024-06-01 00:00", "Done", "o1", 1),
]

MART = [  # report_name, create_timestamp, run_id; whether it survives the run
    ("kpi", "2024-01-31 23:59:59", "r1"),  # before start
    ("kpi", "2024-02-01 00:00:00", "r1"),  # at start: replaced
    ("kpi", "2024-03-15 00:00:00", "r1"),  # a day with no new rows: replaced
    ("kpi", "2024-07-01 00:00:00", "r1"),  # no upper bound: replaced
    ("kpi", None, "r1"),  # NULL day: survives
    ("other", "2024-03-02 00:00:00", "o1"),  # another report
]


def event_rows(rows):
    out = []
    for eid, lid, etype, occ, rec, ing, office, amount in rows:
        values = {
            "event_id": eid,
            "lifecycle_id": lid,
            "event_type": etype,
            "occurred_at": ts(occ),
            "received_at_ms": millis(ts(rec)),
            "ingested_at": ts(ing),
            "office_id": office,
            "amount_usd": None if amount is None else Decimal(amount),
        }
        out.append(tuple(values.get(name) for name in PAYMENT_EVENTS.fieldNames()))
    return out


@pytest.fixture()
def tables(spark):
    folder = tempfile.mkdtemp(prefix="daymark-runs-")
    spark.createDataFrame(event_rows(EVENTS), PAYMENT_EVENTS).write.parquet(f"{folder}/payment_events.parquet")
    spark.createDataFrame(LOOKUP, OFFICE_CHANNELS).write.parquet(f"{folder}/office_channels.parquet")
    spark.createDataFrame([], LOSS_CASES).write.parquet(f"{folder}/loss_cases.parquet")
    runs = [
        (p, r, t, f, ts(s), ts(e), st, ts(e), "made up for the test", 1, rid, seq)
        for p, r, t, f, s, e, st, rid, seq in RUNS
    ]
    spark.createDataFrame(runs, REPORT_RUNS).write.parquet(f"{folder}/report_runs.parquet")
    mart = []
    for name, created, run_id in MART:
        values = {"report_name": name, "create_timestamp": ts(created), "count_of_payments": 1, "run_id": run_id,
                  "load_datetime": ts("2024-05-31 00:00")}
        mart.append(tuple(values.get(n) for n in KPI_MART.fieldNames()))
    spark.createDataFrame(mart, KPI_MART).write.parquet(f"{folder}/kpi_mart.parquet")
    return folder


def new_store(spark, folder):
    root = tempfile.mkdtemp(prefix="daymark-store-") + "/store"
    return MartStore.create(spark, root, [f"{folder}/kpi_mart.parquet"], [f"{folder}/report_runs.parquet"])


def summary(df):
    rows = df.groupBy(F.to_date("create_timestamp").alias("d"), "channel_subtype").agg(
        F.sum("count_of_payments").alias("n"), F.sum("transaction_amount_usd").alias("a")
    )
    return sorted((str(r["d"]), r["channel_subtype"], r["n"], r["a"]) for r in rows.collect())


EXPECTED_NEW = [
    ("2024-02-01", "branch", 1, Decimal("20.00")),
    ("2024-02-10", "mobile", 1, Decimal("90.00")),
    ("2024-02-10", "web", 1, Decimal("90.00")),
    ("2024-03-02", "web", 1, Decimal("12.00")),
    ("2024-04-01", None, 1, Decimal("55.00")),
    ("2024-04-02", None, 1, Decimal("65.00")),
    ("2024-04-03", "web", 1, None),
]


def test_window_from_last_success(spark, tables):
    store = new_store(spark, tables)
    window = resolve_window(store.log(), "kpi", AS_OF, 120)
    assert (window.start, window.end, window.days) == (ts("2024-02-01"), ts("2024-06-01"), 121)


def test_first_run_extracts_enriches_and_replaces_the_tail(spark, tables):
    store = new_store(spark, tables)
    result = refresh_report(store, EventSources.from_dir(spark, tables), SPEC, AS_OF)
    assert result.rows_written == 7
    assert summary(store.run_rows("kpi", result.run_id)) == sorted(EXPECTED_NEW, key=lambda r: (r[0], r[1] or ""))
    visible = store.visible_rows()
    assert visible.count() == 10
    old = visible.where(F.col("run_id") != result.run_id).select("report_name", "create_timestamp").collect()
    assert sorted((r[0], str(r[1])) for r in old) == [("kpi", "2024-01-31 23:59:59"), ("kpi", "None"), ("other", "2024-03-02 00:00:00")]
    logged = store.log().where(F.col("run_id") == result.run_id).collect()[0]
    assert (logged["status"], logged["row_count"], logged["run_seq"]) == ("Done", 7, 4)


def test_rerun_same_day_restates_from_the_first_runs_end(spark, tables):
    store = new_store(spark, tables)
    sources = EventSources.from_dir(spark, tables)
    refresh_report(store, sources, SPEC, AS_OF)
    second = refresh_report(store, sources, SPEC, AS_OF)
    assert (second.window.start, second.window.end) == (ts("2024-02-02"), ts("2024-06-01"))
    assert second.rows_written == 6
    assert store.visible_rows().count() == 10


def test_crash_before_commit_changes_nothing_visible(spark, tables):
    store = new_store(spark, tables)
    sources = EventSources.from_dir(spark, tables)
    before = store.visible_rows().count()
    staged = stage_run(store, sources, SPEC, AS_OF)
    assert staged.rows_written == 7
    assert store.visible_rows().count() == before
    assert resolve_window(store.log(), "kpi", AS_OF, 120).start == ts("2024-02-01")
    restarted = refresh_report(store, sources, SPEC, AS_OF)
    assert restarted.window.start == ts("2024-02-01")
    assert store.visible_rows().count() == 10


def test_empty_source_still_clears_the_tail(spark, tables):
    store = new_store(spark, tables)
    sources = EventSources.from_dir(spark, tables)
    refresh_report(store, sources, SPEC, AS_OF)
    empty = refresh_report(store, sources, SPEC.with_(event_types=("wire_recall",)), AS_OF)
    assert empty.rows_written == 0
    assert store.visible_rows().count() == 4


def test_catch_up_after_missed_days_widens_the_window(spark, tables):
    store = new_store(spark, tables)
    sources = EventSources.from_dir(spark, tables)
    refresh_report(store, sources, SPEC, AS_OF)
    later = refresh_report(store, sources, SPEC, dt.datetime(2024, 6, 5, 0, 5, tzinfo=UTC))
    assert (later.window.start, later.window.end) == (ts("2024-02-02"), ts("2024-06-05"))
    days = {r[0] for r in summary(store.run_rows("kpi", later.run_id))}
    assert {"2024-05-31", "2024-06-01"} <= days


def test_no_success_and_no_initial_start_raises_before_writing(spark, tables):
    store = new_store(spark, tables)
    with pytest.raises(NoSuccessfulRun):
        refresh_report(store, EventSources.from_dir(spark, tables), SPEC.with_(report_name="never"), AS_OF)
    assert store.stored_rows().count() == 6
    assert store.log().count() == 4


def test_compaction_keeps_exactly_the_visible_rows(spark, tables):
    store = new_store(spark, tables)
    refresh_report(store, EventSources.from_dir(spark, tables), SPEC, AS_OF)
    before = sorted(map(tuple, store.visible_rows().collect()), key=repr)
    compacted = store.compact()
    assert sorted(map(tuple, compacted.stored_rows().collect()), key=repr) == before
    assert sorted(map(tuple, compacted.visible_rows().collect()), key=repr) == before
    reopened = MartStore.open(spark, store.root)
    assert reopened.generation.generation == 1


def test_all_digit_run_ids_stay_text(spark, tables):
    store = new_store(spark, tables)
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "true")
    try:
        rows = store.stored_rows("kpi").limit(2).drop("run_id").withColumn("run_id", F.lit("0012345"))
        assert store.write_run(rows, "kpi", "0012345") == 2
        ids = {r[0] for r in store.stored_rows("kpi").select("run_id").distinct().collect()}
        assert "0012345" in ids
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")


def test_refresh_after_compaction_matches_refresh_without(spark, tables):
    sources = EventSources.from_dir(spark, tables)
    later = dt.datetime(2024, 6, 3, 0, 5, tzinfo=UTC)
    plain = new_store(spark, tables)
    refresh_report(plain, sources, SPEC, AS_OF)
    compacted = new_store(spark, tables)
    refresh_report(compacted, sources, SPEC, AS_OF)
    log_before = sorted(map(repr, compacted.log().collect()))
    compacted = compacted.compact()
    assert sorted(map(repr, compacted.log().collect())) == log_before
    refresh_report(plain, sources, SPEC, later)
    refresh_report(compacted, sources, SPEC, later)

    def shown(store):
        return sorted(map(repr, store.visible_rows().drop("run_id").collect()))

    assert shown(plain) == shown(compacted)
    assert MartStore.open(spark, compacted.root).log().count() == compacted.log().count() == 6


def test_report_names_with_special_characters_round_trip(spark, tables):
    store = new_store(spark, tables)
    name = "Rapport/ü x=1%"  # made up for the test: slash, non-ASCII, space, '=' and '%'
    rows = store.stored_rows("kpi").limit(1).drop("report_name").withColumn("report_name", F.lit(name))
    assert store.write_run(rows, name, "r-special") == 1
    assert [r[0] for r in store.stored_rows(name).select("report_name").collect()] == [name]


def test_run_date_before_the_last_success_raises_before_writing(spark, tables):
    from daymark.plans.window import AsOfBeforeLastSuccess

    store = new_store(spark, tables)
    with pytest.raises(AsOfBeforeLastSuccess):
        refresh_report(store, EventSources.from_dir(spark, tables), SPEC, dt.datetime(2024, 5, 31, tzinfo=UTC))
    assert store.stored_rows().count() == 6
    assert store.log().count() == 4


def test_initial_start_is_ignored_once_a_run_succeeded(spark, tables):
    store = new_store(spark, tables)
    result = refresh_report(store, EventSources.from_dir(spark, tables), SPEC, AS_OF, initial_start=ts("2023-01-01"))
    assert result.window.start == ts("2024-02-01")
