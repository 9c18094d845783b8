"""A real day-by-day replay against the closed-form final state used by the lookback search."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from daymark.functions.clocks import utc_date
from daymark.plans.config import DAILY_KPI
from daymark.plans.lookback import replayed_days
from daymark.plans.report import prepare_sources, report_rows
from daymark.plans.runs import daily_backfill_replay, replay_daily
from daymark.plans.series import daily_series
from daymark.plans.store import MartStore
from daymark.plans.window import RefreshWindow
from daymark.schemas import KPI_MART
from daymark.sources.tables import EventSources

UTC = dt.timezone.utc


def test_daily_replay_equals_closed_form_and_resumes(spark, sf0001):
    spec = DAILY_KPI.with_(lookback_days=4)
    first, last = dt.date(2025, 6, 10), dt.date(2025, 6, 24)
    start = dt.datetime(2025, 6, 1, tzinfo=UTC)
    sources = prepare_sources(EventSources.from_dir(spark, sf0001), spec)
    store = MartStore.create(spark, tempfile.mkdtemp(prefix="daymark-replay-") + "/store")

    # Stop after a week, then resume: the second call skips the committed days.
    first_part = replay_daily(store, sources, spec, first, dt.date(2025, 6, 16), start, fold_log_every=4)
    rest = replay_daily(store, sources, spec, first, last, start, fold_log_every=4)
    assert store.generation.generation == 3  # folded once in the first call, twice in the second
    assert len(first_part) == 7 and len(rest) == 8
    seqs = sorted(r["run_seq"] for r in store.log().collect())
    assert seqs == list(range(1, 16))

    shown = store.visible_rows(spec.report_name).groupBy(utc_date(F.col("create_timestamp")).alias("d")).agg(
        F.sum("count_of_payments").alias("n"), F.sum("transaction_amount_usd").alias("a")
    )
    got = sorted((r["d"], r["n"], r["a"]) for r in shown.collect())
    closed = replayed_days(sources, spec, spec.lookback_days, first, last, start)
    expected = sorted((r["report_date"], r["payments"], r["amount"]) for r in closed.collect())
    assert got == expected


def test_backfill_shows_each_day_as_the_last_run_that_covers_it(spark, sf001):
    """All columns of the job's result, run by run from the rule for windows."""
    spec = DAILY_KPI.with_(lookback_days=2)
    first, last, start = dt.date(2025, 6, 10), dt.date(2025, 6, 13), dt.datetime(2025, 6, 1, tzinfo=UTC)
    rows = daily_backfill_replay(spark, sf001, spec, first, last, start)
    assert rows.columns == KPI_MART.fieldNames()
    assert rows.select("run_id").distinct().count() == 4

    midnights = [dt.datetime.combine(first, dt.time(), UTC) + dt.timedelta(days=day) for day in range(4)]
    starts = [start, *[end - dt.timedelta(days=2) for end in midnights[:-1]]]
    expected = []
    for begin, end, replaced_from in zip(starts, midnights, [*starts[1:], None]):
        run = report_rows(EventSources.from_dir(spark, sf001), RefreshWindow(spec.report_name, None, begin, end), spec)
        if replaced_from is not None:
            run = run.where(F.col("create_timestamp") < F.lit(replaced_from))
        expected += map(repr, run.collect())
    assert sorted(map(repr, rows.drop("run_id").collect())) == sorted(expected)


def test_a_series_of_runs_has_the_rows_of_each_run(spark, odd):
    """Whole rows of runs over repeated, late and reordered versions, with short and long windows."""
    for lookback, bounded in ((3, True), (120, False)):
        spec = DAILY_KPI.with_(lookback_days=lookback, receipt_upper_bound=bounded)
        sources = prepare_sources(EventSources.from_dir(spark, odd), spec)
        series = daily_series(sources, spec, dt.date(2025, 9, 1), dt.date(2025, 12, 1))
        for end in (dt.datetime(2025, 9, 1, tzinfo=UTC), dt.datetime(2025, 10, 17, tzinfo=UTC), dt.datetime(2025, 12, 1, tzinfo=UTC)):
            window = RefreshWindow(spec.report_name, None, end - dt.timedelta(days=lookback + 1), end)
            assert series.covers(window)
            expected, found = report_rows(sources, window, spec), series.rows(window)
            assert found.dtypes == expected.dtypes
            rows = sorted(map(repr, found.collect()))
            assert rows and rows == sorted(map(repr, expected.collect()))
        assert not series.covers(RefreshWindow(spec.report_name, None, window.start - dt.timedelta(days=1), end))
