"""Runs that commit while another process compacts the store or folds its log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daymark.plans import store as store_module
from daymark.plans.config import CHANNEL_MIX, DAILY_KPI
from daymark.plans.refresh import commit_run, refresh_report, stage_run
from daymark.plans.store import MartStore, StoreCompacted
from daymark.sources.tables import EventSources

AS_OF = dt.datetime(2025, 6, 20, 0, 5, tzinfo=dt.timezone.utc)
FIRST_DAY = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

# Where another process commits: before the function of this name runs in the compacting one.
STEPS = ["log", "visible_rows", "_write_runs", "_append_generation", "_read_folder after the switch", "afterwards"]


@pytest.mark.parametrize("step", STEPS)
@pytest.mark.parametrize("maintain", ["compact", "fold_log"])
def test_a_commit_beside_maintenance_is_visible_or_raises(spark, sf0001, tmp_path, monkeypatch, step, maintain):
    if maintain == "fold_log" and step in ("visible_rows", "_write_runs"):
        pytest.skip("folding the log leaves the mart alone")
    sources = EventSources.from_dir(spark, sf0001)
    first = MartStore.create(spark, str(tmp_path / "store"))
    mix = refresh_report(first, sources, CHANNEL_MIX, AS_OF, FIRST_DAY)
    # The second window starts later than the first, so that older rows of the report stay visible.
    spec = DAILY_KPI.with_(lookback_days=5)
    refresh_report(first, sources, spec, AS_OF, FIRST_DAY)
    old_days = first.visible_rows(spec.report_name).where(F.col("create_timestamp") < "2025-06-15").count()
    other = MartStore.open(spark, first.root)
    staged = stage_run(other, sources, spec, AS_OF + dt.timedelta(days=1))
    outcome = []

    def commit():
        if not outcome:
            outcome.append("raised")
            try:
                commit_run(other, staged)
                outcome[0] = "committed"
            except StoreCompacted:
                pass

    def before(owner, name, ready=lambda: True):
        original = getattr(owner, name)

        def patched(*args, **kwargs):
            if ready() and args[:1] != (other,):
                commit()
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, patched)

    if step == "_read_folder after the switch":
        before(MartStore, "_read_folder", lambda: first.generation.generation > 0)
    elif step != "afterwards":
        before(store_module if hasattr(store_module, step) else MartStore, step)
    getattr(first, maintain)()
    monkeypatch.undo()
    commit()

    for store in (first, MartStore.open(spark, first.root)):
        rows = store.visible_rows(spec.report_name)
        shown = rows.where(F.col("run_id") == staged.run_id).count()
        assert shown == staged.rows_written > 0 or outcome == ["raised"] and shown in (0, staged.rows_written)
        assert rows.where(F.col("create_timestamp") < "2025-06-15").count() == old_days > 0
        assert store.visible_rows(CHANNEL_MIX.report_name).count() == mix.rows_written > 0
    again = refresh_report(MartStore.open(spark, first.root), sources, spec, AS_OF + dt.timedelta(days=2))
    assert again.window.end.day == 22


def test_a_stopped_compaction_blocks_nothing(spark, sf0001, tmp_path, monkeypatch):
    sources = EventSources.from_dir(spark, sf0001)
    store = MartStore.create(spark, str(tmp_path / "store"))
    refresh_report(store, sources, DAILY_KPI, AS_OF, FIRST_DAY)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(MartStore, "_append_generation", stop)
    with pytest.raises(KeyboardInterrupt):
        store.compact()
    monkeypatch.undo()
    store = MartStore.open(spark, store.root)
    run = refresh_report(store, sources, DAILY_KPI, AS_OF + dt.timedelta(days=1))
    assert store.visible_rows(DAILY_KPI.report_name).count() == run.rows_written > 0
