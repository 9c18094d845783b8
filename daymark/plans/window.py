"""The refresh window: from the last successful run, back a lookback of days, to today.

`start` is 00:00 UTC of the last successful run's end date minus the lookback; `end` is
00:00 UTC of the run date. A run anchored on its predecessor's end restates that many days
and widens by itself after missed days. Only rows with status exactly 'Done' count.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.clocks import day_start, from_micros, instant, midnight, ts_lit, utc_date

DONE = "Done"


class WindowError(RuntimeError):
    """The report cannot run: no successful run to anchor on, or a run date in its past."""


class NoSuccessfulRun(WindowError):
    pass


class AsOfBeforeLastSuccess(WindowError):
    pass


@dataclass(frozen=True)
class RefreshWindow:
    report_name: str
    last_success: dt.datetime | None
    start: dt.datetime
    end: dt.datetime

    @property
    def days(self) -> int:
        return (self.end.date() - self.start.date()).days


def done_runs(runs: DataFrame) -> DataFrame:
    """Log rows with status exactly 'Done'."""
    return runs.where(F.col("status") == F.lit(DONE))


def last_success_by_report(runs: DataFrame) -> DataFrame:
    """Per report in the log: latest end of a Done run (NULL if none) and distinct Done rows."""
    is_done = F.col("status") == F.lit(DONE)
    return (
        runs.distinct()
        .groupBy("report_name")
        .agg(
            F.max(F.when(is_done, F.col("end_time"))).alias("last_success"),
            F.count(F.when(is_done, F.lit(1))).alias("done_runs"),
        )
    )


def windows_by_report(runs: DataFrame, as_of: dt.datetime, lookback_days: int) -> DataFrame:
    """Each report's window at `as_of`, or why it cannot run ('no_success', 'as_of_before_last_success')."""
    last = last_success_by_report(runs)
    as_of_ts = ts_lit(as_of)
    status = (
        F.when(F.col("last_success").isNull(), F.lit("no_success"))
        .when(as_of_ts < F.col("last_success"), F.lit("as_of_before_last_success"))
        .otherwise(F.lit("ok"))
    )
    ok = status == F.lit("ok")
    return last.select(
        "report_name",
        "last_success",
        F.when(ok, day_start(F.date_sub(utc_date(F.col("last_success")), lookback_days))).alias("window_start"),
        F.when(ok, ts_lit(midnight(as_of))).alias("window_end"),
        status.alias("status"),
    )


def window_at(
    report_name: str,
    last_success: dt.datetime | None,
    as_of: dt.datetime,
    lookback_days: int,
    initial_start: dt.datetime | dt.date | None = None,
) -> RefreshWindow:
    """The window for a known last success; raises WindowError when the report cannot run.

    With no Done run, `initial_start` opens the first window; once a Done run exists it is
    ignored. A run date before the last success would delete days it does not rebuild.
    """
    as_of = instant(as_of)
    if last_success is None:
        if initial_start is None:
            raise NoSuccessfulRun(f"report {report_name!r} has no Done run and no initial_start was given")
        start = instant(initial_start)
    else:
        if as_of < last_success:
            raise AsOfBeforeLastSuccess(
                f"as_of {as_of.isoformat()} is before the last success {last_success.isoformat()}"
            )
        start = midnight(last_success.date() - dt.timedelta(days=lookback_days))
    return RefreshWindow(report_name=report_name, last_success=last_success, start=start, end=midnight(as_of))


def last_success_micros(report_name: str) -> F.Column:
    """Aggregate: epoch micros of the report's latest Done end (NULL if none)."""
    done = (F.col("status") == F.lit(DONE)) & (F.col("report_name") == F.lit(report_name))
    return F.unix_micros(F.max(F.when(done, F.col("end_time")))).alias("last_success_us")


def resolve_window(
    runs: DataFrame,
    report_name: str,
    as_of: dt.datetime,
    lookback_days: int,
    initial_start: dt.datetime | dt.date | None = None,
) -> RefreshWindow:
    """The window one report refreshes at `as_of`, from its run log (one small aggregation)."""
    row = runs.where(F.col("report_name") == F.lit(report_name)).agg(last_success_micros(report_name)).collect()[0]
    return window_at(report_name, from_micros(row["last_success_us"]), as_of, lookback_days, initial_start)


def window_frame(spark, window: RefreshWindow) -> DataFrame:
    """One-row DataFrame describing a resolved window."""
    return spark.range(1).select(
        F.lit(window.report_name).alias("report_name"),
        (ts_lit(window.last_success) if window.last_success else F.lit(None).cast("timestamp")).alias("last_success"),
        ts_lit(window.start).alias("window_start"),
        ts_lit(window.end).alias("window_end"),
        F.lit(window.days).cast("int").alias("window_days"),
    )
