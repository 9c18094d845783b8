"""Report specifications and the run date of the packaged jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

UTC = dt.timezone.utc

# Run date of the packaged jobs: the scheduled 00:05 UTC run on the day after the last event
# day of the data set. Pass `as_of` to run for another date.
SCHEDULED_AS_OF = dt.datetime(2026, 1, 1, 0, 5, tzinfo=UTC)

# Start of the event history, used by full rebuilds and history-wide reports.
HISTORY_START = dt.datetime(2025, 6, 1, tzinfo=UTC)


@dataclass(frozen=True)
class ReportSpec:
    """What one report refreshes and how it logs itself."""

    report_name: str
    proc_name: str
    target_table: str = "kpi_mart"
    frequency: str = "Daily"
    lookback_days: int = 120
    event_types: tuple[str, ...] = ("transfer_initiation",)
    loss_types: tuple[str, ...] = ("manual_authorisation",)
    # Apply the receipt-time upper bound (window end). Off, only the lower bound applies.
    receipt_upper_bound: bool = True
    comments: str = "Restated the window and replaced the report from its start"

    def with_(self, **changes) -> "ReportSpec":
        return replace(self, **changes)


DAILY_KPI = ReportSpec(report_name="daily_kpi_report", proc_name="daily_kpi_report_proc")
CHANNEL_MIX = ReportSpec(report_name="channel_mix_report", proc_name="channel_mix_report_proc")
PILOT_ALERT = ReportSpec(report_name="pilot_alert_report", proc_name="pilot_alert_report_proc")
