"""Results must not depend on the session time zone."""

from __future__ import annotations

import pytest

from daymark.plans import reports, steps


@pytest.mark.parametrize(
    "job", [steps.event_clock_columns, steps.channel_daily_kpi, reports.weekly_loss_rollup]
)
def test_same_result_in_another_session_zone(spark, sf0001, job):
    def collected():
        # Compare epoch values so the Python-side conversion of timestamps plays no part.
        df = job(spark, sf0001)
        cols = [f"unix_micros(`{c}`) AS `{c}`" if t == "timestamp" else f"`{c}`" for c, t in df.dtypes]
        return sorted(map(repr, df.selectExpr(*cols).collect()))

    utc = collected()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = collected()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
