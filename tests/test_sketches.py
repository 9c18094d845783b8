"""Approximate jobs against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from daymark.plans import sketches
from tests.compare import duckdb_over


def test_distinct_payments_within_five_percent(spark, sf001):
    got = {r["received_date"]: r["payments"] for r in sketches.approx_distinct_payments_daily(spark, sf001).collect()}
    exact = dict(
        duckdb_over(sf001)
        .execute(
            "SELECT CAST(epoch_ms(received_at_ms) AS DATE), count(DISTINCT lifecycle_id) FROM payment_events "
            "WHERE lower(event_type) = 'transfer_initiation' AND lifecycle_id IS NOT NULL "
            "AND received_at_ms IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    below = sum(1 for v in values if v < estimate)
    at_or_below = sum(1 for v in values if v <= estimate)
    target = q * n
    return below - 0.01 * n <= target <= at_or_below + 0.01 * n + 1


def test_lag_quantiles_within_one_percent_rank(spark, sf001):
    got = {r["event_type"]: r for r in sketches.approx_ingest_lag_quantiles(spark, sf001).collect()}
    lags = (
        duckdb_over(sf001)
        .execute(
            "SELECT lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS t, "
            "(epoch_us(ingested_at) - received_at_ms * 1000) / 1e6 AS lag FROM payment_events "
            "WHERE received_at_ms IS NOT NULL AND event_type IS NOT NULL"
        )
        .fetchall()
    )
    by_type: dict[str, list[float]] = {}
    for kind, lag in lags:
        by_type.setdefault(kind, []).append(lag)
    assert got.keys() == by_type.keys()
    for kind, values in by_type.items():
        assert got[kind]["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            assert _rank_ok(values, got[kind][col], q), (kind, col)


def test_amount_quantiles_within_one_percent_rank(spark, sf001):
    from daymark.plans.steps import enrich_left_job

    rows = enrich_left_job(spark, sf001).where("amount_usd IS NOT NULL").collect()
    by_channel: dict = {}
    for r in rows:
        by_channel.setdefault(r["channel_subtype"], []).append(float(r["amount_usd"]))
    got = {r["channel_subtype"]: r for r in sketches.approx_amount_quantiles_by_channel(spark, sf001).collect()}
    assert got.keys() == by_channel.keys()
    for channel, values in by_channel.items():
        assert got[channel]["payments"] == len(values)
        assert _rank_ok(values, got[channel]["median"], 0.5)
        assert _rank_ok(values, got[channel]["p99"], 0.99)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_heavy_hitters_match_exact_shares(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    got = {r["office_id"]: r["approx_rows"] for r in sketches.heavy_hitter_offices(spark, tables).collect()}
    con = duckdb_over(tables)
    n = con.execute("SELECT count(*) FROM payment_events WHERE office_id IS NOT NULL").fetchone()[0]
    counts = dict(con.execute("SELECT office_id, count(*) FROM payment_events WHERE office_id IS NOT NULL GROUP BY 1").fetchall())
    for office, c in counts.items():
        if c >= 0.01 * n:
            assert office in got and abs(got[office] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert office not in got
