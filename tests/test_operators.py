"""Operators on small made-up rows: skewed version numbering, routing, typed reads."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import types as T

from daymark.operators.versions import latest_per_key, number_versions
from daymark.sources.routing import env_routed_projects, resolve_dataset
from daymark.sources.tables import SchemaMismatch, read_table

UTC = dt.timezone.utc
SCHEMA = T.StructType(
    [
        T.StructField("lifecycle_id", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("occurred_at", T.TimestampType()),
    ]
)


def brute_force_ranks(rows):
    """Rank each row among its key's rows: newest first, NULL times last, larger id first."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    out = []
    for key, members in groups.items():
        members.sort(key=lambda r: (r[2] is None, -(r[2].timestamp() if r[2] else 0), -r[1]))
        out += [(key, r[1], r[2] and r[2].replace(tzinfo=None), i + 1) for i, r in enumerate(members)]
    return sorted(out, key=repr)


def made_up_versions(seed: int, hot_share: float):
    rng = random.Random(seed)
    base = dt.datetime(2025, 9, 1, tzinfo=UTC)
    rows = []
    for i in range(3000):
        if rng.random() < hot_share:
            key = "hot"
        elif rng.random() < 0.05:
            key = None
        else:
            key = f"k{rng.randrange(300)}"
        when = None if rng.random() < 0.03 else base + dt.timedelta(minutes=rng.randrange(10000))
        rows.append((key, i, when))
    # a redelivered copy with the same id and time
    rows.append(rows[10])
    return rows


@pytest.mark.parametrize("rows_per_task", [100, 5_000_000])
@pytest.mark.parametrize("hot_share", [0.0, 0.34, 0.9])
def test_number_versions_matches_brute_force_with_a_hot_key(spark, hot_share, rows_per_task):
    rows = made_up_versions(11, hot_share)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = sorted((tuple(r) for r in number_versions(df, rows_per_task=rows_per_task).collect()), key=repr)
    assert got == brute_force_ranks(rows)


def test_latest_per_key_picks_the_newest_and_counts_versions(spark):
    rows = made_up_versions(5, 0.34)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["lifecycle_id"]: (r["event_id"], r["versions"]) for r in latest_per_key(df, columns=("event_id",), versions_column="versions").collect()}
    expected = {}
    for key, event_id, _, rank in brute_force_ranks(rows):
        if rank == 1:
            expected[key] = event_id
    counts: dict = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert got == {k: (v, counts[k]) for k, v in expected.items()}


def test_env_routing(spark):
    ids = ["a-1-x-dev", "a--x-dev", "a-1-x-DEV", "a-1-x- dev", "a-1-x-dév", "a-x-dev", "a-1-x-dev-eu", "a-1-x-prod"]
    df = spark.createDataFrame([(i,) for i in ids], "project_id string")
    got = {r["project_id"]: (r["env_token"], r["environment"], r["valid"]) for r in env_routed_projects(df).collect()}
    assert got["a-1-x-dev"] == ("dev", "dev", True)
    assert got["a--x-dev"] == ("dev", "dev", True)
    assert got["a-1-x-DEV"][1] == got["a-1-x- dev"][1] == got["a-1-x-dév"][1] == "prod"
    assert got["a-x-dev"] == (None, None, False)
    assert got["a-1-x-dev-eu"] == ("dev", "dev", True)
    assert resolve_dataset("a-1-x-dev", "d", "p") == "d"
    assert resolve_dataset("a-1-x-uat", "d", "p") == "p"
    with pytest.raises(ValueError):
        resolve_dataset("a-x-dev", "d", "p")


def test_typed_read_fails_on_missing_or_mistyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="daymark-typed-")
    spark.createDataFrame([("x", 1)], "lifecycle_id string, event_id int").write.parquet(f"{folder}/t")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{folder}/t", SCHEMA)
    spark.createDataFrame([("x", 1, None)], SCHEMA).write.parquet(f"{folder}/ok")
    assert read_table(spark, f"{folder}/ok", SCHEMA).columns == ["lifecycle_id", "event_id", "occurred_at"]


def test_number_versions_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    out = number_versions(empty)
    assert out.columns == ["lifecycle_id", "event_id", "occurred_at", "version_rank"]
    assert out.count() == 0
