"""The command line runs a refresh, a short backfill, a compaction and a read on one store."""

from __future__ import annotations

import os
import tempfile

import pytest

from daymark.cli import main


def test_cli_refresh_backfill_compact_show(spark, sf0001):
    work = tempfile.mkdtemp(prefix="daymark-cli-")
    store = f"{work}/store"
    adopt = ["--adopt-mart", f"{sf0001}/kpi_mart.parquet", "--adopt-log", f"{sf0001}/report_runs.parquet"]
    report = ["--report", "daily_kpi_report", "--proc", "daily_kpi_report_proc"]
    first = main(["refresh", "--store", store, *adopt, *report, "--tables", sf0001, "--as-of", "2026-01-01T00:05:00+00:00"], spark)
    assert first["window_start"].startswith("2025-08-31") and first["rows_written"] > 0
    again = main(["refresh", "--store", store, *report, "--tables", sf0001, "--as-of", "2026-01-01T00:05:00+00:00"], spark)
    assert again["run_seq"] == first["run_seq"] + 1 and again["window_start"].startswith("2025-09-03")

    pilot = ["--report", "new_report"]
    filled = main(
        ["backfill", "--store", store, *pilot, "--tables", sf0001, "--first-day", "2025-06-10",
         "--last-day", "2025-06-12", "--initial-start", "2025-06-01"],
        spark,
    )
    assert filled["runs"] == 3
    resumed = main(
        ["backfill", "--store", store, *pilot, "--tables", sf0001, "--first-day", "2025-06-10",
         "--last-day", "2025-06-13", "--initial-start", "2025-06-01"],
        spark,
    )
    assert resumed["runs"] == 1

    before = spark.read.parquet(main(["show", "--store", store, "--out", f"{work}/before"], spark)["written"])
    assert main(["compact", "--store", store], spark)["generation"] == 1
    after = spark.read.parquet(main(["show", "--store", store, "--out", f"{work}/after"], spark)["written"])
    assert sorted(map(repr, before.collect())) == sorted(map(repr, after.collect()))


def test_project_id_selects_the_locations(spark, sf0001, tmp_path):
    dev, prod = str(tmp_path / "dev"), str(tmp_path / "prod")
    nowhere = str(tmp_path / "no-tables")
    run = ["refresh", "--report", "new_report", "--as-of", "2025-07-01", "--initial-start", "2025-06-01"]
    both = [*run, "--store", prod, "--dev-store", dev]

    with pytest.raises(ValueError, match="no environment"):
        main([*both, "--tables", sf0001, "--dev-tables", sf0001, "--project-id", "a-b-dev"], spark)
    with pytest.raises(ValueError, match="--dev-tables"):
        main([*both, "--tables", sf0001, "--project-id", "a-b-c-dev"], spark)
    assert os.listdir(tmp_path) == []

    assert main([*both, "--tables", nowhere, "--dev-tables", sf0001, "--project-id", "a-b-c-dev"], spark)["run_seq"] == 1
    assert os.listdir(tmp_path) == ["dev"]
    main([*both, "--tables", sf0001, "--dev-tables", nowhere, "--project-id", "a-b-c-Dev-x"], spark)
    assert sorted(os.listdir(tmp_path)) == ["dev", "prod"]
