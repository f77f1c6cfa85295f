"""The command line finds every job and runs one."""

from __future__ import annotations

import os

from tillgate.__main__ import available, main


def test_jobs_are_listed():
    names = available()
    for name in ("rebuild_silver", "run_quality_cycle", "revenue_by_store", "stream_silver_upsert"):
        assert name in names
    assert "prepare_workspace" not in names


def test_run_writes_result(spark, data_root, tmp_path):
    out = str(tmp_path / "late")
    assert main(["run", "late_rate", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
