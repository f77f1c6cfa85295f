"""Each report's Spark plan returns exactly what its DuckDB statement returns."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck_rows, normalize_rows
from tillgate.operators.reference_sql import REPORT_SQL
from tillgate.plans import jobs


@pytest.mark.parametrize("name", ["late_rate_by_ingestion_day", "daily_revenue_by_store", "late_threshold_for_target"])
def test_day_reports_ignore_session_zone(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = getattr(jobs, name)(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, want = duck_rows(REPORT_SQL[name], data_dir)
    assert normalize_rows(got) == normalize_rows(want)
