"""CSV files written and read whole: any character, any size.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from tillgate.config import BRONZE_SCHEMA
from tillgate.sources import storage
from tillgate.streaming import jobs as S

UTC = dt.timezone.utc
SOLD, LANDED = dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC), dt.datetime(2024, 3, 1, 10, 0, 0, 123456, tzinfo=UTC)
ODD = ["\x00", "\x01", "a\x01b", "\x00a\x00", '"', ",", " x ", "￾￿", "é", "\t", "plain", '""', "\\", " "]


@pytest.fixture
def odd(spark):
    rows = [(v, v, f"P{i}", "1", v, SOLD, LANDED, b) for i, v in enumerate(ODD) for b in ("b1", "b 2/\x01", None)]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_streamed_revenue_follows_a_huge_price(spark):
    ws = storage.new_workspace(spark, "test-huge-stream")
    sales = [("k1", "9e30", LANDED), ("k2", "2.5", LANDED), ("k1", "4", LANDED + dt.timedelta(hours=1))]
    for i, (key, price, at) in enumerate(sales):
        row = (key, "S1", "P1", "1", price, SOLD, at, f"b{i}")
        spark.createDataFrame([row], BRONZE_SCHEMA).write.parquet(f"{ws}/in/pos_transactions_{i}.parquet")
        report = S.stream_report(spark, S.bronze_stream(spark, f"{ws}/in"), f"{ws}/state", "revenue_by_store")
        assert report.first().total_revenue == [9e30, 9e30, 6.5][i]
