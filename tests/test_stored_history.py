"""Forecast, repair, comparison, daily summaries, salvage and silences against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from tillgate.sources import storage
from tillgate.sources.tables import read_pos_transactions
from tillgate.streaming import jobs as S
from tillgate.streaming import queries as Q

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def silences(rows, hours=24):
    times = defaultdict(set)
    for r in rows:
        if r.ingestion_time and r.store_id and r.store_id.strip():
            times[r.store_id.strip().upper()].add(r.ingestion_time)
    last, out = max(t for ts in times.values() for t in ts), set()
    for store, ts in times.items():
        ts = sorted(ts)
        for start, end in zip(ts, [*ts[1:], None]):
            if (end or last) - start > dt.timedelta(hours=hours):
                out.add((store, start, end, ((end or last) - start) // dt.timedelta(minutes=1)))
    return out


def test_silences_equal_gaps_between_deliveries(spark, folder):
    rows = read_pos_transactions(spark, folder).select("store_id", "ingestion_time").collect()
    assert {tuple(r) for r in Q.stream_store_silences(spark, folder).collect()} == silences(rows)


def test_a_late_row_splits_a_silence(spark):
    ws = storage.new_workspace(spark, "test-silences")
    start = dt.datetime(2024, 3, 1)
    seen = []
    for i, (store, hour) in enumerate([("s1", 0), ("S2 ", 100), ("S1", 90), ("S1", 30), ("S1", 55)]):
        at = start + dt.timedelta(hours=hour)
        row = spark.createDataFrame([("k", store, "P1", "1", "1", at, at, "b")], S.BRONZE_SCHEMA)
        row.write.parquet(f"{ws}/in/pos_transactions_{i}.parquet")
        seen += row.collect()
        got = S.store_silences(spark, S.bronze_stream(spark, f"{ws}/in"), f"{ws}/state").collect()
        assert {tuple(r) for r in got} == silences(seen)
