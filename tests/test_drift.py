"""Drift of deliveries against plain Python.  Rows of the last three tests are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tillgate.config import BRONZE_SCHEMA
from tillgate.operators import drift

T0 = dt.datetime(2024, 3, 1)


def bronze_of(spark, batches):
    rows = [
        (f"k{i}", s, p, q, u, T0, T0 + dt.timedelta(hours=b, minutes=m), f"b{b:03d}")
        for b, sales in enumerate(batches)
        for i, (s, p, q, u, m) in enumerate(sales)
    ]
    return spark.createDataFrame([(*r[:5], r[6] - dt.timedelta(minutes=5), *r[6:]) for r in rows], BRONZE_SCHEMA)


def test_samples_of_the_history_are_not_flagged(spark):
    rng = random.Random(5)
    draw = lambda: (f"S{int(rng.paretovariate(1))}", f"P{int(rng.paretovariate(0.5)) % 900}", rng.choice("1234"), f"{rng.random() * 50:.2f}", 0)
    first = [draw() for _ in range(3000)]
    samples = [rng.choices(first, k=rng.choice([1, 5, 40, 300])) for _ in range(100)]
    got = drift.batch_drift(bronze_of(spark, [first, *samples])).collect()
    assert len(got) == 500 and sum(r.drifted for r in got) <= 5


def test_a_changed_constant_is_flagged(spark):
    old, new = [("S1", "P1", "1", "2.5", 0)] * 100, [("S2", "P2", "2", "9", 0)] * 100
    got = {r.column_name: (r.distance, r.drifted) for r in drift.batch_drift(bronze_of(spark, [old, new])).collect()}
    assert got == {**dict.fromkeys([*drift.TEXTS, "unit_price"], (1.0, True)), "lag": (0.0, False)}


def test_a_task_holds_the_values_of_few_batches(spark, monkeypatch):
    def count_rows(rows):
        return rows.head(1).assign(distance=float(len(rows)))[["step", "column_name", "distance"]].assign(step=int(rows["step"].max()))

    monkeypatch.setattr(drift, "_compare_block", count_rows)
    steps = spark.range(1, 201).selectExpr("id as step", "50L as size", "(id - 1) * 50 as history")
    counts = steps.selectExpr("step", "'lag' as column_name", "explode(sequence(1, 50)) as value", "1L as n").withColumn("value", F.col("value").cast("double"))
    held = [r.distance for r in drift._rank_distances(counts, steps).collect()]
    assert len(held) == 7 and max(held) <= 33 * 50
