"""Stored Silver, its history and recalls, checked against full rebuilds and planted faults."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalize_rows
from tillgate.config import BRONZE_SCHEMA, SILVER_COLUMNS
from tillgate.operators import history
from tillgate.operators.silver import build_silver, keep_latest
from tillgate.sources import silver_store as S
from tillgate.sources.storage import new_workspace
from tillgate.sources.tables import read_pos_transactions

NOON = dt.datetime(2024, 3, 10, 12)
VALUES = [c for c in SILVER_COLUMNS if c != "silver_processed_at"]


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def same(a, b):
    return normalize_rows(a.collect()) == normalize_rows(b.collect())


def moved_whole(df, capsys) -> int:
    """How many exchanges of the plan move rows with all their columns."""
    df.explain("formatted")
    return sum(") Exchange\n" in part and "product_id" in part for part in capsys.readouterr().out.split("\n\n"))


def test_history_moves_whole_rows_once(spark, sf0001, capsys):
    assert moved_whole(history.silver_history(read_pos_transactions(spark, sf0001)), capsys) == 1


def test_withdrawal_leaves_other_rows_and_repeats_safely(spark, sf0001):
    bronze = read_pos_transactions(spark, sf0001)
    location = new_workspace(spark, "test-withdraw")
    first = S.replace_silver(spark, build_silver(bronze, processed_at=NOON), location)
    assert S.withdraw_from_store(spark, bronze, "no such batch", location) == first
    batch = bronze.agg(F.max("source_batch")).first()[0]
    second = S.withdraw_from_store(spark, bronze, batch, location, processed_at=NOON + dt.timedelta(days=1))
    assert S.withdraw_from_store(spark, bronze, batch, location) == second
    before, after = S.read_silver(spark, location, first), S.read_silver(spark, location, second)
    kept = after.where(F.col("silver_processed_at") == F.lit(NOON))
    assert same(kept, before.where(~F.col("source_batch").eqNullSafe(F.lit(batch))))


def test_sales_under_several_spellings(spark):
    sale = ("S1", "P1", "2", "1.50", NOON)
    # Invented ids: one sale in three spellings, one whose latest version is invalid, one single, two blank.
    rows = [
        ("ab", *sale, NOON, "b1"),
        (" AB", *sale, NOON, "b2"),
        ("Ab \n", "S1", "P1", "5", "1.00", NOON, NOON + dt.timedelta(hours=1), "b1"),
        ("c", *sale, NOON, "b1"),
        ("C", "S1", "P1", "x", "1.50", NOON, NOON, "b2"),
        ("a b", *sale, NOON, "b1"),
        (" ", *sale, NOON, "b1"),
        ("", *sale, NOON, "b1"),
    ]
    found = history.sales_counted_twice(keep_latest(spark.createDataFrame(rows, BRONZE_SCHEMA)))
    assert sorted(map(tuple, found.collect())) == [("ab", 3, 3, 11.0, 5.0), ("c", 2, 1, 3.0, 0.0)]
