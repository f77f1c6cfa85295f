"""Edge rows built by hand: value rules, survivor choice, rule order, gates and estimates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillgate.config import BRONZE_SCHEMA
from tillgate.functions import exprs as X
from tillgate.operators import gates as G
from tillgate.operators import monitor as M
from tillgate.operators import profile as P
from tillgate.operators.silver import build_silver, keep_latest
from tillgate.sources import silver_store
from tillgate.sources.storage import new_workspace

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def at(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


# Hand-made sales; keys, stores and batches are invented for the test.
EDGE_ROWS = [
    ("A", "S1", "P1", "2", "10.50", at(-30), at(0), "b1"),
    ("B", "S1", "P1", "1", "5.00", at(-90), at(0), "b0"),
    ("B", "S1", "P1", "1", "5.00", at(-90), at(40), "b2"),
    ("B", "S1", "P1", "1", "5.00", at(-90), at(20), "b3"),
    ("C", "S1", "P1", "1", "7.00", at(-31), at(0), "b1"),
    ("C", "S1", "P1", "0", "7.00", at(-31), at(0), "b2"),
    ("D", "S2", "", "3", "2.00", at(-120, -59), at(0), "b1"),
    ("E", "S2", "P1", "2.5", "N/A", at(-121), at(0), "b1"),
    ("F", "S2", "P1", "1", "N/A", at(-1440), at(0), "b1"),
    ("G", "S2", "P1", "1", "-1.00", at(-1441), at(0), "b1"),
    ("H", "S2", "P1", "1", "4.00", None, at(0), "b1"),
    ("I", None, "P1", "1", "3.00", at(5), at(0), "b1"),
    ("J", "S2", "P1", "1", "8.00", at(-10), None, "b1"),
    (None, "S1", "P1", "1", "1.00", at(-10), at(0), "b1"),
    (None, "S1", "P2", "2", "1.00", at(-10), at(1), "b2"),
    (" ", "S1", None, "1", "1.00", at(-10), at(0), "b1"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(EDGE_ROWS, BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def silver(bronze):
    return build_silver(bronze, processed_at=T0).cache()


def by_key(df):
    return {r.transaction_id: r for r in df.collect()}


def test_survivors_and_rules(silver):
    s = by_key(silver)
    assert len(s) == 12
    assert s["B"].source_batch == "b2" and s["B"].freshness_minutes == 130 and s["B"].is_late
    assert s["C"].source_batch == "b2" and s["C"].invalid_reason == "Invalid quantity value"
    assert s["D"].invalid_reason == "Missing product_id" and s["D"].freshness_minutes == 120 and not s["D"].is_late
    assert s["D"].total_amount == 6.0
    assert s["E"].invalid_reason == "Invalid quantity format" and s["E"].is_late
    assert s["F"].invalid_reason == "Invalid unit_price format" and not s["F"].is_significantly_late
    assert s["G"].invalid_reason == "Invalid unit_price value" and s["G"].is_significantly_late
    assert s["H"].invalid_reason == "Missing transaction_time" and s["H"].is_late is None
    assert s["I"].is_valid and s["I"].freshness_minutes == -5
    assert s["J"].is_valid and s["J"].is_late is None
    assert s[None].product_id == "P2" and s[None].invalid_reason == "Missing transaction_id"
    assert s[" "].invalid_reason == "Missing transaction_id"
    assert all(r.is_valid == (r.invalid_reason is None) for r in s.values())


def test_reports_on_edges(bronze, silver):
    assert [tuple(r) for r in P.duplicate_keys(bronze).collect()] == [
        ("B", 3, "b0, b2, b3"), (None, 2, "b1, b2"), ("C", 2, "b1, b2")
    ]
    assert tuple(P.missing_fields(bronze).first()) == (16, 3, 18.75, 2, 12.5)
    assert tuple(P.invalid_numerics(bronze).first()) == (16, 2, 12.5, 3, 18.75)
    assert tuple(P.late_arrivals(bronze).first()) == (16, 4, 25.0)
    assert [tuple(r)[:5:2] + (r.late_rows,) for r in P.batch_quality(bronze).collect()] == [
        ("b0", 1, 0, 0), ("b1", 1, 5, 3), ("b2", 2, 1, 1), ("b3", 1, 0, 0)
    ]
    assert tuple(M.late_rate(silver).first()) == (12, 4, 33.33)
    assert tuple(M.reconcile_totals(bronze, silver).first()) == (16, 12, 4)
    assert [tuple(r) for r in M.reconcile_batches(bronze, silver).collect()] == [
        ("b0", 1, None, None), ("b1", 11, 9, 2), ("b2", 3, 3, 0), ("b3", 1, None, None)
    ]
    assert {r.freshness_bucket: r.row_count for r in M.freshness_distribution(silver).collect()} == {
        "0-30 mins": 4, "31-120 mins": 2, "121 mins - 24 hrs": 3, ">24 hrs": 3
    }
    assert [tuple(r) for r in M.revenue_by_store(silver).collect()] == [("S1", 26.0, 2), ("S2", 8.0, 1), (None, 3.0, 1)]


def test_gates_pass_and_fail(bronze, silver):
    gates = {r.check: r.passed for r in G.quality_gate_summary(bronze, silver).collect()}
    assert gates == {"late_rate": False, "invalid_rate": False, "unique_keys": True, "reconciliation": True}
    # Bronze in place of Silver repeats keys and does not reconcile.
    bronze_as_silver = bronze.withColumn("is_late", F.lit(False)).withColumn("is_valid", F.lit(True))
    assert not G.gate_unique_keys(bronze_as_silver).first().passed
    assert not G.gate_reconciliation(bronze, bronze_as_silver).first().passed
    assert G.gate_late_rate(silver.limit(0)).first().observed is None


def test_keep_latest_is_idempotent_and_order_free(bronze):
    once = keep_latest(bronze)
    assert sorted(map(tuple, keep_latest(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    shuffled = keep_latest(bronze.repartition(7).orderBy(F.rand(3)))
    assert sorted(map(tuple, shuffled.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_merge_equals_rebuild(spark, bronze, silver):
    location = new_workspace(spark, "merge-test")
    silver_store.replace_silver(spark, build_silver(bronze.where(F.col("source_batch") != "b2"), processed_at=T0), location)
    added = bronze.where(F.col("source_batch") == "b2")
    silver_store.merge_into_store(spark, added, location, processed_at=T0)
    merged = silver_store.read_silver(spark, location)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, silver.collect()), key=str)


def test_added_changes_show_before_any_day_is_rewritten(spark, bronze, silver):
    location = new_workspace(spark, "changes-test")
    first = silver_store.replace_silver(spark, build_silver(bronze.where(F.col("source_batch") != "b2"), processed_at=T0), location)
    days = silver_store._manifest(spark, location)
    silver_store.add_changes(spark, build_silver(bronze.where(F.col("source_batch") == "b2"), processed_at=T0), location)
    expected = sorted(map(tuple, silver.collect()), key=str)
    assert silver_store._manifest(spark, location) == days and silver_store.versions(spark, location) == [first]
    assert sorted(map(tuple, silver_store.read_silver(spark, location).collect()), key=str) == expected
    assert silver_store.merge_changes(spark, location) > first
    assert not silver_store.pending_changes(spark, location)
    assert sorted(map(tuple, silver_store.read_silver(spark, location).collect()), key=str) == expected


@pytest.mark.parametrize(
    "text,value",
    [("3", 3), (" 3 ", 3), ("+3", 3), ("3.0", None), ("2.5", None), ("1e2", None), ("0x1F", None),
     ("1_000", None), ("", None), ("9223372036854775808", None), ("3\n", None)],
)
def test_quantity_parsing(spark, text, value):
    assert spark.range(1).select(X.parse_quantity(F.lit(text))).first()[0] == value


@pytest.mark.parametrize(
    "text,value",
    [("2.5", 2.5), ("1e2", 100.0), ("-1.00", -1.0), ("N/A", None), ("", None), ("NaN", None), ("inf", None),
     ("1.5d", None), ("1.5f", None), ("1_000", None), ("$12.50", None), ("12,50", None), ("1.5\n", None)],
)
def test_price_parsing(spark, text, value):
    assert spark.range(1).select(X.parse_price(F.lit(text))).first()[0] == value


def test_blank_and_pct(spark):
    # Blank values: NULL, empty, space, tab and no-break space.
    vals = spark.createDataFrame([(None,), ("",), (" ",), ("\t",), (" ",), ("x",)], "v string")
    assert [r[0] for r in vals.select(X.is_blank("v")).collect()] == [True] * 5 + [False]
    row = spark.range(1).select(X.pct(F.lit(201), F.lit(20000)), X.pct(F.lit(0), F.lit(0))).first()
    assert tuple(row) == (1.01, None)


def test_lag_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 6, 30, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 10, 8, 0, tzinfo=dt.timezone.utc))],
            "a timestamp, b timestamp",
        )
        assert df.select(X.lag_minutes("a", "b")).first()[0] == 90
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_bronze(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    assert tuple(P.missing_fields(empty).first()) == (0, 0, None, 0, None)
    assert P.batch_quality(empty).count() == 0
    assert tuple(M.late_rate(build_silver(empty)).first()) == (0, 0, None)
