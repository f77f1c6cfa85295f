"""Laws for jobs without a fixed answer: injection, loading, restarts, estimates, models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalize_rows
from tillgate.functions import exprs as X
from tillgate.operators import approx as A
from tillgate.operators import faults as FL
from tillgate.operators import models as ML
from tillgate.operators.silver import build_silver
from tillgate.sources.tables import read_pos_transactions


@pytest.fixture(scope="module")
def pos(spark, data_root):
    return read_pos_transactions(spark, os.path.join(data_root, "sf0.01")).cache()


def test_injectors_keep_rows_and_damage_chosen_ones(pos):
    n = pos.count()
    once = FL.inject_missing(pos)
    assert once.count() == n
    assert normalize_rows(FL.inject_missing(once).collect()) == normalize_rows(once.collect())
    bad_q = FL.inject_bad_quantity(pos).where(FL.ends_with("1"))
    q = X.parse_quantity("quantity")
    assert bad_q.where(q.isNotNull() & (q > 0)).count() == 0
    late = FL.inject_late(pos).where(FL.ends_with("3") & F.col("ingestion_time").isNotNull())
    lag = X.lag_minutes("transaction_time", "ingestion_time")
    assert late.where((lag < 180) | (lag > 720)).count() == 0
    ooo = FL.inject_out_of_order(pos).where(F.col("ingestion_time").isNotNull())
    assert ooo.where((lag < 1) | (lag > 90)).count() == 0


def test_replays_and_damaged_copy(pos):
    chosen = pos.where(
        F.col("source_batch") == pos.agg(F.min("source_batch")).first()[0]
    ).where(FL.ends_with("4")).count()
    out = FL.inject_replays(pos)
    assert out.count() == pos.count() + chosen
    copies = out.exceptAll(pos)
    assert copies.count() == chosen
    damaged = FL.damaged_copy(pos)
    assert damaged.count() == pos.count() + chosen


def test_estimates_within_bounds(pos):
    exact = {r.source_batch: r.n for r in pos.groupBy("source_batch").agg(F.count_distinct("transaction_id").alias("n")).collect()}
    for r in A.approx_distinct_keys_by_batch(pos).collect():
        assert abs(r.approx_distinct_keys - exact[r.source_batch]) <= 0.05 * exact[r.source_batch]
    silver = build_silver(pos)
    true_rate = silver.agg(X.rate(X.count_when("is_late"), F.count(F.lit(1)))).first()[0]
    est = A.sampled_late_rate(pos).first()
    assert est.sampled_rows >= 10000 and abs(est.late_percentage - true_rate) <= 1.0
    assert A.sampled_late_rate(pos, min_rows=silver.count()).first().late_percentage == true_rate
    lags = {}
    for r in silver.where(F.col("freshness_minutes").isNotNull()).select("store_id", "freshness_minutes").collect():
        lags.setdefault(r.store_id, []).append(r.freshness_minutes)
    for r in A.approx_freshness_percentiles_by_store(silver).collect():
        values = sorted(lags[r.store_id])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = -(-q * n // 1)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_risk_model_beats_overall_rate_on_held_out_rows(pos):
    silver = build_silver(pos).where(F.col("is_late").isNotNull())
    fold = F.pmod(F.xxhash64("transaction_id"), F.lit(2))
    train, test = silver.where(fold == 0), silver.where(fold == 1)
    model = ML.late_arrival_risk_model(train)
    hour = F.pmod(F.floor(F.unix_micros("transaction_time") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    scored = test.withColumn("hour_of_day", hour).join(
        model.select("store_id", "hour_of_day", "late_probability"), ["store_id", "hour_of_day"], "left"
    )
    base = train.agg(F.avg(F.col("is_late").cast("double"))).first()[0]
    y = F.col("is_late").cast("double")
    p = F.coalesce("late_probability", F.lit(base))
    brier = scored.agg(F.avg((p - y) ** 2), F.avg((F.lit(base) - y) ** 2)).first()
    assert brier[0] <= brier[1]


def test_price_flags_catch_planted_outliers(spark, pos):
    # Made-up entry errors: one row per product priced at 100 times the listed price.
    clean = pos.where(X.parse_price("unit_price") > 0).where(~X.is_blank("product_id"))
    popular = clean.groupBy("product_id").count().orderBy(F.desc("count")).limit(5).select("product_id")
    planted = clean.join(popular, "product_id", "left_semi").limit(20).withColumn(
        "unit_price", (X.parse_price("unit_price") * 100).cast("string")
    ).withColumn("transaction_id", F.concat(F.lit("planted-"), F.col("transaction_id")))
    flags = ML.price_anomaly_flags(clean.unionByName(planted))
    got = flags.where(F.col("transaction_id").startswith("planted-")).agg(F.min(F.col("is_price_anomaly").cast("int"))).first()[0]
    assert got == 1
    assert flags.where(F.col("is_price_anomaly")).count() < 0.05 * clean.count()


def test_replays_spread_over_every_target(spark, pos):
    targets = ["t1", "t2", "t3"]
    out = FL.inject_replays(pos, where=FL.ends_with("4"), targets=targets)
    used = {r.source_batch for r in out.where(F.col("source_batch").isin(targets)).select("source_batch").distinct().collect()}
    assert used == set(targets)


def test_top_products_within_bounds(spark, pos):
    exact = {
        r.product_id: r.n
        for r in pos.where(~X.is_blank("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(exact.values())
    listed = {r.product_id: r.approx_rows for r in A.approx_top_products(pos).collect()}
    assert len(listed) <= 10
    for product, approx in listed.items():
        assert abs(approx - exact[product]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {p for p, n in exact.items() if n > tenth + 0.002 * total}
    assert must <= set(listed)


def test_distinct_products_within_bounds(spark, pos):
    product = F.when(~X.is_blank("product_id"), F.col("product_id"))
    exact = {r.store_id: r.n for r in pos.groupBy("store_id").agg(F.count_distinct(product).alias("n")).collect()}
    for r in A.approx_distinct_products_by_store(pos).collect():
        assert abs(r.approx_distinct_products - exact[r.store_id]) <= 0.05 * exact[r.store_id]


def test_anomaly_summary_adds_up(spark, pos):
    flags = ML.price_anomaly_flags(pos).cache()
    summary = ML.price_anomaly_summary_by_product(flags)
    totals = summary.agg(F.sum("scored_rows"), F.sum("flagged_rows")).first()
    assert totals[0] == flags.count()
    assert totals[1] == flags.where("is_price_anomaly").count()
    flags.unpersist()
