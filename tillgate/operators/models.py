"""Learned reports: lateness risk per store and hour, and unusual unit prices.

Both are fitted with grouped aggregates only (counts, sums and per-group
quantile sketches), so fitting scales like any other report.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.config import DEFAULT_CONFIG, QualityConfig
from tillgate.functions import exprs as X


def late_arrival_risk_model(silver: DataFrame, prior_rows: float = 50.0) -> DataFrame:
    """Chance that a sale arrives late, per store and UTC hour of the sale.

    Rates are shrunk toward the store's rate, and the store's toward the
    overall rate, each with the weight of ``prior_rows`` rows (empirical Bayes
    with Beta priors), so thin cells do not predict 0 or 1.  Rows without a
    known lag are left out.
    """
    # The hour comes from epoch arithmetic, so it is the UTC hour whatever the session zone.
    hour = X.utc_hour("transaction_time")
    known = silver.where(F.col("is_late").isNotNull()).select(
        "store_id", hour.alias("hour_of_day"), F.col("is_late").cast("long").alias("late")
    )
    cells = known.groupBy("store_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("late").alias("late_rows")
    )
    p_all = cells.agg(F.sum("late_rows") / F.sum("rows")).scalar()
    # A store has at most 24 hourly cells, so its totals are a window over those.
    store = Window.partitionBy("store_id")
    p_store = (F.sum("late_rows").over(store) + prior_rows * p_all) / (F.sum("rows").over(store) + prior_rows)
    j = cells.withColumn("store_late_probability", p_store)
    p_cell = (F.col("late_rows") + prior_rows * F.col("store_late_probability")) / (F.col("rows") + prior_rows)
    return j.withColumn("late_probability", p_cell).orderBy("store_id", "hour_of_day")


def price_anomaly_flags(
    bronze: DataFrame,
    threshold: float = 5.0,
    min_ratio: float = 1.5,
    max_ratio: float = 3.0,
    prior_rows: int = 20,
    max_spread: float = 0.25,
    accuracy: int = 1000,
) -> DataFrame:
    """Bronze rows with a usable price, each compared with its product's usual price.

    The usual price is the product's median and its spread the interquartile
    range scaled to a standard deviation (IQR / 1.349); all three quartiles
    come from one quantile sketch per product, so rows are read in one pass
    before they are scored.  Entry errors (a slipped decimal
    point, a unit price typed as a line total) land far from the median, while
    promotions move a price by a fraction of it.  So a row is flagged when it
    is more than ``max_ratio`` times above or below the median, or when its
    robust z-score exceeds ``threshold`` and it is at least ``min_ratio`` times
    off.  A product with few rows says little about its own spread, so it borrows
    that of a typical product with the weight of ``prior_rows`` rows.  Only products
    with a usual price are judged: a spread of at most ``max_spread`` times the median.
    """
    price = X.parse_price("unit_price")
    rows = bronze.where(~X.is_blank("product_id")).withColumn("price", price).where(F.col("price") > 0)
    quartiles = rows.groupBy("product_id").agg(
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"), F.count(F.lit(1)).alias("product_rows")
    )
    stats = quartiles.select(
        "product_id",
        "product_rows",
        F.col("_q")[1].alias("typical_price"),
        ((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)).alias("_scale"),
    )
    typical = F.percentile_approx(F.col("_scale") / F.col("typical_price"), 0.5, accuracy)
    borrowed = F.lit(prior_rows) * F.col("typical_price") * F.coalesce(stats.agg(typical).scalar(), F.lit(0.0))
    blended = (F.col("product_rows") * F.col("_scale") + borrowed) / (F.col("product_rows") + prior_rows)
    scored = rows.join(stats.withColumn("_scale", blended), "product_id")
    scale = F.col("_scale")
    z = F.when(scale > 0, F.abs(F.col("price") - F.col("typical_price")) / scale)
    ratio = F.col("price") / F.col("typical_price")

    def off(r: float):
        return (ratio > r) | (ratio < 1.0 / r)

    usual = scale <= F.lit(max_spread) * F.col("typical_price")
    flag = usual & (off(max_ratio) | (F.coalesce(z > threshold, F.lit(False)) & off(min_ratio)))
    return scored.select(
        "transaction_id",
        "store_id",
        "product_id",
        F.col("price").alias("unit_price"),
        "source_batch",
        "typical_price",
        "product_rows",
        ratio.alias("price_ratio"),
        z.alias("robust_z"),
        usual.alias("has_usual_price"),
        flag.alias("is_price_anomaly"),
    )


def late_risk_scores_for_deliveries(model: DataFrame, rows: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected and observed late rows per delivered file under a lateness model.

    Each incoming row takes the late probability of its store and UTC sale hour
    (the store's rate for an hour the model has not seen, the overall rate for
    an unseen store); summing them gives the late rows a delivery is expected
    to carry, next to the rows actually late on arrival.  The model table is
    joined by key, so its size never limits the rows scored.
    """
    hour = X.utc_hour(config.event_time)
    p_all = model.agg(F.sum("late_rows") / F.sum("rows")).scalar()
    stores = model.select(F.col("store_id").alias("_s"), "store_late_probability").distinct()
    cells = model.select(F.col("store_id").alias("_c"), F.col("hour_of_day").alias("_h"), "late_probability")
    scored = (
        rows.withColumn("_hour", hour)
        .join(cells, F.col("store_id").eqNullSafe(F.col("_c")) & (F.col("_hour") == F.col("_h")), "left")
        .join(stores, F.col("store_id").eqNullSafe(F.col("_s")), "left")
    )
    p = F.coalesce(F.col("late_probability"), F.col("store_late_probability"), p_all)
    late = X.lag_minutes(config.event_time, config.ingest_time) > config.late_minutes
    return (
        scored.groupBy("source_batch")
        .agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.sum(F.when(F.col(config.event_time).isNotNull(), p).otherwise(F.lit(0.0))).alias("expected_late_rows"),
            X.count_when(late).alias("observed_late_rows"),
        )
        .withColumnRenamed("source_batch", "file_name")
        .orderBy(F.desc("expected_late_rows"), "file_name")
    )


def price_anomaly_summary_by_product(flags: DataFrame) -> DataFrame:
    """Per product: scored rows, flagged rows and their share, and the usual price."""
    return (
        flags.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("scored_rows"),
            X.count_when("is_price_anomaly").alias("flagged_rows"),
            F.first("typical_price").alias("typical_price"),
        )
        .withColumn("flagged_pct", X.pct("flagged_rows", "scored_rows"))
        .orderBy(F.desc("flagged_rows"), "product_id")
    )


def store_sla_breaches(bronze: DataFrame, model: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deliveries, by store, UTC ingestion day and batch, with more late rows than their store's limit.

    The limit lies halfway between the store's usual late share, by the lateness
    model, and the share at which the late-rate gate fails.  It stays just below the
    latter for stores that are usually later than that.  Stores that the model does
    not know take the overall share.
    """
    gate = config.max_late_pct
    late = X.lag_minutes(config.event_time, config.ingest_time) > config.late_minutes
    deliveries = bronze.groupBy("store_id", X.utc_date(config.ingest_time).alias("ingestion_date"), "source_batch").agg(
        F.count("*").alias("delivered_rows"), X.count_when(late).alias("late_rows")
    )
    overall = model.agg(F.sum("late_rows") / F.sum("rows")).scalar()
    stores = model.groupBy(F.col("store_id").alias("_store")).agg(F.max("store_late_probability").alias("_usual"))
    usual = 100 * F.coalesce("_usual", overall, F.lit(0.0))
    return (
        deliveries.join(stores, F.col("store_id").eqNullSafe(F.col("_store")), "left")
        .withColumn("late_pct", X.rate("late_rows", "delivered_rows"))
        .withColumn("limit_pct", (F.least(usual, F.lit(gate * 0.998)) + gate) / 2)
        .where("late_pct > limit_pct")
        .drop("_store", "_usual")
    )


def late_rate_shifts(bronze: DataFrame, chance: float = 0.001, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stores whose late rate shifted, and the UTC ingestion day since which it did.

    Late and all rows are summed up day by day, and every day is tried as the first of a
    new rate.  The day at which the rates before and after differ most, in standard
    errors, is reported with that ``score`` if chance would reach it, on any of the
    store's days, in fewer than ``chance`` of cases.  Rows without a known lag are left out.
    """
    late = X.lag_minutes(config.event_time, config.ingest_time) > config.late_minutes
    days = (
        bronze.select("store_id", X.utc_date(config.ingest_time).alias("changed_on"), late.alias("_late"))
        .where("_late is not null")
        .groupBy("store_id", "changed_on")
        .agg(F.count("*").alias("n"), X.count_when("_late").alias("late"))
    )
    store = Window.partitionBy("store_id")
    before = store.orderBy("changed_on").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "store_id",
        "changed_on",
        F.sum("n").over(before).alias("n1"),
        F.sum("late").over(before).alias("late1"),
        F.sum("n").over(store).alias("n"),
        F.sum("late").over(store).alias("late"),
        F.count("*").over(store).alias("days"),
    ).where("n1 > 0")
    share = F.col("late") / F.col("n")
    error = F.sqrt(share * (1 - share) * (1 / F.col("n1") + 1 / (F.col("n") - F.col("n1"))))
    rates = sums.withColumns(
        {"before_pct": X.rate("late1", "n1"), "after_pct": X.rate(F.col("late") - F.col("late1"), F.col("n") - F.col("n1")), "_error": error}
    )
    scored = rates.where("_error > 0").withColumn("score", F.abs(F.col("after_pct") - F.col("before_pct")) / 100 / F.col("_error"))
    best = F.max_by(F.struct("changed_on", "before_pct", "after_pct", "score", "days"), F.struct("score", "changed_on")).alias("_best")
    found = scored.groupBy("store_id").agg(best).select("store_id", "_best.*")
    return found.where(F.col("score") > F.sqrt(2 * (F.log("days") + math.log(2 / chance)))).drop("days")
