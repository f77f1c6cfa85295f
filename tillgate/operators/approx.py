"""Estimates that trade exactness for bounded memory: sketches and sampling.

Distinct counts use HyperLogLog++ and percentiles the Greenwald-Khanna sketch;
both are partial aggregates, so each task keeps one small sketch per group
however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.functions import exprs as X
from tillgate.operators.silver import build_silver

KEY = "transaction_id"


def approx_distinct_keys_by_batch(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct non-NULL ids per batch."""
    return (
        bronze.groupBy("source_batch")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_distinct_keys"),
        )
        .orderBy("source_batch")
    )


def approx_distinct_products_by_store(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct non-blank products per store."""
    product = F.when(~X.is_blank("product_id"), F.col("product_id"))
    return (
        bronze.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.approx_count_distinct(product, rsd).cast("double").alias("approx_distinct_products"),
        )
        .orderBy("store_id")
    )


def approx_freshness_percentiles_by_store(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile lag per store; rank error at most rows/accuracy."""
    lag = F.col("freshness_minutes")
    qs = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(lag.isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("lag_rows"), qs.alias("_q"))
        .select(
            "store_id",
            "lag_rows",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
        .orderBy("store_id")
    )


def approx_top_products(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most rows.

    Products are few next to rows, so counting them with map-side partial
    aggregation is as cheap as a sketch and exact; the top k is taken per
    partition and merged, never sorting the whole table.
    """
    return (
        bronze.where(~X.is_blank("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
        .orderBy(F.desc("approx_rows"), "product_id")
        .limit(k)
    )


def sample_keys(df: DataFrame, fraction: float, min_keys: int, seed: int, key: str = KEY) -> DataFrame:
    """All rows of a random share of keys, topped up to at least ``min_keys`` keys.

    A key's draw is a seeded hash of it, uniform in [0, 1), so the sample is
    repeatable and independent of partitioning.  Keys whose draw is among the
    ``min_keys`` smallest are always kept; that cut-off comes from a top-k of distinct
    draws.  Only draws below a bound are looked at, which an estimate of the number of
    keys puts at three times the place expected.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    drawn = df.withColumn("_u", draw)
    bound = df.agg(3.0 * min_keys / F.greatest(F.approx_count_distinct(key), F.lit(1)) + 1e-9).scalar()
    cutoff = drawn.select("_u").where(F.col("_u") <= bound).distinct().orderBy("_u").limit(min_keys).agg(F.max("_u")).scalar()
    kept = drawn.where((F.col("_u") < F.lit(fraction)) | (F.col("_u") <= cutoff))
    return kept.drop("_u")


def sampled_late_rate(bronze: DataFrame, fraction: float = 0.01, min_rows: int = 10000, seed: int = 7) -> DataFrame:
    """Late rate of Silver estimated from a sample of its rows, not rounded.

    Ids are drawn before their latest version is picked, so that only the sample's
    rows are turned into Silver.
    """
    s = build_silver(sample_keys(bronze, fraction, min_rows, seed))
    agg = s.agg(F.count(F.lit(1)).alias("sampled_rows"), X.count_when("is_late").alias("late_rows"))
    return agg.select("sampled_rows", "late_rows", X.rate("late_rows", "sampled_rows").alias("late_percentage"))
