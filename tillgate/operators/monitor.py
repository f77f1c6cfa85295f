"""Monitoring and reconciliation reports over Silver (and Bronze where they compare).

Every report is a grouped aggregate with map-side partial aggregation; the only
joins are between already-aggregated sides, and whole-table totals are read as
scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.config import DEFAULT_CONFIG, QualityConfig
from tillgate.functions import exprs as X
from tillgate.operators.profile import batch_profile
from tillgate.operators.silver import row_reason

KEY = "transaction_id"
BATCH = "source_batch"
STORE = "store_id"


def late_rate(silver: DataFrame) -> DataFrame:
    """Share of Silver rows that arrived late; NULL flags count as not late."""
    agg = silver.agg(F.count(F.lit(1)).alias("total_rows"), X.count_when("is_late").alias("late_rows"))
    return agg.select("total_rows", "late_rows", X.pct("late_rows", "total_rows").alias("late_percentage"))


def late_rate_by_store(silver: DataFrame, by: str = STORE) -> DataFrame:
    """Late share per store (exact text, NULL one group); highest rate first."""
    agg = silver.groupBy(by).agg(F.count(F.lit(1)).alias("total_rows"), X.count_when("is_late").alias("late_rows"))
    return agg.withColumn("late_percentage", X.pct("late_rows", "total_rows")).orderBy(
        F.desc("late_percentage"), F.asc(by)
    )


def significantly_late_rate(silver: DataFrame) -> DataFrame:
    """Share of Silver rows more than a day late."""
    agg = silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        X.count_when("is_significantly_late").alias("significantly_late_rows"),
    )
    return agg.select(
        "total_rows",
        "significantly_late_rows",
        X.pct("significantly_late_rows", "total_rows").alias("significantly_late_percentage"),
    )


def invalid_by_reason(silver: DataFrame) -> DataFrame:
    """Invalid rows per reason as a share of all Silver rows; largest first.

    One pass: every row is counted under its reason (valid rows under NULL),
    and the total is summed over those few groups, one per validation rule.
    """
    per = silver.groupBy("invalid_reason").agg(F.count(F.lit(1)).alias("invalid_record_count"))
    total = F.sum("invalid_record_count").over(Window.partitionBy())
    return (
        per.withColumn("_all", total)
        .where(F.col("invalid_reason").isNotNull())
        .select(
            "invalid_reason",
            "invalid_record_count",
            X.pct("invalid_record_count", "_all").alias("invalid_percentage"),
        )
        .orderBy(F.desc("invalid_record_count"), "invalid_reason")
    )


def reconcile_totals(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Row counts of both layers and the rows deduplication removed."""
    marks = bronze.select(F.lit(1).alias("_b"), F.lit(0).alias("_s")).unionByName(
        silver.select(F.lit(0).alias("_b"), F.lit(1).alias("_s"))
    )
    counts = marks.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("total_bronze_rows"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("total_silver_rows"),
    )
    return counts.withColumn("removed_duplicate_rows", F.col("total_bronze_rows") - F.col("total_silver_rows"))


def _reconcile(bronze_counts: DataFrame, silver_counts: DataFrame, by: str) -> DataFrame:
    # Plain equality: the NULL group matches nothing and keeps NULL Silver counts.
    j = bronze_counts.join(silver_counts, bronze_counts[by] == silver_counts["_k"], "left")
    return j.select(
        bronze_counts[by],
        "bronze_rows",
        "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("removed_rows"),
    ).orderBy(by)


def reconcile_batches(bronze: DataFrame, silver: DataFrame, by: str = BATCH) -> DataFrame:
    """Bronze and Silver rows per batch, every Bronze batch kept."""
    b = bronze.groupBy(by).agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy(F.col(by).alias("_k")).agg(F.count(F.lit(1)).alias("silver_rows"))
    return _reconcile(b, s, by)


def reconcile_by_ingestion_day(bronze: DataFrame, silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze and Silver rows per UTC ingestion day and the rows removed."""
    day = X.utc_date(config.ingest_time)
    b = bronze.groupBy(day.alias("ingestion_date")).agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy(day.alias("_k")).agg(F.count(F.lit(1)).alias("silver_rows"))
    return _reconcile(b, s, "ingestion_date")


def freshness_distribution(silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lag histogram in the fixed buckets; largest first, empty buckets absent."""
    bucket = X.freshness_bucket("freshness_minutes", config.freshness_buckets)
    return (
        silver.groupBy(bucket.alias("freshness_bucket"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), "freshness_bucket")
    )


def revenue_by_store(silver: DataFrame, by: str = STORE) -> DataFrame:
    """Revenue and count of valid rows per store; highest revenue first."""
    return (
        silver.where(F.col("is_valid"))
        .groupBy(by)
        .agg(X.money_sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("valid_transaction_count"))
        .orderBy(F.desc("total_revenue"), F.asc(by))
    )


def late_rate_by_batch(silver: DataFrame) -> DataFrame:
    """Late and significantly late rows per source batch, to spot late deliveries."""
    agg = silver.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("total_rows"),
        X.count_when("is_late").alias("late_rows"),
        X.count_when("is_significantly_late").alias("significantly_late_rows"),
    )
    return agg.withColumn("late_percentage", X.pct("late_rows", "total_rows")).orderBy(BATCH)


def late_rate_by_ingestion_day(silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily trend of late rows by UTC ingestion day."""
    agg = silver.groupBy(X.utc_date(config.ingest_time).alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        X.count_when("is_late").alias("late_rows"),
        X.count_when("is_significantly_late").alias("significantly_late_rows"),
    )
    return agg.withColumn("late_percentage", X.pct("late_rows", "total_rows")).orderBy("ingestion_date")


def silver_day_partition_counts(silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver rows, valid rows and distinct stores per UTC transaction date."""
    per_store = silver.groupBy(X.utc_date(config.event_time).alias("transaction_date"), STORE).agg(
        F.count(F.lit(1)).alias("n"), X.count_when("is_valid").alias("v")
    )
    return (
        per_store.groupBy("transaction_date")
        .agg(F.sum("n").alias("silver_rows"), F.sum("v").alias("valid_rows"), F.count(STORE).alias("stores"))
        .orderBy("transaction_date")
    )


def daily_revenue_by_store(silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid revenue and transactions per store and UTC sale day."""
    return (
        silver.where(F.col("is_valid"))
        .groupBy(STORE, X.utc_date(config.event_time).alias("sale_date"))
        .agg(X.money_sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("valid_transaction_count"))
        .orderBy(STORE, "sale_date")
    )


def freshness_distribution_by_store(silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lag histogram per store in the fixed buckets."""
    bucket = X.freshness_bucket("freshness_minutes", config.freshness_buckets)
    return (
        silver.groupBy(STORE, bucket.alias("freshness_bucket"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(STORE, "freshness_bucket")
    )


def _invalid_share_by(silver: DataFrame, by: str) -> DataFrame:
    per = silver.groupBy(by, "invalid_reason").agg(F.count(F.lit(1)).alias("invalid_record_count"))
    group_rows = F.sum("invalid_record_count").over(Window.partitionBy(by))
    return (
        per.withColumn("_all", group_rows)
        .where(F.col("invalid_reason").isNotNull())
        .select(
            by,
            "invalid_reason",
            "invalid_record_count",
            X.pct("invalid_record_count", "_all").alias("invalid_percentage"),
        )
        .orderBy(by, F.desc("invalid_record_count"), "invalid_reason")
    )


def invalid_by_reason_and_store(silver: DataFrame) -> DataFrame:
    """Invalid rows per store and reason as a share of the store's Silver rows."""
    return _invalid_share_by(silver, STORE)


def invalid_by_reason_and_batch(silver: DataFrame) -> DataFrame:
    """Invalid rows per batch and reason as a share of the batch's Silver rows."""
    return _invalid_share_by(silver, BATCH)


def top_products_per_store(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest valid revenue in each store; ties by product id."""
    per = (
        silver.where(F.col("is_valid"))
        .groupBy(STORE, "product_id")
        .agg(X.money_sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("valid_transaction_count"))
    )
    rank = F.row_number().over(Window.partitionBy(STORE).orderBy(F.desc("total_revenue"), F.asc("product_id")))
    return (
        per.withColumn("product_rank", rank.cast("long"))
        .where(F.col("product_rank") <= k)
        .select(STORE, "product_rank", "product_id", "total_revenue", "valid_transaction_count")
        .orderBy(STORE, "product_rank")
    )


def store_day_scorecard(silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per store and UTC sale day: rows, late rows, invalid rows and valid revenue."""
    return (
        silver.groupBy(STORE, X.utc_date(config.event_time).alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("silver_rows"),
            X.count_when("is_late").alias("late_rows"),
            X.count_when(~F.col("is_valid")).alias("invalid_rows"),
            X.money_sum(F.when(F.col("is_valid"), F.col("total_amount"))).alias("valid_revenue"),
        )
        .orderBy(STORE, "sale_date")
    )


def batch_health_summary(bronze: DataFrame, silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze profile counts per batch next to what survived into Silver."""
    prof = batch_profile(bronze, config)
    surv = silver.groupBy(F.col(BATCH).alias("_k")).agg(
        F.count(F.lit(1)).alias("_s"), X.count_when("is_valid").alias("_v")
    )
    j = prof.join(surv, prof[BATCH] == surv["_k"], "left")
    return j.select(
        prof[BATCH],
        F.col("total_rows").alias("bronze_rows"),
        "duplicate_rows",
        "invalid_rows",
        "late_rows",
        F.coalesce("_s", F.lit(0)).alias("silver_rows"),
        F.coalesce("_v", F.lit(0)).alias("silver_valid_rows"),
    ).orderBy(BATCH)


def late_threshold_for_target(silver: DataFrame, target_pct: float = 10.0) -> DataFrame:
    """Least whole-minute threshold at which fewer than target_pct % of rows are late.

    late(t), the rows with lag > t, only drops at observed lag values, so the
    answer is 0 or one of them.  Silver is reduced once to a histogram of lags
    (one row per distinct whole minute, NULL included); every figure after that
    is a window or aggregate over that small histogram, in a single chain, so
    Silver is built and scanned once.
    """
    lag = F.col("freshness_minutes")
    hist = silver.groupBy(lag.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    everything = Window.partitionBy()
    larger = Window.orderBy(F.desc_nulls_last("v")).rowsBetween(Window.unboundedPreceding, -1)
    target = F.lit(float(target_pct))
    h = (
        hist.withColumn("total", F.sum("c").over(everything))
        .withColumn("late_after", F.coalesce(F.sum("c").over(larger), F.lit(0)))
        .withColumn("late_at_zero", F.coalesce(F.sum(F.when(F.col("v") > 0, F.col("c"))).over(everything), F.lit(0)))
    )
    fits = F.col("late_after") * F.lit(100.0) < target * F.col("total")
    h = h.withColumn("best_v", F.min(F.when((F.col("v") >= 0) & fits, F.col("v"))).over(everything))
    zero_fits = F.col("late_at_zero") * F.lit(100.0) < target * F.col("total")
    h = h.withColumn("th", F.when(zero_fits, F.lit(0)).otherwise(F.col("best_v")).cast("long"))
    row = h.agg(
        F.first("th", ignorenulls=True).alias("threshold_minutes"),
        F.coalesce(F.sum(F.when(F.col("v") > F.col("th"), F.col("c"))), F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("total_rows"),
    )
    return row.select(
        "threshold_minutes",
        "late_rows",
        "total_rows",
        X.pct("late_rows", "total_rows").alias("late_percentage"),
    )


def displaced_valid_versions(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys whose Silver survivor is invalid although another delivered version is valid.

    One aggregate per key holds the survivor's reason and the valid versions, which
    always differ from an invalid survivor.
    """
    version = F.struct(*[F.col(c) for c in config.version_order], row_reason(config).alias("reason"))
    valid = row_reason(config).isNull()
    per_key = bronze.where(~X.is_blank(KEY)).groupBy(KEY).agg(
        F.max(version)["reason"].alias("survivor_reason"),
        X.count_when(valid).alias("valid_versions"),
        F.max(F.when(valid, F.col(config.ingest_time))).alias("last_valid_ingestion_time"),
    )
    return per_key.where(F.col("survivor_reason").isNotNull() & (F.col("valid_versions") > 0)).orderBy(KEY)
