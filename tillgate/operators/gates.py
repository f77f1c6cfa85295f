"""Quality gates: each returns one row (check, observed, threshold, passed).

Gates are reported, not enforced; a NULL observation (empty Silver) never passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.config import DEFAULT_CONFIG, QualityConfig
from tillgate.functions import exprs as X

GATE_COLUMNS = ["check", "observed", "threshold", "passed"]


def _gate(df: DataFrame, name: str, observed, threshold: float, strict: bool) -> DataFrame:
    obs = observed.cast("double")
    thr = F.lit(float(threshold))
    ok = obs < thr if strict else obs <= thr
    return df.select(
        F.lit(name).alias("check"),
        obs.alias("observed"),
        thr.alias("threshold"),
        F.coalesce(ok, F.lit(False)).alias("passed"),
    )


def gate_late_rate(silver: DataFrame, max_pct: float = 10.0) -> DataFrame:
    """Passes when fewer than max_pct percent of Silver rows are late."""
    agg = silver.agg(F.count(F.lit(1)).alias("n"), X.count_when("is_late").alias("k"))
    return _gate(agg, "late_rate", X.rate("k", "n"), max_pct, strict=True)


def gate_invalid_rate(silver: DataFrame, max_pct: float = 5.0) -> DataFrame:
    """Passes when fewer than max_pct percent of Silver rows are invalid."""
    agg = silver.agg(F.count(F.lit(1)).alias("n"), X.count_when(~F.col("is_valid")).alias("k"))
    return _gate(agg, "invalid_rate", X.rate("k", "n"), max_pct, strict=True)


def gate_unique_keys(silver: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Passes when no key value (NULL being one value) is held by two rows."""
    per_key = silver.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(X.count_when(F.col("n") > 1).alias("k"))
    return _gate(agg, "unique_keys", F.col("k"), 0.0, strict=False)


def gate_reconciliation(bronze: DataFrame, silver: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Passes when Silver has exactly one row per Bronze key group."""
    groups = bronze.select(key).distinct().agg(F.count(F.lit(1)).alias("g"))
    rows = silver.agg(F.count(F.lit(1))).scalar()
    return _gate(groups, "reconciliation", F.abs(rows - F.col("g")), 0.0, strict=False)


def quality_gate_summary(bronze: DataFrame, silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """All four gates on the same Bronze and Silver, one row each, from one pass over Silver."""
    per_key = silver.groupBy(config.key).agg(
        F.count(F.lit(1)).alias("n"), X.count_when("is_late").alias("late"), X.count_when(~F.col("is_valid")).alias("bad")
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "late", "bad")],
        X.count_when(F.col("n") > 1).alias("repeated"),
    )
    groups = bronze.select(config.key).distinct().agg(F.count(F.lit(1))).scalar()
    gates = [
        ("late_rate", X.rate("late", "n"), config.max_late_pct, True),
        ("invalid_rate", X.rate("bad", "n"), config.max_invalid_pct, True),
        ("unique_keys", F.col("repeated"), 0.0, False),
        ("reconciliation", F.abs(F.col("n") - groups), 0.0, False),
    ]
    rows = [
        F.struct(F.lit(name).alias("check"), seen.cast("double").alias("observed"), F.lit(float(limit)).alias("threshold"), F.lit(strict).alias("strict"))
        for name, seen, limit, strict in gates
    ]
    ok = F.when(F.col("strict"), F.col("observed") < F.col("threshold")).otherwise(F.col("observed") <= F.col("threshold"))
    passed = F.coalesce(ok, F.lit(False)).alias("passed")
    return totals.select(F.inline(F.array(*rows))).select("check", "observed", "threshold", passed)


def gate_rates_by_ingestion_day(silver: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Late-rate and invalid-rate gates evaluated per UTC ingestion day."""
    agg = silver.groupBy(X.utc_date(config.ingest_time).alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        X.count_when("is_late").alias("_late"),
        X.count_when(~F.col("is_valid")).alias("_bad"),
    )
    late = X.rate("_late", "silver_rows")
    bad = X.rate("_bad", "silver_rows")
    return agg.select(
        "ingestion_date",
        "silver_rows",
        late.alias("late_rate"),
        bad.alias("invalid_rate"),
        F.coalesce(late < config.max_late_pct, F.lit(False)).alias("late_passed"),
        F.coalesce(bad < config.max_invalid_pct, F.lit(False)).alias("invalid_passed"),
    ).orderBy("ingestion_date")
