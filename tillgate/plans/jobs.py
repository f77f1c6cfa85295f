"""One job per report or table operation, over the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads ``pos_transactions`` (and, for the
loading jobs, ``batch_lines`` and ``load_log``) from that folder and returns a
lazy DataFrame.  Reports over Silver build it from all of Bronze in the same
plan, exactly as a rebuild would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import approx as A
from tillgate.operators import faults as F_
from tillgate.operators import gates as G
from tillgate.operators import models as ML
from tillgate.operators import monitor as M
from tillgate.operators import profile as P
from tillgate.operators import rules as R
from tillgate.operators.silver import build_silver, keep_latest
from tillgate.sources.tables import read_pos_transactions


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pos_transactions(spark, data_dir)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(_bronze(spark, data_dir))


# Bronze profiles ---------------------------------------------------------------

def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids seen more than once, with their batches."""
    return P.duplicate_keys(_bronze(spark, data_dir))


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank transaction_id and product_id counts."""
    return P.missing_fields(_bronze(spark, data_dir))


def invalid_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable or non-positive quantity and unit_price counts."""
    return P.invalid_numerics(_bronze(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing more than two hours after the sale."""
    return P.late_arrivals(_bronze(spark, data_dir))


def significantly_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing more than a day after the sale."""
    return P.significantly_late_arrivals(_bronze(spark, data_dir))


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch duplicate, invalid and late counts."""
    return P.batch_quality(_bronze(spark, data_dir))


def keyless_rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a usable id per batch."""
    return P.keyless_rows_by_batch(_bronze(spark, data_dir))


def duplicate_rows_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-id and exact-copy rows per store."""
    return P.duplicate_rows_by_store(_bronze(spark, data_dir))


def replay_batch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered rows by first and redelivering batch."""
    return P.replay_batch_pairs(_bronze(spark, data_dir))


def replay_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivery delay histogram."""
    return P.replay_delay_distribution(_bronze(spark, data_dir))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered with differing business values."""
    return P.conflicting_versions(_bronze(spark, data_dir))


def out_of_order_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per store that landed after a later sale was already ingested."""
    return P.out_of_order_by_store(_bronze(spark, data_dir))


# Silver ------------------------------------------------------------------------

def keep_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version per transaction_id, stored columns unchanged."""
    return keep_latest(_bronze(spark, data_dir))


def displaced_valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid survivors that displaced a valid version of the same id."""
    return M.displaced_valid_versions(_bronze(spark, data_dir))


# Monitors over Silver ------------------------------------------------------------

def late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Silver rows that arrived late."""
    return M.late_rate(_silver(spark, data_dir))


def late_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share per store, highest first."""
    return M.late_rate_by_store(_silver(spark, data_dir))


def significantly_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Silver rows more than a day late."""
    return M.significantly_late_rate(_silver(spark, data_dir))


def invalid_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid Silver rows per reason as a share of all Silver rows."""
    return M.invalid_by_reason(_silver(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and Silver row counts and the rows deduplication removed."""
    bronze = _bronze(spark, data_dir)
    return M.reconcile_totals(bronze, build_silver(bronze))


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and Silver rows per batch, every Bronze batch kept."""
    bronze = _bronze(spark, data_dir)
    return M.reconcile_batches(bronze, build_silver(bronze))


def reconcile_by_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and Silver rows per UTC ingestion day."""
    bronze = _bronze(spark, data_dir)
    return M.reconcile_by_ingestion_day(bronze, build_silver(bronze))


def freshness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-lag histogram of Silver in four buckets."""
    return M.freshness_distribution(_silver(spark, data_dir))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid revenue and transactions per store."""
    return M.revenue_by_store(_silver(spark, data_dir))


def late_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and significantly late Silver rows per source batch."""
    return M.late_rate_by_batch(_silver(spark, data_dir))


def late_rate_by_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend of late Silver rows by UTC ingestion day."""
    return M.late_rate_by_ingestion_day(_silver(spark, data_dir))


def silver_day_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows, valid rows and stores per UTC sale date."""
    return M.silver_day_partition_counts(_silver(spark, data_dir))


def daily_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid revenue and transactions per store and UTC sale day."""
    return M.daily_revenue_by_store(_silver(spark, data_dir))


def freshness_distribution_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-lag histogram per store."""
    return M.freshness_distribution_by_store(_silver(spark, data_dir))


def invalid_by_reason_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid Silver rows per store and reason, as a share of the store's rows."""
    return M.invalid_by_reason_and_store(_silver(spark, data_dir))


def invalid_by_reason_and_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid Silver rows per batch and reason, as a share of the batch's rows."""
    return M.invalid_by_reason_and_batch(_silver(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest valid revenue in each store."""
    return M.top_products_per_store(_silver(spark, data_dir))


def store_day_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, late rows, invalid rows and valid revenue per store and sale day."""
    return M.store_day_scorecard(_silver(spark, data_dir))


def batch_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze profile counts per batch next to what survived into Silver."""
    bronze = _bronze(spark, data_dir)
    return M.batch_health_summary(bronze, build_silver(bronze))


def late_threshold_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest lateness threshold that keeps the late rate under ten percent."""
    return M.late_threshold_for_target(_silver(spark, data_dir))


# Gates ---------------------------------------------------------------------------

def gate_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-rate gate: passes under ten percent."""
    return G.gate_late_rate(_silver(spark, data_dir))


def gate_invalid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid-rate gate: passes under five percent."""
    return G.gate_invalid_rate(_silver(spark, data_dir))


def gate_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique-key gate: passes when no transaction_id repeats in Silver."""
    return G.gate_unique_keys(_silver(spark, data_dir))


def gate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation gate: passes when Silver has one row per Bronze key group."""
    bronze = _bronze(spark, data_dir)
    return G.gate_reconciliation(bronze, build_silver(bronze))


def gate_rates_by_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-rate and invalid-rate gates per UTC ingestion day."""
    return G.gate_rates_by_ingestion_day(_silver(spark, data_dir))


# Defect injection ------------------------------------------------------------------

def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank product ids on rows whose id ends with '0'."""
    return F_.inject_missing(_bronze(spark, data_dir))


def inject_bad_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-positive quantities on rows whose id ends with '1'."""
    return F_.inject_bad_quantity(_bronze(spark, data_dir))


def inject_bad_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable or negative prices on rows whose id ends with '2'."""
    return F_.inject_bad_price(_bronze(spark, data_dir))


def inject_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale times 3-12 hours before ingestion on rows whose id ends with '3'."""
    return F_.inject_late(_bronze(spark, data_dir))


def inject_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale times reset to 1-90 minutes before ingestion on every row."""
    return F_.inject_out_of_order(_bronze(spark, data_dir))


def inject_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies of the first batch's rows whose id ends with '4'."""
    return F_.inject_replays(_bronze(spark, data_dir))


def damaged_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """All defects in the simulator's order."""
    return F_.damaged_copy(_bronze(spark, data_dir))


# Estimates and learned reports -------------------------------------------------------

def approx_distinct_keys_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids per batch."""
    return A.approx_distinct_keys_by_batch(_bronze(spark, data_dir))


def approx_distinct_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per store."""
    return A.approx_distinct_products_by_store(_bronze(spark, data_dir))


def approx_freshness_percentiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated lag percentiles per store over Silver."""
    return A.approx_freshness_percentiles_by_store(_silver(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most Bronze rows."""
    return A.approx_top_products(_bronze(spark, data_dir))


def sampled_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate from a 1% sample of Silver (at least 10,000 rows)."""
    return A.sampled_late_rate(_bronze(spark, data_dir))


def late_arrival_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed late-arrival probability per store and hour of day."""
    return ML.late_arrival_risk_model(_silver(spark, data_dir))


def price_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows scored against their product's usual price."""
    return ML.price_anomaly_flags(_bronze(spark, data_dir))


def late_risk_scores_for_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly delivered files ranked by the late rows the risk model expects them to carry."""
    from tillgate.sources.batch_files import accepted_rows
    from tillgate.sources.tables import read_batch_lines

    from tillgate.sources import storage

    # The trained model is stored once and scored from the stored table.
    path = f"{storage.new_workspace(spark, 'risk-model')}/model"
    ML.late_arrival_risk_model(_silver(spark, data_dir)).write.parquet(path)
    model = spark.read.parquet(path)
    return ML.late_risk_scores_for_deliveries(model, accepted_rows(read_batch_lines(spark, data_dir)))


def price_anomaly_summary_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged price rows per product, to direct fixes at the source system."""
    return ML.price_anomaly_summary_by_product(ML.price_anomaly_flags(_bronze(spark, data_dir)))


def late_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose late rate shifted, and since which ingestion day."""
    return ML.late_rate_shifts(_bronze(spark, data_dir))


def column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze columns that settle another one, and how many rows break each such rule."""
    bronze = _bronze(spark, data_dir)
    return R.column_rules(bronze, bronze.columns)


def values_breaking_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze values that differ from what the same id, batch or time has in most rows."""
    bronze = _bronze(spark, data_dir)
    return R.rule_breaks(bronze, list(R.find_rules(bronze, bronze.columns)))
