"""The project's run order: land new files, profile Bronze, rebuild Silver, monitor, gate.

Every report is written as a table in the run's report folder; the gates are
reported, not enforced, so a failing gate neither stops nor undoes the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import gates as G
from tillgate.operators import monitor as M
from tillgate.operators import profile as P
from tillgate.sources import bronze as B
from tillgate.sources import silver_store as S
from tillgate.sources import storage
from tillgate.sources.tables import read_batch_lines, read_load_log, read_pos_transactions


def quality_cycle(spark: SparkSession, lines: DataFrame, workspace: str) -> DataFrame:
    """One cycle over the Bronze, load log, Silver and report folders of ``workspace``.

    Rerunning it with no new files appends nothing and gives the same gates.
    """
    bronze_loc, log_loc = f"{workspace}/bronze", f"{workspace}/load_log"
    silver_loc, reports = f"{workspace}/silver", f"{workspace}/reports"
    B.load_batch_files(spark, lines, bronze_loc, log_loc, skip_committed=True)
    bronze = B.read_bronze(spark, bronze_loc, log_loc)
    counts = spark.read.parquet(S.write_report(P.row_profile_counts(bronze), reports, "row_profile_counts"))
    profiles = {
        "duplicate_keys": P.duplicate_keys(bronze),
        **P.row_profiles(counts),
        "batch_quality": P.batch_quality(bronze),
    }
    for name, report in profiles.items():
        S.write_report(report, reports, name)
    version = S.rebuild_silver(spark, bronze, silver_loc)
    silver = S.read_silver(spark, silver_loc, version)
    monitors = {
        "late_rate": M.late_rate(silver),
        "late_rate_by_store": M.late_rate_by_store(silver),
        "significantly_late_rate": M.significantly_late_rate(silver),
        "invalid_by_reason": M.invalid_by_reason(silver),
        "reconcile_totals": M.reconcile_totals(bronze, silver),
        "reconcile_batches": M.reconcile_batches(bronze, silver),
        "freshness_distribution": M.freshness_distribution(silver),
        "revenue_by_store": M.revenue_by_store(silver),
    }
    for name, report in monitors.items():
        S.write_report(report, reports, name)
    path = S.write_report(G.quality_gate_summary(bronze, silver), reports, "quality_gate_summary")
    return spark.read.parquet(path)


def prepare_workspace(spark: SparkSession, source_dir: str) -> str:
    """A new workspace whose Bronze holds pos_transactions and whose log holds load_log."""
    ws = storage.new_workspace(spark, "cycle")
    # The given log first, so that the seed's run comes after all of its runs.
    B.append_log(spark, read_load_log(spark, source_dir), f"{ws}/load_log")
    B.append_bronze(spark, read_pos_transactions(spark, source_dir), f"{ws}/bronze", f"{ws}/load_log")
    return ws


def run_quality_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands batch_lines' new files on top of pos_transactions and runs the whole cycle."""
    ws = prepare_workspace(spark, data_dir)
    return quality_cycle(spark, read_batch_lines(spark, data_dir), ws)


def quality_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four gates on pos_transactions and its rebuilt Silver, written as a report."""
    bronze = read_pos_transactions(spark, data_dir)
    ws = storage.new_workspace(spark, "gates")
    silver_loc = f"{ws}/silver"
    version = S.rebuild_silver(spark, bronze, silver_loc)
    silver = S.read_silver(spark, silver_loc, version)
    path = S.write_report(G.quality_gate_summary(bronze, silver), f"{ws}/reports", "quality_gate_summary")
    return spark.read.parquet(path)
