"""Jobs that land, scan, export and rebuild tables in a workspace of their own.

Each job call gets a fresh workspace under the session's shared checkpoint
folder, so repeated calls do not see each other's tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tillgate.sources import bronze as B
from tillgate.sources import silver_store as S
from tillgate.sources import storage
from tillgate.sources.batch_files import validate_batch_files as _validate
from tillgate.sources.csv_export import export_csv_batches as _export
from tillgate.sources.tables import read_batch_lines, read_load_log, read_pos_transactions


def validate_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: data lines, bad lines, and whether it may be appended."""
    return _validate(read_batch_lines(spark, data_dir))


def load_bronze_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every accepted file of batch_lines to a new Bronze; returns the appended rows."""
    ws = storage.new_workspace(spark, "load")
    return B.load_batch_files(
        spark, read_batch_lines(spark, data_dir), f"{ws}/bronze", f"{ws}/load_log", skip_committed=False
    )


def resume_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continues the load recorded in load_log: appends accepted files not yet committed."""
    ws = storage.new_workspace(spark, "resume")
    log = f"{ws}/load_log"
    B.append_log(spark, read_load_log(spark, data_dir), log)
    return B.load_batch_files(spark, read_batch_lines(spark, data_dir), f"{ws}/bronze", log, skip_committed=True)


def scan_bronze_day_range(
    spark: SparkSession, data_dir: str, start: _dt.date = _dt.date(2024, 3, 10), end: _dt.date = _dt.date(2024, 3, 16)
) -> DataFrame:
    """Lands pos_transactions in a day-partitioned Bronze and reads only start..end."""
    ws = storage.new_workspace(spark, "scan")
    location, log = f"{ws}/bronze", f"{ws}/load_log"
    B.append_bronze(spark, read_pos_transactions(spark, data_dir), location, log)
    return B.read_bronze(spark, location, log, start, end)


def export_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes pos_transactions as headed CSV per batch; returns rows per batch."""
    ws = storage.new_workspace(spark, "export")
    return _export(read_pos_transactions(spark, data_dir), f"{ws}/csv")


def rebuild_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces Silver with a full rebuild over pos_transactions; returns the new version."""
    ws = storage.new_workspace(spark, "silver")
    location = f"{ws}/silver"
    version = S.rebuild_silver(spark, read_pos_transactions(spark, data_dir), location)
    return S.read_silver(spark, location, version)


def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines of rejected batch_lines files go to Bronze, the others to quarantine; returns both."""
    ws = storage.new_workspace(spark, "salvage")
    return B.salvage_rejected_files(
        spark, read_batch_lines(spark, data_dir), f"{ws}/bronze", f"{ws}/load_log", f"{ws}/quarantine"
    )
