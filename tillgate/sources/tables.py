"""Locating and reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``pos_transactions`` (Bronze as received), ``batch_lines`` (raw lines of newly
delivered CSV files) and ``load_log`` (earlier load attempts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.config import BRONZE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pos_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed Bronze rows with the eight stored columns."""
    return read_table(spark, data_dir, "pos_transactions").select(*BRONZE_COLUMNS)


def read_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_lines").select("file_name", "line_number", "line")


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_log").select(
        "run_id", "file_name", "started_at", "finished_at", "status"
    )
