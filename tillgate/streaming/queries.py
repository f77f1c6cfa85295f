"""Streaming jobs over a data folder, each run until caught up in a fresh workspace.

The folder's ``pos_transactions`` (or ``batch_lines``) Parquet files are the
stream's source; the returned DataFrame is the maintained result once every
available file has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillgate.sources import storage
from tillgate.streaming import jobs as S

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bronze_stream(spark, data_dir)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by key from streamed Bronze rows."""
    ws = storage.new_workspace(spark, "stream-silver")
    return S.current_silver(S.maintain_silver(spark, _rows(spark, data_dir), ws, []))


def stream_late_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share per store, kept current as Silver survivors change."""
    return S.stream_report(spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-late"), "late_rate_by_store")


def stream_invalid_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rows per reason, kept current as Silver survivors change."""
    return S.stream_report(spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-invalid"), "invalid_by_reason")


def stream_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid revenue per store, withdrawing replaced and newly invalid rows."""
    return S.stream_report(spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-revenue"), "revenue_by_store")


def stream_freshness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-lag histogram of the current Silver rows."""
    return S.stream_report(
        spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-fresh"), "freshness_distribution"
    )


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once and their batches, as Bronze grows."""
    return S.duplicate_key_counts(spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-dups"))


def stream_hourly_store_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and late rows per store and event hour, with no lateness cutoff."""
    return S.hourly_store_volume(spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-hourly"))


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch quality counts, revised as repeated ids arrive."""
    return S.batch_quality_counts(spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-batches"))


def stream_store_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores that delivered nothing for more than a day, and until when."""
    return S.store_silences(spark, _rows(spark, data_dir), storage.new_workspace(spark, "stream-silences"))


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files landed into Bronze as they arrive."""
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/batch_lines*.parquet")
    return S.land_files_stream(spark, lines, storage.new_workspace(spark, "stream-land"))
