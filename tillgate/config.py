"""Schemas, thresholds and validation rules shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Bronze: the eight columns as delivered; numerics stay text so bad values can land.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("store_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("quantity", T.StringType(), True),
        T.StructField("unit_price", T.StringType(), True),
        T.StructField("transaction_time", T.TimestampType(), True),
        T.StructField("ingestion_time", T.TimestampType(), True),
        T.StructField("source_batch", T.StringType(), True),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Silver: one row per transaction_id, typed, enriched and flagged.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("store_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("transaction_time", T.TimestampType(), True),
        T.StructField("ingestion_time", T.TimestampType(), True),
        T.StructField("source_batch", T.StringType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("freshness_minutes", T.LongType(), True),
        T.StructField("is_late", T.BooleanType(), True),
        T.StructField("is_significantly_late", T.BooleanType(), True),
        T.StructField("is_valid", T.BooleanType(), True),
        T.StructField("invalid_reason", T.StringType(), True),
        T.StructField("silver_processed_at", T.TimestampType(), True),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Header line every delivered batch file must start with.
CSV_HEADER = ",".join(BRONZE_COLUMNS)

# Validation rule labels, in priority order; the first rule that fires names the reason.
REASON_MISSING_ID = "Missing transaction_id"
REASON_MISSING_PRODUCT = "Missing product_id"
REASON_QUANTITY_FORMAT = "Invalid quantity format"
REASON_QUANTITY_VALUE = "Invalid quantity value"
REASON_PRICE_FORMAT = "Invalid unit_price format"
REASON_PRICE_VALUE = "Invalid unit_price value"
REASON_MISSING_TIME = "Missing transaction_time"
REASONS = [
    REASON_MISSING_ID,
    REASON_MISSING_PRODUCT,
    REASON_QUANTITY_FORMAT,
    REASON_QUANTITY_VALUE,
    REASON_PRICE_FORMAT,
    REASON_PRICE_VALUE,
    REASON_MISSING_TIME,
]

# Arrival-lag histogram labels, shortest lag first, with their inclusive upper bounds
# in minutes; anything above the last bound, or unknown, falls in the final bucket.
FRESHNESS_BUCKETS = [("0-30 mins", 30), ("31-120 mins", 120), ("121 mins - 24 hrs", 1440)]
FRESHNESS_OVERFLOW = ">24 hrs"


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds and column roles of the pipeline.

    The defaults describe the point-of-sale feed: a sale is late when it lands more
    than two hours after it happened and significantly late after a day; the late
    rate must stay under ten percent and the invalid rate under five.
    """

    key: str = "transaction_id"
    # Survivor order among rows of one key, most significant first; greatest wins,
    # NULL ranks lowest.
    version_order: tuple = (
        "ingestion_time",
        "source_batch",
        "transaction_time",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
    )
    event_time: str = "transaction_time"
    ingest_time: str = "ingestion_time"
    late_minutes: int = 120
    severe_minutes: int = 1440
    max_late_pct: float = 10.0
    max_invalid_pct: float = 5.0
    freshness_buckets: tuple = field(default_factory=lambda: tuple(FRESHNESS_BUCKETS))


DEFAULT_CONFIG = QualityConfig()
