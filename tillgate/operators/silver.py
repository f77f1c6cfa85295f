"""Bronze to Silver: keep each sale's latest version, type it, enrich and flag it.

The whole rebuild is one shuffle: the survivor is ``row_number() == 1`` per key,
which Spark plans as a top-1 limit per key on the map side, the exchange, and
the final top-1, so keyless rows (which all share one group) are reduced before
they move.  Every enrichment is a projection in the same stage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.config import BRONZE_COLUMNS, DEFAULT_CONFIG, SILVER_COLUMNS, QualityConfig
from tillgate.functions import exprs as X


def newest(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row of each ``by`` group that is greatest in ``order``, then in its other columns; NULL ranks lowest."""
    rest = [c for c in df.columns if c not in by and c not in order]
    newest_first = Window.partitionBy(*by).orderBy(*[F.col(c).desc_nulls_last() for c in [*order, *rest]])
    ranked = df.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") == 1).select(*df.columns)


def keep_latest(df: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per key value (exact text, all NULL keys one group): its latest version.

    The survivor is greatest in ``config.version_order`` with NULL lowest.  Rows
    equal in every column are interchangeable, so the result does not depend on
    input order or partitioning, and applying it twice changes nothing.
    """
    return newest(df, [config.key], config.version_order)


def cast_numerics(df: DataFrame) -> DataFrame:
    """Types quantity as long and unit_price as double in place; failures give NULL."""
    return df.withColumns(
        {"quantity": X.parse_quantity("quantity"), "unit_price": X.parse_price("unit_price")}
    )


def add_total_amount(df: DataFrame) -> DataFrame:
    """quantity * unit_price when both are positive, else NULL; validity is not checked."""
    q, p = F.col("quantity"), F.col("unit_price")
    return df.withColumn("total_amount", F.when((q > 0) & (p > 0), q * p))


def add_freshness(df: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole minutes from event time to ingestion time."""
    return df.withColumn(
        "freshness_minutes", X.lag_minutes(config.event_time, config.ingest_time)
    )


def flag_lateness(df: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """is_late: lag > late_minutes; is_significantly_late: lag > severe_minutes."""
    lag = F.col("freshness_minutes")
    return df.withColumns(
        {
            "is_late": lag > F.lit(config.late_minutes),
            "is_significantly_late": lag > F.lit(config.severe_minutes),
        }
    )


def classify_invalid(df: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """invalid_reason: the first validation rule that fires, NULL when none does."""
    reason = X.invalid_reason(config.key, "product_id", "quantity", "unit_price", config.event_time)
    return df.withColumn("invalid_reason", reason)


def flag_validity(df: DataFrame) -> DataFrame:
    """is_valid: true exactly when no rule fired.  Nothing is dropped."""
    return df.withColumn("is_valid", F.col("invalid_reason").isNull())


def stamp_processed_at(df: DataFrame, at: _dt.datetime | Column | None = None) -> DataFrame:
    """silver_processed_at: one value for the whole run."""
    if at is None:
        value = F.current_timestamp()
    elif isinstance(at, Column):
        value = at
    else:
        value = F.lit(at).cast("timestamp")
    return df.withColumn("silver_processed_at", value)


def enrich(latest: DataFrame, config: QualityConfig = DEFAULT_CONFIG, processed_at=None, keep: Sequence[str] = ()) -> DataFrame:
    """Turns chosen Bronze versions (eight text columns) into the 15 Silver columns, followed by those to ``keep``."""
    out = (
        latest.transform(cast_numerics)
        .transform(add_total_amount)
        .transform(add_freshness, config)
        .transform(flag_lateness, config)
        .transform(classify_invalid, config)
        .transform(flag_validity)
        .transform(stamp_processed_at, processed_at)
    )
    return out.select(*SILVER_COLUMNS, *keep)


def build_silver(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG, processed_at=None) -> DataFrame:
    """Silver over all of Bronze: latest version per key, typed, enriched, flagged.

    Deduplication comes first, so a newer invalid version displaces an older
    valid one; validity and lateness filters must never move ahead of it.
    """
    return enrich(keep_latest(bronze.select(*BRONZE_COLUMNS), config), config, processed_at)


def row_reason(config: QualityConfig = DEFAULT_CONFIG) -> Column:
    """invalid_reason of a raw Bronze row judged on its own by Silver's rules."""
    return X.invalid_reason(
        config.key,
        "product_id",
        X.parse_quantity("quantity"),
        X.parse_price("unit_price"),
        config.event_time,
    )
