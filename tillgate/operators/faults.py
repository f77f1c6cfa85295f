"""Repeatable defect injection: damage chosen rows of a clean table.

Each injector is a projection (or, for replays, a projection plus a union), so
it runs in the scan's stage with no shuffle.  Choices left open per row (which
bad value, how many hours late) are drawn from a seeded hash of the row, so a
rerun damages the same rows the same way and no state is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.config import BRONZE_COLUMNS

KEY = "transaction_id"
BATCH = "source_batch"


def ends_with(digit: str, key: str = KEY) -> Column:
    """Rows whose id is present and ends with ``digit``: a stable, spread-out choice."""
    return F.col(key).isNotNull() & F.col(key).endswith(digit)


def _draw(df: DataFrame, seed: int, n: int) -> Column:
    """A per-row pick in 0..n-1 from a seeded hash of the row's stored values."""
    cols = [F.col(c) for c in df.columns]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(n))


def inject_missing(df: DataFrame, where: Column | None = None, column: str = "product_id", value=""):
    """Sets ``column`` to ``value`` on rows meeting ``where``; idempotent."""
    where = ends_with("0") if where is None else where
    return df.withColumn(column, F.when(where, F.lit(value)).otherwise(F.col(column)))


def _inject_choice(df: DataFrame, column: str, where: Column, values: Sequence[str], seed: int) -> DataFrame:
    options = F.array(*[F.lit(v) for v in values])
    pick = F.element_at(options, (_draw(df, seed, len(values)) + 1).cast("int"))
    return df.withColumn(column, F.when(where, pick).otherwise(F.col(column)))


def inject_bad_quantity(df: DataFrame, where: Column | None = None, values=("0", "-3"), seed: int = 11):
    """Sets quantity to one of ``values`` (non-positive by default) on chosen rows."""
    where = ends_with("1") if where is None else where
    return _inject_choice(df, "quantity", where, values, seed)


def inject_bad_price(df: DataFrame, where: Column | None = None, values=("N/A", "-1.00"), seed: int = 13):
    """Sets unit_price to one of ``values`` (unparsable or negative) on chosen rows."""
    where = ends_with("2") if where is None else where
    return _inject_choice(df, "unit_price", where, values, seed)


def _shift_before_ingest(df: DataFrame, where: Column, unit: str, low: int, high: int, seed: int) -> DataFrame:
    ing = F.col("ingestion_time")
    amount = F.lit(low) + _draw(df, seed, high - low + 1)
    moved = F.timestamp_add(unit, -amount, ing)
    return df.withColumn(
        "transaction_time", F.when(where & ing.isNotNull(), moved).otherwise(F.col("transaction_time"))
    )


def inject_late(df: DataFrame, where: Column | None = None, low: int = 3, high: int = 12, seed: int = 17):
    """Moves the sale time of chosen rows low..high whole hours before ingestion."""
    where = ends_with("3") if where is None else where
    return _shift_before_ingest(df, where, "HOUR", low, high, seed)


def inject_out_of_order(df: DataFrame, where: Column | None = None, seed: int = 19):
    """Resets sale times to 1..90 whole minutes before ingestion."""
    where = F.lit(True) if where is None else where
    return _shift_before_ingest(df, where, "MINUTE", 1, 90, seed)


def inject_replays(
    df: DataFrame,
    where: Column | None = None,
    targets: Sequence[str] | None = None,
    seed: int = 23,
) -> DataFrame:
    """Appends a redelivered copy of each chosen row in a later batch.

    A copy keeps every value of its original, damage included, except
    ingestion_time (10..90 whole minutes later) and source_batch (one of
    ``targets``).  By default the chosen rows are the least batch's ids ending
    in '4' and the targets are the second and third least batch names; those
    three names (metadata, not data) come from a top-3 over the distinct
    batches.
    """
    least = df.select(BATCH).where(F.col(BATCH).isNotNull()).distinct().orderBy(BATCH).limit(3)
    names = [r[0] for r in least.collect()]
    if where is None:
        where = (F.col(BATCH) == F.lit(names[0]) if names else F.lit(False)) & ends_with("4")
    if targets is None:
        targets = names[1:] or names[:1]
    if targets:
        options = F.array(*[F.lit(t) for t in targets])
        picked = F.element_at(options, (_draw(df, seed, len(targets)) + 1).cast("int"))
    else:
        picked = F.col(BATCH)
    delay = F.lit(10) + _draw(df, seed + 1, 81)
    copies = df.where(where).select(
        *[c for c in BRONZE_COLUMNS if c not in ("ingestion_time", BATCH)],
        F.timestamp_add("MINUTE", delay, F.col("ingestion_time")).alias("ingestion_time"),
        picked.alias(BATCH),
    )
    return df.unionByName(copies.select(*df.columns))


def damaged_copy(df: DataFrame) -> DataFrame:
    """A damaged copy as the point-of-sale simulator makes one.

    Missing products (ids ending 0), bad quantities (1), bad prices (2), late
    rows of 3-12 hours (3), significantly late rows of 25-72 hours (5), then
    replays of the least batch's ids ending 4, which repeat the damage done.
    """
    out = inject_missing(df)
    out = inject_bad_quantity(out)
    out = inject_bad_price(out)
    out = inject_late(out, ends_with("3"), 3, 12)
    out = inject_late(out, ends_with("5"), 25, 72, seed=29)
    return inject_replays(out)
