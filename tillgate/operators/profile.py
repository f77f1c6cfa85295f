"""Bronze profiling: duplicates, missing fields, bad numbers, delay, replays.

These reports count every delivered row, replays and repeated rows included.
Wherever a report needs a per-key figure (how often an id occurs, which row of
an id came first) it first aggregates to (key, batch, ...) groups, so a key held
by a third of all rows becomes at most one row per batch before it is shuffled
by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.config import BRONZE_COLUMNS, DEFAULT_CONFIG, QualityConfig
from tillgate.functions import exprs as X

KEY = "transaction_id"
BATCH = "source_batch"
STORE = "store_id"


def _bad_numbers(config: QualityConfig = DEFAULT_CONFIG):
    q = X.parse_quantity("quantity")
    p = X.parse_price("unit_price")
    bad_q = q.isNull() | (q <= 0)
    bad_p = p.isNull() | (p <= 0)
    return bad_q, bad_p


def duplicate_keys(bronze: DataFrame, key: str = KEY) -> DataFrame:
    """Keys seen more than once, how often, and the sorted distinct batches they came in.

    One shuffle: the count and the batch set are partial aggregates, and a set
    holds at most one entry per batch however many rows its key has.
    """
    per_key = bronze.groupBy(key).agg(
        F.count(F.lit(1)).alias("duplicate_count"),
        F.sort_array(F.collect_set(BATCH)).alias("_batches"),
    )
    return (
        per_key.where(F.col("duplicate_count") > 1)
        .select(
            key,
            "duplicate_count",
            F.when(F.size("_batches") > 0, F.array_join("_batches", ", ")).alias("batches_present"),
        )
        .orderBy(F.desc("duplicate_count"), F.asc(key))
    )


def _missing(columns: Sequence[str] = (KEY, "product_id")) -> dict[str, Column]:
    return {f"missing_{c}": X.is_blank(c) for c in columns}


def _invalid() -> dict[str, Column]:
    return dict(zip(("invalid_quantity", "invalid_unit_price"), _bad_numbers()))


def _late(name: str, minutes: int, config: QualityConfig) -> dict[str, Column]:
    return {name: X.lag_minutes(config.event_time, config.ingest_time) > minutes}


def _row_counts(bronze: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """One row: all rows, and those that pass each of the ``tests``."""
    return bronze.agg(F.count(F.lit(1)).alias("total_rows"), *[X.count_when(t).alias(f"{n}_count") for n, t in tests.items()])


def _with_shares(counts: DataFrame, tests: Sequence[str]) -> DataFrame:
    shares = [[F.col(f"{n}_count"), X.pct(f"{n}_count", "total_rows").alias(f"{n}_pct")] for n in tests]
    return counts.select("total_rows", *[c for pair in shares for c in pair])


def missing_fields(bronze: DataFrame, columns: Sequence[str] = (KEY, "product_id")) -> DataFrame:
    """Rows whose columns are blank (NULL or white space), each column counted on its own."""
    return _with_shares(_row_counts(bronze, _missing(columns)), list(_missing(columns)))


def invalid_numerics(bronze: DataFrame) -> DataFrame:
    """Rows whose quantity or unit_price fails to parse or is not positive."""
    return _with_shares(_row_counts(bronze, _invalid()), list(_invalid()))


def late_arrivals(bronze: DataFrame, minutes: int = 120, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose lag exceeds ``minutes``; NULL lags stay in the denominator."""
    return _with_shares(_row_counts(bronze, _late("late_arriving", minutes, config)), ["late_arriving"])


def significantly_late_arrivals(bronze: DataFrame, minutes: int = 1440, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose lag exceeds ``minutes`` (a day by default)."""
    return _with_shares(_row_counts(bronze, _late("significantly_late", minutes, config)), ["significantly_late"])


def _row_profiles(config: QualityConfig) -> dict[str, dict[str, Column]]:
    return {
        "missing_fields": _missing(),
        "invalid_numerics": _invalid(),
        "late_arrivals": _late("late_arriving", config.late_minutes, config),
        "significantly_late_arrivals": _late("significantly_late", config.severe_minutes, config),
    }


def row_profile_counts(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """The counts of all four one-row profiles, from one pass over Bronze."""
    return _row_counts(bronze, {name: test for tests in _row_profiles(config).values() for name, test in tests.items()})


def row_profiles(counts: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The four one-row profiles by name, from their stored ``row_profile_counts``."""
    return {name: _with_shares(counts, list(tests)) for name, tests in _row_profiles(config).items()}


def batch_profile(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per batch: rows, rows of repeated ids, rows with bad product/quantity/price, late rows.

    Rows are first reduced to (batch, id) groups; which ids occur more than once in
    the whole table is counted over those groups, so no raw row is joined.
    A NULL id never counts as duplicated; '' is an id like any other.
    """
    bad_q, bad_p = _bad_numbers(config)
    bad = X.is_blank("product_id") | bad_q | bad_p
    late = X.lag_minutes(config.event_time, config.ingest_time) > config.late_minutes
    groups = bronze.groupBy(BATCH, KEY).agg(
        F.count(F.lit(1)).alias("n"),
        X.count_when(bad).alias("bad"),
        X.count_when(late).alias("late"),
    )
    return batch_profile_from_groups(groups)


def batch_profile_from_groups(groups: DataFrame) -> DataFrame:
    """batch_profile from (batch, id, n, bad, late) groups, one row per batch and id."""
    return with_repeats(groups, BATCH).groupBy(BATCH).agg(
        F.sum("n").alias("total_rows"),
        F.sum("dup").alias("duplicate_rows"),
        F.sum("bad").alias("invalid_rows"),
        F.sum("late").alias("late_rows"),
    )


def with_repeats(groups: DataFrame, by: str) -> DataFrame:
    """Adds ``dup``: the rows ``n`` of a (``by``, id) group whose id occurs in two rows or more, else 0.

    Repeated ids are counted first and joined back, which splits over tasks however
    many groups an id has.  NULL ids never repeat; a hash of ``by`` spreads them.
    """
    repeated = groups.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("_id")).agg(F.sum("n").alias("_rows"))
    repeated = repeated.where(F.col("_rows") > 1).select("_id", F.lit(0).cast("long").alias("_spread"))
    spread = F.when(F.col(KEY).isNull(), F.xxhash64(by, F.lit(1))).otherwise(F.lit(0).cast("long"))
    same = (F.coalesce(F.col(KEY), F.lit("")) == F.col("_id")) & (spread == F.col("_spread"))
    marked = groups.join(repeated, same, "left")
    return marked.withColumn("dup", F.when(F.col("_id").isNotNull(), F.col("n")).otherwise(F.lit(0))).drop("_id", "_spread")


def with_batch_shares(p: DataFrame) -> DataFrame:
    """batch_profile counts with their shares of the batch's rows, ordered by batch."""
    return p.select(
        BATCH,
        "total_rows",
        "duplicate_rows",
        X.pct("duplicate_rows", "total_rows").alias("duplicate_rows_pct"),
        "invalid_rows",
        X.pct("invalid_rows", "total_rows").alias("invalid_rows_pct"),
        "late_rows",
        X.pct("late_rows", "total_rows").alias("late_rows_pct"),
    ).orderBy(BATCH)


def batch_quality(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per batch counts of batch_profile with their shares, ordered by batch."""
    return with_batch_shares(batch_profile(bronze, config))


def keyless_rows_by_batch(bronze: DataFrame) -> DataFrame:
    """Per batch, rows with no usable id, split into NULL, '' and white-space ids."""
    keyless = bronze.where(X.is_blank(KEY))
    agg = keyless.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("keyless_rows"),
        X.count_when(F.col(KEY).isNull()).alias("null_id_rows"),
        X.count_when(F.col(KEY) == "").alias("empty_id_rows"),
    )
    return agg.withColumn(
        "whitespace_id_rows", F.col("keyless_rows") - F.col("null_id_rows") - F.col("empty_id_rows")
    ).orderBy(BATCH)


def duplicate_rows_by_store(bronze: DataFrame) -> DataFrame:
    """Per store: rows, rows whose id repeats anywhere, and exact copies of other rows."""
    groups = bronze.groupBy(STORE, KEY).agg(F.count(F.lit(1)).alias("n"))
    dup = with_repeats(groups, STORE).groupBy(STORE).agg(
        F.sum("n").alias("total_rows"), F.sum("dup").alias("duplicate_rows")
    )
    copies = (
        bronze.groupBy(*BRONZE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(STORE)
        .agg(F.sum(F.col("n") - 1).alias("exact_copy_rows"))
    )
    joined = dup.join(copies, dup[STORE].eqNullSafe(copies[STORE]), "left").select(
        dup[STORE], "total_rows", "duplicate_rows", "exact_copy_rows"
    )
    return joined.select(
        STORE,
        "total_rows",
        "duplicate_rows",
        "exact_copy_rows",
        X.pct("duplicate_rows", "total_rows").alias("duplicate_rows_pct"),
    ).orderBy(F.desc("duplicate_rows"), STORE)


def redeliveries(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivery groups of non-blank ids with how many of their rows are redeliveries.

    An id's first delivery is its row with the least ingestion_time, then least
    source_batch, NULL last; every other row is a redelivery.  Output columns:
    id, source_batch, ingestion_time, replays (rows of the group that are
    redeliveries), first_batch and first_ingestion_time.
    """
    ing = config.ingest_time
    groups = bronze.where(~X.is_blank(KEY)).groupBy(KEY, BATCH, ing).agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col(ing).isNull(), F.col(ing), F.col(BATCH).isNull(), F.col(BATCH))
    # Joined back rather than windowed: a placeholder id has a group for every delivery.
    groups = groups.join(groups.groupBy(KEY).agg(F.min(order).alias("_first")), KEY)
    is_first = F.col(ing).eqNullSafe(F.col("_first").getField(ing)) & F.col(BATCH).eqNullSafe(
        F.col("_first").getField(BATCH)
    )
    return groups.select(
        KEY,
        BATCH,
        ing,
        (F.col("n") - F.when(is_first, 1).otherwise(0)).alias("replays"),
        F.col("_first").getField(BATCH).alias("first_batch"),
        F.col("_first").getField(ing).alias("first_ingestion_time"),
    ).where(F.col("replays") > 0)


def replay_batch_pairs(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redelivered rows per (batch of first delivery, batch that redelivered)."""
    r = redeliveries(bronze, config)
    per_key = r.groupBy("first_batch", BATCH, KEY).agg(F.sum("replays").alias("replays"))
    return (
        per_key.groupBy("first_batch", F.col(BATCH).alias("replay_batch"))
        .agg(F.sum("replays").alias("replay_rows"), F.count(F.lit(1)).alias("keys"))
        .orderBy("first_batch", "replay_batch")
    )


def replay_delay_distribution(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redelivered rows bucketed by minutes after the id's first delivery."""
    r = redeliveries(bronze, config)
    delay = X.lag_minutes("first_ingestion_time", config.ingest_time)
    bucket = (
        F.when(delay.isNull(), "unknown")
        .when(delay <= 0, "0 mins")
        .when(delay <= 90, "1-90 mins")
        .when(delay <= 1440, "91-1440 mins")
        .otherwise(">1440 mins")
    )
    per_key = r.groupBy(bucket.alias("delay_bucket"), KEY).agg(F.sum("replays").alias("replays"))
    return per_key.groupBy("delay_bucket").agg(
        F.sum("replays").alias("replay_rows"), F.count(F.lit(1)).alias("keys")
    ).orderBy(F.desc("replay_rows"), "delay_bucket")


def conflicting_versions(bronze: DataFrame) -> DataFrame:
    """Ids delivered with at least two distinct combinations of business values."""
    values = [STORE, "product_id", "quantity", "unit_price", "transaction_time"]
    groups = (
        bronze.where(~X.is_blank(KEY))
        .groupBy(KEY, *values, BATCH)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = groups.groupBy(KEY).agg(
        F.sum("n").alias("versions"),
        F.count_distinct(F.struct(*values)).alias("distinct_values"),
        F.count_distinct(BATCH).alias("batches"),
    )
    return per_key.where(F.col("distinct_values") >= 2).orderBy(F.desc("distinct_values"), KEY)


def out_of_order_by_store(
    bronze: DataFrame, bucket_minutes: int = 60, config: QualityConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per store, rows that landed after a row with a later sale time was already ingested.

    A row is out of order when the greatest event time among the store's rows
    with a strictly smaller ingestion time exceeds its own.  That running
    maximum depends only on ingestion times, so it is computed over one row
    per (store, ingestion time), in two levels so one busy store is not a
    single task: a running maximum inside each ingestion time-bucket, plus a
    prefix maximum over the store's earlier buckets.  Row groups then meet it
    in a join, which adaptive execution can split when a store is hot.
    """
    ev, ing = config.event_time, config.ingest_time
    bucket_us = bucket_minutes * X.MICROS_PER_MINUTE
    groups = (
        bronze.where(F.col(STORE).isNotNull() & F.col(ev).isNotNull() & F.col(ing).isNotNull())
        .groupBy(STORE, F.unix_micros(ing).alias("ing_us"), F.unix_micros(ev).alias("ev_us"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    arrivals = (
        groups.groupBy(STORE, "ing_us")
        .agg(F.max("ev_us").alias("latest_ev"))
        .withColumn("bucket", X.floor_div("ing_us", bucket_us))
    )
    within = Window.partitionBy(STORE, "bucket").orderBy("ing_us").rowsBetween(Window.unboundedPreceding, -1)
    arrivals = arrivals.withColumn("prev_in_bucket", F.max("latest_ev").over(within))
    buckets = arrivals.groupBy(STORE, "bucket").agg(F.max("latest_ev").alias("bucket_max"))
    earlier = Window.partitionBy(STORE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(STORE, "bucket", F.max("bucket_max").over(earlier).alias("prev_buckets"))
    seen = arrivals.join(buckets, [STORE, "bucket"], "left").select(
        STORE, "ing_us", F.greatest("prev_in_bucket", "prev_buckets").alias("seen_ev")
    )
    flagged = groups.join(seen, [STORE, "ing_us"], "left")
    ooo = flagged.groupBy(STORE).agg(
        F.sum(F.when(F.col("ev_us") < F.col("seen_ev"), F.col("n")).otherwise(0)).alias("out_of_order_rows")
    )
    totals = bronze.where(F.col(STORE).isNotNull()).groupBy(STORE).agg(F.count(F.lit(1)).alias("total_rows"))
    out = totals.join(ooo, STORE, "left").select(
        STORE, "total_rows", F.coalesce("out_of_order_rows", F.lit(0)).cast("long").alias("out_of_order_rows")
    )
    return out.withColumn("out_of_order_pct", X.pct("out_of_order_rows", "total_rows")).orderBy(
        F.desc("out_of_order_rows"), STORE
    )
