"""Streaming jobs over Bronze rows and delivered batch files.

Rows may arrive in any order and in any split into micro-batches, and none is
dropped for arriving late: no watermark is set, because a watermark would
discard exactly the late rows the pipeline exists to flag.

The Silver upsert keeps each key's survivor in Spark's state store with a
streaming ``max`` over the survivor struct (update mode), so only keys touched
by a micro-batch are emitted.  ``foreachBatch`` then compares them with the
materialized Silver rows, writes the new Silver version, and adds each changed
key's new row to the report tables while withdrawing its old one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillgate.config import BRONZE_COLUMNS, BRONZE_SCHEMA, DEFAULT_CONFIG, QualityConfig
from tillgate.functions import exprs as X
from tillgate.operators.profile import _bad_numbers, batch_profile_from_groups, with_batch_shares
from tillgate.operators.silver import enrich
from tillgate.sources import bronze as B
from tillgate.sources.batch_files import read_batch_files
from tillgate.streaming.state import BucketedTable, EpochTable, add_counts

KEY = "transaction_id"

# What Spark tells about files that it reads whole; the content is never asked for here.
_FILES = "path string, modificationTime timestamp, length long, content binary"


def bronze_stream(spark: SparkSession, folder: str, table: str = "pos_transactions", files_per_trigger: int | None = None):
    """Bronze rows arriving as Parquet files or datasets named ``<table>*.parquet`` in ``folder``."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler, mode: str = "update") -> None:
    """Processes everything available now, then stops; progress is saved in ``checkpoint``."""
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# Silver upsert and reports that follow it ----------------------------------------------

@dataclass
class Measure:
    """A report kept as additive counts per group of Silver rows."""

    name: str
    groups: dict  # output column -> expression over a Silver row
    counts: dict  # output column -> expression to sum (0/1 flags, exact amounts)
    floats: dict = field(default_factory=dict)  # the same for amounts too large to be exact
    keys: list = field(init=False)

    def __post_init__(self):
        self.keys = list(self.groups)

    @property
    def measures(self) -> list:
        return [*self.counts, *self.floats]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(k, T.StringType(), True) for k in self.keys]
            + [T.StructField(m, T.DecimalType(38, 10), True) for m in self.counts]
            + [T.StructField(m, T.DoubleType(), True) for m in self.floats]
        )

    def delta(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(F.col("_sign") * expr.cast("decimal(38,10)")).alias(m) for m, expr in self.counts.items()]
        sums += [F.sum(F.col("_sign") * expr).alias(m) for m, expr in self.floats.items()]
        grouped = rows.groupBy(*[e.cast("string").alias(k) for k, e in self.groups.items()]) if self.groups else rows
        return grouped.agg(*sums)


def _flag(c) -> F.Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def measure(name: str) -> Measure:
    """The additive counts behind one maintained report."""
    return _measures()[name]


def _measures() -> dict:
    exact, large = X.money_parts("total_amount")
    return {
        "late_rate_by_store": Measure(
            "late_rate_by_store",
            {"store_id": F.col("store_id")},
            {"total_rows": F.lit(1), "late_rows": _flag(F.col("is_late"))},
        ),
        "invalid_by_reason": Measure(
            "invalid_by_reason",
            {"invalid_reason": F.col("invalid_reason")},
            {"rows": F.lit(1)},
        ),
        "revenue_by_store": Measure(
            "revenue_by_store",
            {"store_id": F.col("store_id")},
            {
                "valid_rows": _flag(F.col("is_valid")),
                "revenue": F.when(F.col("is_valid"), F.coalesce(exact, F.lit(0))).otherwise(F.lit(0)),
                "large_rows": _flag(F.col("is_valid") & large.isNotNull()),
            },
            {"large_revenue": F.when(F.col("is_valid"), F.coalesce(large, F.lit(0.0))).otherwise(F.lit(0.0))},
        ),
        "freshness_distribution": Measure(
            "freshness_distribution",
            {"freshness_bucket": X.freshness_bucket("freshness_minutes")},
            {"row_count": F.lit(1)},
        ),
    }


class SilverUpsert:
    """foreachBatch handler keeping Silver and its report tables current."""

    def __init__(self, spark: SparkSession, workspace: str, measures: list[str], config: QualityConfig = DEFAULT_CONFIG):
        self.spark, self.config = spark, config
        self.state = BucketedTable(spark, f"{workspace}/silver_rows", BRONZE_SCHEMA, [KEY])
        self.tables = {m: EpochTable(spark, f"{workspace}/{m}", measure(m).schema()) for m in measures}

    def __call__(self, touched: DataFrame, epoch: int) -> None:
        new = touched.select(*BRONZE_COLUMNS).cache()
        buckets, _ = self.state._manifest(before=epoch)
        hit = sorted(r.b for r in new.select(self.state.bucket_of(buckets).alias("b")).distinct().collect())
        prev = self.state.read(before=epoch, only=hit)
        old = prev.select(*[F.col(c).alias(f"_o_{c}") for c in BRONZE_COLUMNS], F.lit(True).alias("_o_present"))
        j = new.join(old, new[KEY].eqNullSafe(old[f"_o_{KEY}"]), "left")
        order = list(self.config.version_order)
        same = F.struct(*[F.col(c) for c in order]).eqNullSafe(F.struct(*[F.col(f"_o_{c}") for c in order]))
        changed = j.where(F.col("_o_present").isNull() | ~same).cache()
        added = changed.select(*BRONZE_COLUMNS)
        removed = changed.where(F.col("_o_present")).select(*[F.col(f"_o_{c}").alias(c) for c in BRONZE_COLUMNS])
        self.state.upsert(added, epoch, touched=hit)
        signed = enrich(added, self.config).withColumn("_sign", F.lit(1)).unionByName(
            enrich(removed, self.config).withColumn("_sign", F.lit(-1))
        )
        for name, table in self.tables.items():
            m = measure(name)
            table.write(add_counts(table.read(before=epoch), m.delta(signed), m.keys, m.measures), epoch)
        changed.unpersist()
        new.unpersist()


def _survivors(rows: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    order = list(config.version_order)
    return rows.groupBy(KEY).agg(F.max(X.survivor_key(order)).alias("_v")).select(KEY, "_v.*")


def maintain_silver(spark: SparkSession, rows: DataFrame, workspace: str, measures: list[str]) -> SilverUpsert:
    """Runs the Silver upsert stream over ``rows`` until caught up."""
    handler = SilverUpsert(spark, workspace, measures)
    run_until_caught_up(_survivors(rows), f"{workspace}/_checkpoint", handler)
    return handler


def current_silver(handler: SilverUpsert, processed_at=None) -> DataFrame:
    return enrich(handler.state.read(), handler.config, processed_at)


def late_rate_by_store_view(table: DataFrame) -> DataFrame:
    return table.select(
        "store_id",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("late_rows").cast("long").alias("late_rows"),
        X.pct(F.col("late_rows").cast("long"), F.col("total_rows").cast("long")).alias("late_percentage"),
    ).orderBy(F.desc("late_percentage"), "store_id")


def invalid_by_reason_view(table: DataFrame) -> DataFrame:
    total = table.agg(F.sum("rows").cast("long")).scalar()
    return (
        table.where(F.col("invalid_reason").isNotNull())
        .select(
            "invalid_reason",
            F.col("rows").cast("long").alias("invalid_record_count"),
            X.pct(F.col("rows").cast("long"), total).alias("invalid_percentage"),
        )
        .orderBy(F.desc("invalid_record_count"), "invalid_reason")
    )


def revenue_by_store_view(table: DataFrame) -> DataFrame:
    return (
        table.where(F.col("valid_rows") > 0)
        .select(
            "store_id",
            # Without large amounts, what is left of their sum is a rounding error.
            X.money_total(F.col("revenue"), F.when(F.col("large_rows") > 0, F.col("large_revenue"))).alias("total_revenue"),
            F.col("valid_rows").cast("long").alias("valid_transaction_count"),
        )
        .orderBy(F.desc("total_revenue"), "store_id")
    )


def freshness_distribution_view(table: DataFrame) -> DataFrame:
    return table.select("freshness_bucket", F.col("row_count").cast("long").alias("row_count")).orderBy(
        F.desc("row_count"), "freshness_bucket"
    )


VIEWS = {
    "late_rate_by_store": late_rate_by_store_view,
    "invalid_by_reason": invalid_by_reason_view,
    "revenue_by_store": revenue_by_store_view,
    "freshness_distribution": freshness_distribution_view,
}


def stream_report(spark: SparkSession, rows: DataFrame, workspace: str, name: str) -> DataFrame:
    """Maintains one Silver report over a stream of Bronze rows; returns its current value."""
    handler = maintain_silver(spark, rows, workspace, [name])
    return VIEWS[name](handler.tables[name].read())


# Reports over Bronze, which only grows ---------------------------------------------------

class KeyedUpsert:
    """foreachBatch handler replacing the rows of the keys a micro-batch updated."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, keys: list[str]):
        self.table, self.keys = BucketedTable(spark, location, schema, keys), keys

    def __call__(self, updated: DataFrame, epoch: int) -> None:
        self.table.upsert(updated, epoch)


def duplicate_key_counts(spark: SparkSession, rows: DataFrame, workspace: str) -> DataFrame:
    """Per id, rows so far and the batches they came in, kept by a streaming aggregate."""
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("duplicate_count"), F.collect_set("source_batch").alias("batches")
    )
    schema = T.StructType(
        [
            T.StructField(KEY, T.StringType()),
            T.StructField("duplicate_count", T.LongType()),
            T.StructField("batches", T.ArrayType(T.StringType())),
        ]
    )
    handler = KeyedUpsert(spark, f"{workspace}/key_counts", schema, [KEY])
    run_until_caught_up(agg, f"{workspace}/_checkpoint", handler)
    t = handler.table.read()
    return (
        t.where(F.col("duplicate_count") > 1)
        .select(
            KEY,
            "duplicate_count",
            F.when(F.size("batches") > 0, F.array_join(F.sort_array("batches"), ", ")).alias("batches_present"),
        )
        .orderBy(F.desc("duplicate_count"), KEY)
    )


def hourly_store_volume(spark: SparkSession, rows: DataFrame, workspace: str, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and late rows per store in tumbling event-time hours, never closed."""
    late = X.lag_minutes(config.event_time, config.ingest_time) > config.late_minutes
    agg = (
        rows.where(F.col(config.event_time).isNotNull())
        .groupBy(F.window(config.event_time, "1 hour").getField("start").alias("window_start"), "store_id")
        .agg(F.count(F.lit(1)).alias("row_count"), X.count_when(late).alias("late_rows"))
    )
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("late_rows", T.LongType()),
        ]
    )
    handler = KeyedUpsert(spark, f"{workspace}/hourly", schema, ["window_start", "store_id"])
    run_until_caught_up(agg, f"{workspace}/_checkpoint", handler)
    return handler.table.read().orderBy("window_start", "store_id")


def batch_quality_counts(spark: SparkSession, rows: DataFrame, workspace: str, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-batch quality counts; an id's duplicate status is revised as repeats arrive."""
    bad_q, bad_p = _bad_numbers(config)
    bad = X.is_blank("product_id") | bad_q | bad_p
    late = X.lag_minutes(config.event_time, config.ingest_time) > config.late_minutes
    agg = rows.groupBy("source_batch", KEY).agg(
        F.count(F.lit(1)).alias("n"), X.count_when(bad).alias("bad"), X.count_when(late).alias("late")
    )
    schema = T.StructType(
        [T.StructField("source_batch", T.StringType()), T.StructField(KEY, T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ("n", "bad", "late")]
    )
    handler = KeyedUpsert(spark, f"{workspace}/batch_keys", schema, ["source_batch", KEY])
    run_until_caught_up(agg, f"{workspace}/_checkpoint", handler)
    return with_batch_shares(batch_profile_from_groups(handler.table.read()))


def store_silences(
    spark: SparkSession, rows: DataFrame, workspace: str, hours: int = 24, config: QualityConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Times of more than ``hours`` in which a store delivered nothing, also those that still last.

    Time is cut into slots of ``hours``, and only a store's first and last delivery in
    each are kept: no such silence fits between two deliveries of one slot.  A row that
    arrives late just widens its slot, which can shorten, split or end a silence.
    """
    time, length = config.ingest_time, hours * X.MICROS_PER_HOUR
    store = F.upper(X.trimmed("store_id"))
    agg = (
        rows.where(F.col(time).isNotNull() & ~X.is_blank("store_id"))
        .groupBy(store.alias("store_id"), X.floor_div(F.unix_micros(time), length).alias("slot"))
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    schema = T.StructType(
        [
            T.StructField("store_id", T.StringType()),
            T.StructField("slot", T.LongType()),
            T.StructField("first", T.TimestampType()),
            T.StructField("last", T.TimestampType()),
        ]
    )
    handler = KeyedUpsert(spark, f"{workspace}/deliveries", schema, ["store_id", "slot"])
    run_until_caught_up(agg, f"{workspace}/_checkpoint", handler)
    slots = handler.table.read()
    following = F.lead("first").over(Window.partitionBy("store_id").orderBy("slot"))
    gaps = slots.withColumn("silent_until", following).withColumn("_end", F.coalesce("silent_until", slots.agg(F.max("last")).scalar()))
    silent = F.unix_micros("_end") - F.unix_micros("last")
    return gaps.where(silent > length).select(
        "store_id", F.col("last").alias("silent_from"), "silent_until", X.lag_minutes("last", "_end").alias("silent_minutes")
    )


# Landing delivered files -------------------------------------------------------------------

def csv_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered CSV files arriving in ``landing_dir``, as one ``path`` each.

    Only the names stream, so that a micro-batch holds whole files without reading any
    in one piece; ``land_files_stream`` has its tasks share what is in them.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir).select("path")


def land_files_stream(spark: SparkSession, lines: DataFrame, workspace: str) -> DataFrame:
    """Appends each arriving accepted file to Bronze once; rejected files are recorded.

    ``lines`` streams either the lines of delivered files or their paths.  Each micro-batch holds whole files.  The load log makes a replayed
    micro-batch skip files it already committed, and the stream checkpoint
    makes a restart continue with the files not yet seen.
    """
    bronze, log = f"{workspace}/bronze", f"{workspace}/load_log"

    def handler(batch: DataFrame, epoch: int) -> None:
        if batch.columns == ["path"]:
            # One name per delivered file.
            paths = [r.path for r in batch.collect()]
            if not paths:
                return
            batch = read_batch_files(spark, paths)
        B.load_batch_files(spark, batch, bronze, log, skip_committed=True)

    run_until_caught_up(lines, f"{workspace}/_checkpoint", handler, mode="append")
    return B.read_bronze(spark, bronze, log)
