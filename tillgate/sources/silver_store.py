"""The Silver table: date-partitioned, versioned by partition, switched by manifest.

Layout: ``<location>/data/v=<n>/transaction_date=<day>/`` holds the days that
version ``n`` wrote, and ``<location>/manifest/v=<n>/`` maps every day of the
table to the version holding it.  A manifest is written only after its data,
so readers, who follow the newest committed manifest, never see a partial
table.  A full rebuild writes every day; a merge rewrites only the days its
new rows land in or leave, and every other day is carried over by reference.
``<location>/changes/v=<n>/`` holds the best row per key of a batch that was added
without rewriting any day.  Readers put the changes newer than the manifest on top of
the days, and the next merge moves them all into the days at once.
Inside a day, files are sorted by store_id and is_valid, so Parquet statistics
let store and validity filters skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillgate.config import BRONZE_COLUMNS, DEFAULT_CONFIG, SILVER_COLUMNS, SILVER_SCHEMA, QualityConfig
from tillgate.functions import exprs as X
from tillgate.operators.silver import enrich, keep_latest, newest
from tillgate.sources import storage

_V = "v="
_DAY = "transaction_date="
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST = T.StructType([T.StructField("day_dir", T.StringType()), T.StructField("version", T.LongType())])
# Survivor order fields that Silver keeps as delivered; two rows from different
# batches never tie on them.
_STORED_ORDER = ["ingestion_time", "source_batch", "transaction_time", "store_id", "product_id"]

#: Rows of a date that one task writes, about.
PART_ROWS = 1 << 20


def versions(spark: SparkSession, location: str) -> list[int]:
    """Committed Silver versions, oldest first."""
    base = f"{location.rstrip('/')}/manifest"
    found = []
    for name in storage.list_dirs(spark, base):
        if name.startswith(_V) and storage.is_committed(spark, f"{base}/{name}"):
            found.append(int(name[len(_V):]))
    return sorted(found)


def version_path(location: str, version: int) -> str:
    """Folder of the days written by ``version``."""
    return f"{location.rstrip('/')}/data/{_V}{version:06d}"


def _changes_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/changes/{_V}{version:06d}"


def _manifest_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/manifest/{_V}{version:06d}"


def _manifest(spark: SparkSession, location: str, version: int | None = None) -> dict[str, int]:
    found = versions(spark, location)
    if version is None:
        if not found:
            return {}
        version = found[-1]
    # One row per day of the table: metadata, not data.
    rows = spark.read.schema(_MANIFEST).parquet(_manifest_path(location, version)).collect()
    return {r.day_dir: r.version for r in rows}


def _numbers(spark: SparkSession, location: str, kind: str) -> list[int]:
    names = storage.list_dirs(spark, f"{location.rstrip('/')}/{kind}")
    return [int(n[len(_V):]) for n in names if n.startswith(_V)]


def next_version(spark: SparkSession, location: str) -> int:
    """The number for the next write; every folder, finished or not, has used up its own."""
    return 1 + max((n for kind in ("data", "manifest", "changes") for n in _numbers(spark, location, kind)), default=0)


def pending_changes(spark: SparkSession, location: str) -> list[int]:
    """Versions whose changes are not yet part of the day folders, oldest first."""
    last = max(versions(spark, location), default=0)
    newer = sorted(n for n in _numbers(spark, location, "changes") if n > last)
    return [n for n in newer if storage.is_committed(spark, _changes_path(location, n))]


def day_dir(ts) -> F.Column:
    """Name of the date folder a row's sale time falls in."""
    day = X.utc_date(ts).cast("string")
    return F.concat(F.lit(_DAY), F.coalesce(day, F.lit(_NULL_DAY)))


def layout(silver: DataFrame, cluster_by=("store_id", "is_valid")) -> DataFrame:
    """Brings each date's rows together and sorts each file by (date, *cluster_by).

    Adaptive execution splits a busy day over several tasks and joins quiet ones, going by
    the sizes of the shuffled rows, so nothing has to be computed twice to find them.
    """
    dated = silver.withColumn("transaction_date", X.utc_date("transaction_time"))
    return dated.hint("rebalance", "transaction_date").sortWithinPartitions("transaction_date", *cluster_by)


def _write_days(spark: SparkSession, silver: DataFrame, location: str, version: int, keep: dict[str, int]) -> None:
    _write_laid_out(spark, layout(silver.select(*SILVER_COLUMNS)), location, version, keep)


def _write_laid_out(spark: SparkSession, silver: DataFrame, location: str, version: int, keep: dict[str, int]) -> None:
    path = version_path(location, version)
    silver.write.mode("overwrite").partitionBy("transaction_date").parquet(path)
    written = {d: version for d in storage.list_dirs(spark, path) if d.startswith(_DAY)}
    manifest = {**keep, **written}
    rows = [(d, v) for d, v in sorted(manifest.items())]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("overwrite").parquet(
        _manifest_path(location, version)
    )


def replace_silver(spark: SparkSession, silver: DataFrame, location: str) -> int:
    """Writes ``silver`` in full as the next version and returns its number."""
    version = next_version(spark, location)
    _write_days(spark, silver, location, version, keep={})
    return version


def latest_by_day(spark: SparkSession, bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest version of every sale, with its ``transaction_date`` and each date's rows together.

    Nearly all sales have versions of one date only, which meet where that date is
    written, so whole rows are moved once.  The few sales with versions of several dates,
    found by hashes of their keys, are reduced to their latest version before.
    """
    key, day = config.key, X.utc_date(config.event_time)
    rows = bronze.select(*BRONZE_COLUMNS, F.xxhash64(key).alias("_sale"), day.alias("transaction_date"))
    number = F.coalesce(F.unix_date("transaction_date"), F.lit(-(1 << 31)))
    dates = rows.groupBy("_sale").agg(F.min(number).alias("a"), F.max(number).alias("b")).where("a < b")
    path = storage.new_workspace(spark, "moved-sales")
    dates.select("_sale").write.parquet(path)
    moved = spark.read.schema("_sale long").parquet(path)
    busiest = rows.groupBy("transaction_date").count().agg(F.max("count")).first()[0] or 0
    latest = newest(rows.join(moved, "_sale", "left_semi"), [key], config.version_order)
    versions = rows.join(moved, "_sale", "left_anti").unionByName(latest.select(*rows.columns))
    place = ["transaction_date", "_part"]
    parts = F.pmod("_sale", F.lit(busiest // PART_ROWS + 1)).alias("_part")
    together = versions.select(*BRONZE_COLUMNS, "transaction_date", parts).repartition(*place)
    return newest(together, [*place, key], config.version_order).drop("_part")


def rebuild_silver(
    spark: SparkSession, bronze: DataFrame, location: str, config: QualityConfig = DEFAULT_CONFIG, processed_at=None
) -> int:
    """Writes Silver over all of ``bronze`` as the next version and returns its number."""
    version = next_version(spark, location)
    silver = enrich(latest_by_day(spark, bronze, config), config, processed_at, keep=["transaction_date"])
    silver = silver.sortWithinPartitions("transaction_date", "store_id", "is_valid")
    _write_laid_out(spark, silver, location, version, keep={})
    return version


def read_silver(
    spark: SparkSession,
    location: str,
    version: int | None = None,
    days: list[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Silver at ``version``, a manifest's number (default: the newest state, pending changes included).

    ``days`` (folder names) or an inclusive ``start``..``end`` range of sale
    dates limit the read to those day folders, so nothing else is listed or
    scanned.  Rows without a sale time are only read when no range is given.
    """
    pending = pending_changes(spark, location) if version is None else []
    if pending:
        # A change may move a sale to another day, so days are chosen afterwards.
        last = max(versions(spark, location), default=None)
        stored = read_silver(spark, location, last) if last else spark.createDataFrame([], SILVER_SCHEMA)
        silver = newest(stored.unionByName(_changes(spark, location, pending)), [DEFAULT_CONFIG.key], _STORED_ORDER)
        day = X.utc_date("transaction_time")
        silver = silver if days is None else silver.where(day_dir("transaction_time").isin(days))
        silver = silver if start is None else silver.where(day >= F.lit(start).cast("date"))
        return silver if end is None else silver.where(day <= F.lit(end).cast("date"))
    manifest = _manifest(spark, location, version)
    if days is not None:
        manifest = {d: v for d, v in manifest.items() if d in set(days)}
    if start is not None or end is not None:
        lo, hi = str(start) if start is not None else "0000-00-00", str(end) if end is not None else "9999-99-99"
        manifest = {
            d: v for d, v in manifest.items() if d != _DAY + _NULL_DAY and lo <= d[len(_DAY):] <= hi
        }
    paths = [f"{version_path(location, v)}/{d}" for d, v in sorted(manifest.items())]
    if not paths:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(*paths).select(*SILVER_COLUMNS)


def _changes(spark: SparkSession, location: str, numbers: list[int]) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(*[_changes_path(location, n) for n in numbers])


def add_changes(spark: SparkSession, incoming: DataFrame, location: str, version: int | None = None) -> int:
    """Upserts Silver rows, one per key, into stored Silver at the cost of these rows alone.

    Readers keep the better one of a key's changed row and its stored one.  ``version``
    spares the look at the store when it is known.
    """
    version = version or next_version(spark, location)
    incoming.write.mode("overwrite").parquet(_changes_path(location, version))
    return version


def merge_changes(spark: SparkSession, location: str, config: QualityConfig = DEFAULT_CONFIG) -> int:
    """Moves all pending changes into the days that they touch; returns the newest version.

    Existing matches are found by one scan of Silver's key, day and order columns,
    joined to the changes' best row per key (the small side), and noted beside the changes.
    A key takes the changed row when that beats its current one; new keys are inserted;
    all other rows keep their values and processing time.
    """
    pending, known = pending_changes(spark, location), versions(spark, location)
    if not pending:
        return max(known, default=0)
    key, last, version = config.key, max(known, default=None), next_version(spark, location)
    prev = _manifest(spark, location, last)
    incoming = _changes(spark, location, pending)
    if len(pending) > 1:
        incoming = newest(incoming, [key], _STORED_ORDER)
    outcomes = incoming.select("*", F.lit(None).cast("string").alias("_left"))
    if prev:
        inc = incoming.select(F.col(key).alias("_nk"), F.struct(*_STORED_ORDER).alias("_no"))
        cur = read_silver(spark, location, last).select(
            F.col(key).alias("_k"), F.struct(*_STORED_ORDER).alias("_o"), day_dir("transaction_time").alias("_left")
        )
        matched = cur.join(inc, cur["_k"].eqNullSafe(inc["_nk"])).select("_nk", "_left", (F.col("_no") > F.col("_o")).alias("_beats"))
        outcomes = incoming.join(matched, incoming[key].eqNullSafe(matched["_nk"]), "left")
        outcomes = outcomes.where("_beats is null or _beats").select(*SILVER_COLUMNS, "_left")
    noted = f"{location.rstrip('/')}/merged/{_V}{version:06d}"
    outcomes.write.mode("overwrite").parquet(noted)
    winners = spark.read.schema(outcomes.schema).parquet(noted)
    # The touched day folders are metadata: at most one per calendar day.
    days = winners.select(F.explode(F.array(day_dir("transaction_time"), "_left")).alias("d")).where("d is not null")
    touched = {r.d for r in days.distinct().collect()}
    changed = winners.select(*SILVER_COLUMNS)
    if touched & prev.keys():
        kept = read_silver(spark, location, last, days=sorted(touched))
        replaced = winners.where("_left is not null").select(F.col(key).alias("_nk"))
        changed = kept.join(replaced, kept[key].eqNullSafe(replaced["_nk"]), "left_anti").unionByName(changed)
    _write_days(spark, changed, location, version, keep={d: v for d, v in prev.items() if d not in touched})
    return version


def merge_into_store(
    spark: SparkSession,
    batch_rows: DataFrame,
    location: str,
    config: QualityConfig = DEFAULT_CONFIG,
    processed_at=None,
) -> int:
    """Upserts one batch into stored Silver by key, rewriting only the days it changes; returns the new version."""
    add_changes(spark, enrich(keep_latest(batch_rows.select(*BRONZE_COLUMNS), config), config, processed_at), location)
    return merge_changes(spark, location, config)


def withdraw_from_store(
    spark: SparkSession,
    bronze: DataFrame,
    batch: str,
    location: str,
    config: QualityConfig = DEFAULT_CONFIG,
    processed_at=None,
) -> int:
    """Takes ``batch`` out of stored Silver, rewriting only the days it changes.

    A key whose row came from the batch falls back to its best row of the other
    batches in ``bronze``, or leaves Silver without one.  All other rows keep their
    values and processing time.  Returns the newest version, which is the present one
    when Silver holds nothing of the batch.
    """
    merge_changes(spark, location, config)
    key = config.key
    recalled = F.col("source_batch").eqNullSafe(F.lit(batch))
    gone = read_silver(spark, location).where(recalled)
    keys = gone.select(F.col(key).alias("_k"))
    others = bronze.select(*BRONZE_COLUMNS).where(~recalled)
    others = others.join(keys, others[key].eqNullSafe(keys["_k"]), "left_semi")
    fallback = enrich(keep_latest(others, config), config, processed_at)
    days = gone.select(day_dir("transaction_time").alias("d")).unionByName(
        fallback.select(day_dir("transaction_time").alias("d"))
    )
    # The touched day folders are metadata: at most one per calendar day.
    touched = {r.d for r in days.distinct().collect()}
    if not touched:
        return versions(spark, location)[-1]
    version, prev = next_version(spark, location), _manifest(spark, location)
    kept = read_silver(spark, location, days=sorted(touched)).where(~recalled)
    keep = {d: v for d, v in prev.items() if d not in touched}
    _write_days(spark, kept.unionByName(fallback), location, version, keep=keep)
    return version


def unreferenced_versions(spark: SparkSession, location: str, keep_manifests: int = 2) -> list[str]:
    """Folders of days and merged changes that none of the newest ``keep_manifests`` manifests reads.

    Readers that started before the newest manifests may still use older
    folders, so keep enough manifests to cover the longest read.  The folders
    listed can then be removed by whoever runs the storage.
    """
    found = versions(spark, location)
    referenced = set()
    for version in found[-keep_manifests:]:
        referenced |= set(_manifest(spark, location, version).values())
    oldest = min(found[-keep_manifests:], default=0)
    merged = [_changes_path(location, n) for n in sorted(_numbers(spark, location, "changes")) if n < oldest]
    merged += [f"{location.rstrip('/')}/merged/{_V}{n:06d}" for n in sorted(_numbers(spark, location, "merged")) if n <= oldest]
    return [version_path(location, n) for n in sorted(_numbers(spark, location, "data")) if n not in referenced] + merged


def write_report(report: DataFrame, location: str, name: str) -> str:
    """Stores a report as a Parquet table under ``location/name``, in as many files as it needs."""
    path = f"{location.rstrip('/')}/{name}"
    report.write.mode("overwrite").parquet(path)
    return path
