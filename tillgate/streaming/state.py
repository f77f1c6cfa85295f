"""Epoch-versioned tables written from ``foreachBatch``.

Micro-batch ``e`` reads the newest committed version older than ``e`` and
writes version ``e``; a micro-batch replayed after a failure rewrites the same
version from the same input, so every table is updated exactly once per epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillgate.sources import storage

_PREFIX = "epoch="


class EpochTable:
    """A table kept as one committed folder per micro-batch epoch."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType):
        self.spark, self.location, self.schema = spark, location.rstrip("/"), schema

    def _committed(self) -> list[int]:
        out = []
        for name in storage.list_dirs(self.spark, self.location):
            if name.startswith(_PREFIX) and storage.is_committed(self.spark, f"{self.location}/{name}"):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` when given); empty if none."""
        found = [e for e in self._committed() if before is None or e < before]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/{_PREFIX}{found[-1]}")

    def unreferenced(self, keep: int = 2) -> list[str]:
        """Epoch folders older than the newest ``keep`` committed ones."""
        found = self._committed()
        stale = found[:-keep] if keep > 0 else found
        return [f"{self.location}/{_PREFIX}{e}" for e in stale]

    def write(self, df: DataFrame, epoch: int) -> None:
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        typed.write.mode("overwrite").parquet(f"{self.location}/{_PREFIX}{epoch}")


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus all of ``updates``."""
    kept = current.join(updates.select(*keys), _same_keys(current, updates, keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def add_counts(current: DataFrame, delta: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Adds ``delta``'s measures to ``current``'s per key; groups that fall to all zeros go."""
    d = delta.select(*[F.col(k).alias(f"_d_{k}") for k in keys], *[F.col(m).alias(f"_d_{m}") for m in measures])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys]) if keys else F.lit(True)
    j = current.join(d, cond, "full_outer")
    cols = [F.coalesce(F.col(k), F.col(f"_d_{k}")).alias(k) for k in keys]
    for m in measures:
        cols.append((F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col(f"_d_{m}"), F.lit(0))).alias(m))
    out = j.select(*cols)
    nonzero = reduce(lambda a, b: a | b, [F.col(m) != 0 for m in measures])
    return out.where(nonzero)


class BucketedTable:
    """A keyed table stored in key buckets; an epoch rewrites only the buckets it touches.

    Layout: ``<location>/epoch=<e>/bucket=<b>/`` holds bucket ``b`` as written
    by epoch ``e``, and ``<location>/manifest/epoch=<e>/`` maps every bucket to
    the epoch holding its current rows.  A manifest is written last, so readers
    switch to an epoch's buckets all at once, and a replayed epoch rewrites
    the same buckets from the same inputs.  The first epoch sets the bucket count
    (the session's shuffle partitions, at least 16).  The manifest keeps it with the
    rows of each bucket, and once they exceed ``bucket_rows`` on average, the next epoch
    doubles the count and deals all rows anew, so a bucket stays one task's work.
    """

    bucket_rows = 2_000_000

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, keys: list[str]):
        self.spark, self.location, self.schema, self.keys = spark, location.rstrip("/"), schema, keys

    def _manifest(self, before: int | None = None) -> tuple[int, dict[int, int]]:
        manifests = EpochTable(
            self.spark,
            f"{self.location}/manifest",
            T.StructType(
                [
                    T.StructField("bucket", T.IntegerType()),
                    T.StructField("epoch", T.LongType()),
                    T.StructField("buckets", T.IntegerType()),
                    T.StructField("row_count", T.LongType()),
                ]
            ),
        )
        # A manifest has one row per bucket: table metadata, not data.
        rows = manifests.read(before).collect()
        self._rows = {r.bucket: r.row_count or 0 for r in rows}
        if not rows:
            return max(16, int(self.spark.conf.get("spark.sql.shuffle.partitions"))), {}
        return rows[0].buckets, {r.bucket: r.epoch for r in rows}

    def unreferenced(self, keep_manifests: int = 2) -> list[str]:
        """Bucket folders that none of the newest ``keep_manifests`` manifests reads."""
        manifests = storage.list_dirs(self.spark, f"{self.location}/manifest")
        epochs = sorted(int(n[len(_PREFIX):]) for n in manifests if n.startswith(_PREFIX))
        referenced = set()
        for e in epochs[-keep_manifests:]:
            _, manifest = self._manifest(before=e + 1)
            referenced |= {(b, v) for b, v in manifest.items()}
        stale = []
        for name in storage.list_dirs(self.spark, self.location):
            if not name.startswith(_PREFIX):
                continue
            epoch = int(name[len(_PREFIX):])
            for bucket_dir in storage.list_dirs(self.spark, f"{self.location}/{name}"):
                b = int(bucket_dir.split("=", 1)[1])
                if (b, epoch) not in referenced:
                    stale.append(f"{self.location}/{name}/{bucket_dir}")
        return stale

    def bucket_of(self, buckets: int):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(buckets)).cast("int")

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """Current rows (as of the newest manifest older than ``before``), optionally of some buckets."""
        _, manifest = self._manifest(before)
        wanted = manifest if only is None else {b: manifest[b] for b in only if b in manifest}
        paths = [f"{self.location}/epoch={e}/bucket={b}" for b, e in sorted(wanted.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(self, updates: DataFrame, epoch: int, touched: list[int] | None = None) -> None:
        """Replaces the rows of ``updates``' keys and adds new keys, touching only their buckets.

        ``touched``, when the caller already knows it, lists buckets that hold
        every key of ``updates`` (it may list more).
        """
        buckets, manifest = self._manifest(before=epoch)
        counts = self._rows
        if sum(counts.values()) > self.bucket_rows * buckets:
            buckets, manifest, counts, touched = buckets * 2, {}, {}, list(range(buckets * 2))
        if touched is None:
            tagged = updates.withColumn("bucket", self.bucket_of(buckets))
            # The touched bucket numbers are metadata: at most one per bucket.
            touched = sorted(r.bucket for r in tagged.select("bucket").distinct().collect())
        if touched:
            # Without a manifest to carry over, every row is dealt anew.
            prev = self.read(before=epoch, only=touched if manifest else None)
            merged = upsert(prev, updates.select(*prev.columns), self.keys)
            typed = merged.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            out = typed.withColumn("bucket", self.bucket_of(buckets)).repartition("bucket")
            out.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.location}/epoch={epoch}")
            written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())]))
            sizes = written.parquet(f"{self.location}/epoch={epoch}").groupBy("bucket").count().collect()
            counts = {**counts, **{r["bucket"]: r["count"] for r in sizes}}
        manifest.update({b: epoch for b in touched})
        rows = [(b, e, buckets, counts.get(b, 0)) for b, e in sorted(manifest.items())]
        self.spark.createDataFrame(rows, "bucket int, epoch long, buckets int, row_count long").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.location}/manifest/epoch={epoch}")
