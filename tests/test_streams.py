"""Streams end equal to the batch reports, whatever the arrival order and micro-batch split."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, normalize_rows
from tillgate.config import SILVER_COLUMNS
from tillgate.operators.reference_sql import STREAM_SQL
from tillgate.operators.silver import build_silver
from tillgate.sources import storage
from tillgate.sources.tables import read_pos_transactions
from tillgate.streaming import jobs as S
from tillgate.streaming import queries as Q


@pytest.fixture(scope="module")
def shuffled_folder(spark, data_root):
    """pos_transactions of the odd table split into 5 files in a scrambled row order."""
    folder = tempfile.mkdtemp(prefix="tillgate-stream-src-")
    rows = read_pos_transactions(spark, os.path.join(data_root, "odd"))
    scrambled = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(5)))
    for i in range(5):
        part = scrambled.where(F.col("_part") == i).drop("_part").orderBy(F.xxhash64(*rows.columns))
        part.coalesce(1).write.parquet(os.path.join(folder, f"staging{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"staging{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, f"staging{i}", src), os.path.join(folder, f"pos_transactions_{i}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(STREAM_SQL))
def test_stream_matches_batch_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    got = getattr(Q, name)(spark, data_dir)
    cols, want = duck_rows(STREAM_SQL[name], data_dir)
    assert got.columns == cols
    assert normalize_rows(got.collect()) == normalize_rows(want)


def test_silver_upsert_over_many_micro_batches_and_restart(spark, data_root, shuffled_folder):
    ws = storage.new_workspace(spark, "test-stream")
    measures = ["revenue_by_store", "invalid_by_reason"]
    # A first run that sees only two files, as if the job stopped early.
    first = S.bronze_stream(spark, shuffled_folder, "pos_transactions_[01]", files_per_trigger=1)
    S.maintain_silver(spark, first, ws, measures)
    # The restart reads every file; the checkpoint skips the two already processed.
    rest = S.bronze_stream(spark, shuffled_folder, "pos_transactions_[01]", files_per_trigger=1)
    handler = S.maintain_silver(spark, rest, ws, measures)
    assert handler.state.read().count() > 0
    everything = S.bronze_stream(spark, shuffled_folder, "pos_transactions_", files_per_trigger=1)
    handler = S.maintain_silver(spark, everything, storage.new_workspace(spark, "test-stream-all"), measures)
    expected = build_silver(read_pos_transactions(spark, os.path.join(data_root, "odd")))
    cols = [c for c in SILVER_COLUMNS if c != "silver_processed_at"]
    assert normalize_rows(S.current_silver(handler).select(*cols).collect()) == normalize_rows(
        expected.select(*cols).collect()
    )
    got = S.revenue_by_store_view(handler.tables["revenue_by_store"].read()).collect()
    cols, want = duck_rows(STREAM_SQL["stream_revenue_by_store"], os.path.join(data_root, "odd"))
    assert normalize_rows(got) == normalize_rows(want)


def test_bucketed_table_rewrites_only_touched_buckets(spark):
    from tillgate.streaming.state import BucketedTable

    ws = storage.new_workspace(spark, "test-buckets")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = BucketedTable(spark, f"{ws}/t", schema, ["k"])
    first = spark.createDataFrame([(f"key{i}", i) for i in range(500)] + [(None, -1)], "k string, v long")
    table.upsert(first, 0)
    buckets, manifest = table._manifest()
    assert len(manifest) == buckets
    update = spark.createDataFrame([("key7", 70), ("new", 1)], "k string, v long")
    table.upsert(update, 1)
    table.upsert(update, 1)  # a replayed epoch rewrites the same buckets from the same input
    _, after = table._manifest()
    rewritten = [b for b, e in after.items() if e == 1]
    assert 1 <= len(rewritten) <= 2
    rows = {r.k: r.v for r in table.read().collect()}
    assert len(rows) == 502 and rows["key7"] == 70 and rows["new"] == 1 and rows[None] == -1
    table.upsert(spark.createDataFrame([("key7", 71)], schema), 2)
    stale = table.unreferenced(keep_manifests=1)
    assert stale and all("/epoch=0/" in p or "/epoch=1/" in p for p in stale)
    assert not any(p.endswith(f"bucket={b}") and f"/epoch={e}/" in p for b, e in table._manifest()[1].items() for p in stale)


def test_buckets_double_as_the_table_grows(spark):
    from pyspark.sql import types as T

    from tillgate.streaming.state import BucketedTable

    ws = storage.new_workspace(spark, "test-growth")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = BucketedTable(spark, f"{ws}/t", schema, ["k"])
    table.bucket_rows = 10
    first, _ = table._manifest()
    for epoch in range(4):
        rows = spark.range(200 * epoch, 200 * epoch + 250).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(epoch).cast("long").alias("v"))
        table.upsert(rows, epoch, touched=list(range(first)) if epoch < 2 else None)
    buckets, _ = table._manifest()
    assert buckets == 8 * first
    got = {r.k: r.v for r in table.read().collect()}
    assert got == {f"k{i}": min(i // 200, 3) for i in range(850)} and table.read().count() == 850
