"""Extreme values, folder datasets and interrupted loads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tillgate.config import BRONZE_SCHEMA, CSV_HEADER
from tillgate.functions import exprs as X
from tillgate.operators import models as ML
from tillgate.operators import monitor as M
from tillgate.operators.silver import build_silver
from tillgate.plans import jobs
from tillgate.sources import storage
from tillgate.streaming import queries as streams

UTC = dt.timezone.utc
SOLD, LANDED = dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC), dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)


def lines_of(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate([CSV_HEADER, *lines])]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def sale(key, product="PRD-1"):
    return f"{key},STR-1,{product},1,2.5,2024-03-01 09:00:00,2024-03-01 10:00:00,x"


def test_huge_amount_counts_as_revenue(spark):
    rows = [(f"k{i}", "STR-1", "PRD-1", "1", p, SOLD, LANDED, "b") for i, p in enumerate(["9e30", "2.5"])]
    got = M.revenue_by_store(build_silver(spark.createDataFrame(rows, BRONZE_SCHEMA))).first()
    assert got.total_revenue == 9e30 and got.valid_transaction_count == 2


def test_far_dates_keep_their_day(spark):
    times = ["9999-12-31 23:59:59.999999", "2400-01-01 23:59:59.999999", "1969-12-31 23:59:59.999999"]
    df = spark.createDataFrame([(t,) for t in times], "t string").withColumn("ts", F.to_timestamp("t"))
    got = df.select("t", X.utc_date("ts").cast("string").alias("d"), X.utc_hour("ts").alias("h")).collect()
    assert all(r.d == r.t[:10] and r.h == 23 for r in got)


def test_price_error_shows_in_a_product_with_five_rows(spark):
    prices = {"PRD-1": ["10", "10.5", "9.8", "10.2", "1000"], "PRD-2": ["5", "5.1", "4.9"] * 20}
    rows = [(f"{p}{i}", "STR-1", p, "1", v, SOLD, LANDED, "b") for p, vs in prices.items() for i, v in enumerate(vs)]
    flags = ML.price_anomaly_flags(spark.createDataFrame(rows, BRONZE_SCHEMA)).where("is_price_anomaly").collect()
    assert [(r.product_id, r.unit_price) for r in flags] == [("PRD-1", 1000.0)]


def test_streams_read_folder_datasets(spark, sf0001):
    folder = storage.new_workspace(spark, "folder-tables")
    for table in ("pos_transactions", "batch_lines"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for stream, batch in ((streams.stream_duplicate_keys, jobs.duplicate_keys), (streams.stream_revenue_by_store, jobs.revenue_by_store)):
        want = batch(spark, folder).drop("batches").collect()
        assert want and sorted(map(str, stream(spark, folder).drop("batches").collect())) == sorted(map(str, want))
