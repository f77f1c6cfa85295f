"""Plan and layout checks: shuffles, pruning, no Python in the hot path, reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import normalize_rows
from tillgate.operators.silver import build_silver
from tillgate.plans import cycle
from tillgate.sources import storage
from tillgate.sources.tables import read_pos_transactions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rebuild_is_one_shuffle_and_all_jvm(spark, sf001):
    silver = build_silver(read_pos_transactions(spark, sf001))
    text = plan_text(silver)
    assert text.count("Exchange") == 1
    assert "Python" not in text and "ArrowEval" not in text


def test_rebuild_moves_only_sales_of_several_dates_by_key(spark, capsys):
    from datetime import datetime as at

    from tillgate.config import BRONZE_SCHEMA, SILVER_COLUMNS
    from tillgate.sources import silver_store as S

    days = [at(2024, 3, d) for d in (1, 2, 3)]
    keys = [("once", days[:1]), ("moved", days), ("dated", [None, days[1]]), ("undated", [days[1], None]), (None, [*days, None]), ("same", days[:1] * 3)]
    rows = [(k, "s", "p", str(i), "1.5", t, at(2024, 3, 5, i), f"b{i}") for k, times in keys for i, t in enumerate(times, 1)]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    location = f"{storage.new_workspace(spark, 'test-dates')}/silver"
    got = S.read_silver(spark, location, S.rebuild_silver(spark, bronze, location))
    values = [c for c in SILVER_COLUMNS if c != "silver_processed_at"]
    assert normalize_rows(got.select(*values).collect()) == normalize_rows(build_silver(bronze).select(*values).collect())
    S.latest_by_day(spark, bronze).explain("formatted")
    parts = [p for p in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in p and "product_id" in p]
    # One for all rows, by date, and one for the sales found to have several dates.
    assert len(parts) == 2 and sum("hashpartitioning(transaction_date" in p for p in parts) == 1


def test_silver_files_are_sorted_within_each_date(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    from tillgate.sources import silver_store as S

    ws = storage.new_workspace(spark, "test-layout")
    version = S.replace_silver(spark, build_silver(read_pos_transactions(spark, sf001)), f"{ws}/silver")
    files = glob.glob(f"{S.version_path(f'{ws}/silver', version)}/transaction_date=*/*.parquet")
    assert files
    for path in files:
        t = pq.ParquetFile(path).read(columns=["store_id", "is_valid"]).to_pylist()
        keys = [((r["store_id"] is not None), r["store_id"] or "", r["is_valid"]) for r in t]
        assert keys == sorted(keys)


def test_cycle_matches_sql(spark, data_root):
    from tests.conftest import duck_rows
    from tillgate.plans.reference_sql import RUN_QUALITY_CYCLE_SQL

    for scale in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, scale)
        got = cycle.run_quality_cycle(spark, data_dir)
        cols, want = duck_rows(RUN_QUALITY_CYCLE_SQL, data_dir)
        assert got.columns == cols
        assert normalize_rows(got.collect()) == normalize_rows(want)


def test_store_merge_equals_rebuild_and_keeps_untouched_days(spark, sf001):
    import datetime as dt

    from tillgate.config import SILVER_COLUMNS
    from tillgate.sources import silver_store as S

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    bronze = read_pos_transactions(spark, sf001)
    last = bronze.agg(F.max("source_batch")).first()[0]
    ws = storage.new_workspace(spark, "test-merge")
    loc = f"{ws}/silver"
    S.replace_silver(spark, build_silver(bronze.where(~F.col("source_batch").eqNullSafe(last)), processed_at=t0), loc)
    before = S._manifest(spark, loc)
    S.merge_into_store(spark, bronze.where(F.col("source_batch") == last), loc, processed_at=t1)
    after = S._manifest(spark, loc)
    merged = S.read_silver(spark, loc)
    cols = [c for c in SILVER_COLUMNS if c != "silver_processed_at"]
    assert normalize_rows(merged.select(*cols).collect()) == normalize_rows(build_silver(bronze).select(*cols).collect())
    stamps = {r.source_batch == last: r.silver_processed_at for r in merged.select("source_batch", "silver_processed_at").distinct().collect()}
    assert stamps[False] == t0 and stamps[True] == t1
    carried = [d for d in before if after.get(d) == before[d]]
    assert carried, "days the batch does not touch keep their earlier files"


def test_silver_date_range_and_unreferenced_versions(spark, sf001):
    from tillgate.sources import silver_store as S

    ws = storage.new_workspace(spark, "test-silver-range")
    loc = f"{ws}/silver"
    silver = build_silver(read_pos_transactions(spark, sf001))
    S.replace_silver(spark, silver, loc)
    S.replace_silver(spark, silver, loc)
    S.replace_silver(spark, silver, loc)
    week = S.read_silver(spark, loc, start="2024-03-10", end="2024-03-16")
    expected = silver.where(F.to_date("transaction_time").between("2024-03-10", "2024-03-16"))
    assert week.count() == expected.count() > 0
    assert S.unreferenced_versions(spark, loc, keep_manifests=2) == [S.version_path(loc, 1)]
