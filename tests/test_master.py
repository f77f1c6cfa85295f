"""Sales set against master data, and large history files, checked with SQL and made-up rows."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck_rows, normalize_rows
from tillgate.operators.master import misspelt_ids
from tillgate.operators.reference_sql import SALES_MART_SQL, UNLISTED_IDS_SQL
from tillgate.plans import master
from tillgate.sources.storage import new_workspace

TABLES = ("pos_transactions", "store_master", "product_master")


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_unlisted_ids_match_sql(spark, data_dir):
    found = master.unlisted_ids(spark, data_dir)
    columns, want = duck_rows(UNLISTED_IDS_SQL, data_dir, TABLES)
    assert found.columns == columns
    assert want and normalize_rows(found.collect()) == normalize_rows(want)


def test_sales_mart_matches_sql_and_is_replaced(spark, data_dir):
    location = new_workspace(spark, "mart-test")
    master.publish_sales_mart(spark, data_dir, location)
    found = master.publish_sales_mart(spark, data_dir, location)
    columns, want = duck_rows(SALES_MART_SQL, data_dir, TABLES)
    assert found.columns == columns
    want = {r[:3]: r[3:] for r in want}
    got = {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


# The sales below are made up for the test.
SALE = 't{},STR-001,"a,""b""",2,3.5,2024-03-01 10:00:00,2024-03-01 10:05:00.000001,batch_{}.csv'


def test_misspelt_ids_are_found_among_all_listed_ones(spark):
    # Made-up ids, some of them within two typing errors of listed ones.
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    listed = ["STR-001", "STR-002", "STR-0177", "Z", "MAIN-STREET"]
    typed = ["STR001", "SRT-001", "STR-003", "STR-0177x", "MIAN-STRET", "zz", "other", "x" * 400, "STR-00"]
    stores = spark.createDataFrame([(i,) for i in listed * 2], "store_id string")
    products = spark.createDataFrame([("STR001",)], "product_id string")
    unlisted = spark.createDataFrame([("store", i, 3, 2, None) for i in typed], "kind string, id string, total_rows long, unlisted_rows long, suggested_id string")
    want = {}
    for i in typed:
        near = sorted((distance(i.lower(), right.lower()), right) for right in listed)
        near = [n for n in near if n[0] == near[0][0] <= 2]
        if near:
            want[i] = (near[0][1], near[0][0], len(near))
    got = {r.id: (r.suggested_id, r.typing_errors, r.equally_near) for r in misspelt_ids(unlisted, stores, products).collect()}
    assert got == want and len(want) == 6
