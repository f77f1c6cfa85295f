"""Properties over random small Bronze tables with odd values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import normalize_rows
from tillgate.config import BRONZE_SCHEMA, SILVER_COLUMNS
from tillgate.operators import monitor as M
from tillgate.operators.silver import build_silver, keep_latest

T0 = dt.datetime(2024, 3, 10, 12, 0)
AT = dt.datetime(2024, 1, 1)

# Made-up rows: few keys so they repeat, and values chosen to hit every rule.
keys = st.sampled_from([None, "", " ", "k1", "k2", "K1", "k3"])
texts = st.sampled_from([None, "", "S1", "s1", " S1", "P1", " "])
quantities = st.sampled_from([None, "", "1", " 2 ", "+3", "0", "-3", "2.5", "1e2", "9223372036854775808"])
prices = st.sampled_from([None, "", "1.50", "0", "-0", "NaN", "inf", "1e2", "N/A", "12,50"])
minutes = st.one_of(st.none(), st.integers(min_value=-30, max_value=3000))
batches = st.sampled_from([None, "b1", "b2", "b3"])


@st.composite
def bronze_rows(draw):
    n = draw(st.integers(min_value=0, max_value=40))
    rows = []
    for _ in range(n):
        ing = draw(st.one_of(st.none(), st.integers(min_value=0, max_value=5)))
        lag = draw(minutes)
        ing_t = None if ing is None else T0 + dt.timedelta(minutes=30 * ing)
        ev_t = None if lag is None else T0 - dt.timedelta(minutes=lag)
        rows.append((draw(keys), draw(texts), draw(texts), draw(quantities), draw(prices), ev_t, ing_t, draw(batches)))
    return rows


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=bronze_rows(), seed=st.integers(min_value=0, max_value=1000))
def test_silver_laws(spark, rows, seed):
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    silver = build_silver(bronze, processed_at=AT)
    got = normalize_rows(silver.collect())
    # Input order and partitioning do not matter.
    shuffled = bronze.repartition(3).orderBy(F.rand(seed))
    assert normalize_rows(build_silver(shuffled, processed_at=AT).collect()) == got
    # One row per key group; applying the survivor choice again changes nothing.
    assert len(got) == len({r[0] for r in rows})
    latest = keep_latest(bronze)
    assert normalize_rows(keep_latest(latest).collect()) == normalize_rows(latest.collect())
    # Loading the same rows twice leaves Silver unchanged.
    assert normalize_rows(build_silver(bronze.unionByName(bronze), processed_at=AT).collect()) == got
    # is_valid exactly when no reason; counts of the reports add up.
    rows_out = silver.collect()
    assert all(r.is_valid == (r.invalid_reason is None) for r in rows_out)
    total = len(rows_out)
    assert sum(r.row_count for r in M.freshness_distribution(silver).collect()) == total
    invalid = sum(r.invalid_record_count for r in M.invalid_by_reason(silver).collect())
    valid = sum(r.valid_transaction_count for r in M.revenue_by_store(silver).collect())
    assert invalid + valid == total
    assert set(silver.columns) == set(SILVER_COLUMNS)


# Made-up field text mixing the characters CSV quoting has to handle.
field_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\t1') + [" "]), max_size=8),
)


def _sort_key(v):
    # NULL ranks lowest, then values in their natural order.
    return (v is not None, v if v is not None else 0)
