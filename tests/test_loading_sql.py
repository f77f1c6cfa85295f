"""Loading jobs return exactly what their DuckDB statements return."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck_rows, normalize_rows
from tillgate.plans import loading
from tillgate.sources.reference_sql import LOADING_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LOADING_SQL))
def test_loading_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    df = getattr(loading, name)(spark, data_dir)
    got = df.collect()
    cols, want = duck_rows(LOADING_SQL[name], data_dir)
    assert df.columns == cols
    assert normalize_rows(got) == normalize_rows(want)
