"""Days on which a store's late rate shifted.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tillgate.config import BRONZE_SCHEMA
from tillgate.operators.models import late_rate_shifts

T0 = dt.datetime(2024, 3, 1, 12)


def test_a_shift_is_found_on_its_day_and_steady_stores_are_not(spark):
    rng = random.Random(2)
    rates = {"steady": lambda d: 0.1, "shifted": lambda d: 0.02 if d < 12 else 0.12, "never": lambda d: 0.0, "one day": lambda d: 0.5}
    rows = []
    for store, rate in rates.items():
        for day in range(1 if store == "one day" else 20):
            at = T0 + dt.timedelta(days=day)
            for _ in range(150):
                lag = dt.timedelta(minutes=300 if rng.random() < rate(day) else 20)
                rows.append(("k", store, "P1", "1", "1", at - lag, at, "b"))
    got = late_rate_shifts(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()
    assert [(r.store_id, abs((r.changed_on - T0.date()).days - 12) <= 1) for r in got] == [("shifted", True)]
    assert got[0].before_pct < 5 < 8 < got[0].after_pct
