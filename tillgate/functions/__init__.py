"""Column expressions shared by all operators: blank tests, safe numeric parsing,
UTC-exact lag and dates, half-up percentages and exact money sums."""

from tillgate.functions.exprs import (
    is_blank,
    parse_quantity,
    parse_price,
    lag_minutes,
    utc_date,
    pct,
    rate,
    money_sum,
    survivor_key,
    count_when,
    freshness_bucket,
    invalid_reason,
)

__all__ = [
    "is_blank",
    "parse_quantity",
    "parse_price",
    "lag_minutes",
    "utc_date",
    "pct",
    "rate",
    "money_sum",
    "survivor_key",
    "count_when",
    "freshness_bucket",
    "invalid_reason",
]
