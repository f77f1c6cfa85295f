"""Built-in Spark expressions for the pipeline's value rules.

All of them stay inside the JVM and whole-stage code generation.  Time arithmetic
works on epoch microseconds, so lags and UTC dates do not depend on the session
time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillgate.config import (
    FRESHNESS_BUCKETS,
    FRESHNESS_OVERFLOW,
    REASON_MISSING_ID,
    REASON_MISSING_PRODUCT,
    REASON_MISSING_TIME,
    REASON_PRICE_FORMAT,
    REASON_PRICE_VALUE,
    REASON_QUANTITY_FORMAT,
    REASON_QUANTITY_VALUE,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Amounts below this are summed exactly; larger ones, which no till produces, as doubles.
EXACT_AMOUNT = 1e15

# Patterns anchor with \z, the true end of the text ($ would also match before a
# final line break).
# Blank: NULL or made only of Unicode white space (space, tab, no-break space, ...).
_BLANK = r"(?U)^\s*\z"
# Quantity: an optionally signed run of ASCII digits with optional edge spaces.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Price: a finite decimal or exponent number with optional edge spaces.
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the value is NULL or only white space; never NULL."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK)


def trimmed(c) -> Column:
    """The value without Unicode white space at its ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def loose_text(c) -> Column:
    """The value in lower case, without Unicode white space at its ends."""
    return F.lower(trimmed(c))


def parse_quantity(c) -> Column:
    """Text to a 64-bit integer; anything but signed digits in range gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("long"))


def parse_price(c) -> Column:
    """Text to a double; only finite decimal or exponent notation parses.

    NaN, infinities, type suffixes (``1.5d``), currency signs and thousands
    separators give NULL, so they can never pass a ``> 0`` test.
    """
    c = _col(c)
    v = c.try_cast("double")
    return F.when(c.rlike(_DECIMAL_TEXT) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def lag_minutes(event, ingest) -> Column:
    """Whole minutes from event to ingestion, truncated toward zero."""
    diff = F.unix_micros(_col(ingest)) - F.unix_micros(_col(event))
    return F.call_function("div", diff, F.lit(MICROS_PER_MINUTE))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def floor_div(micros, unit: int) -> Column:
    """Whole ``unit``s in a count of microseconds, rounded down; exact for every timestamp."""
    micros = _col(micros)
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_hour(ts) -> Column:
    """The UTC hour of day of a timestamp, whatever the session time zone."""
    return F.pmod(floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR), F.lit(24)).cast("int")


def pct(n, d) -> Column:
    """100*n/d rounded half up to 2 places, exactly, as a double; NULL when d is 0.

    Integer arithmetic avoids the binary rounding of 100.0*n/d, which would round
    201/20000 down to 1.0.
    """
    n, d = _col(n), _col(d)
    hundredths = F.call_function("div", n * F.lit(20000) + d, d * F.lit(2))
    return F.when(d != 0, hundredths / F.lit(100.0))


def rate(n, d) -> Column:
    """Unrounded 100*n/d as a double; NULL when d is 0."""
    n, d = _col(n), _col(d)
    return F.when(d != 0, n.cast("double") * F.lit(100.0) / d)


def money_sum(c, places: int = 2) -> Column:
    """Sum of amounts rounded half up to ``places`` decimals.

    Usual amounts are summed as decimal(38,10), so the total does not depend on the
    order rows arrive in, or on how the data is partitioned.  Amounts too large for
    that are added as doubles.
    """
    exact, large = money_parts(c)
    return money_total(F.sum(exact), F.sum(large), places)


def money_parts(c) -> tuple[Column, Column]:
    """An amount as an exact decimal and a double, of which one is NULL."""
    c = _col(c)
    usual = F.abs(c) < F.lit(EXACT_AMOUNT)
    return F.when(usual, c.try_cast("decimal(38,10)")), F.when(~usual, c)


def money_total(exact: Column, large: Column, places: int = 2) -> Column:
    """Sums of both money_parts as one double, rounded half up to ``places`` decimals."""
    total = F.round(exact, places).cast("double")
    return F.when(large.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + large)


def count_when(cond) -> Column:
    """Rows where the condition is true; NULL counts as false."""
    return F.count(F.when(_col(cond), F.lit(1)))


def survivor_key(order: Sequence[str]) -> Column:
    """Struct whose greatest value picks a key's surviving version.

    Struct comparison goes field by field and ranks NULL below any value, which
    is the survivor rule; ``max`` over it is a partial (map-side) aggregate, so a
    hot key is reduced before it is shuffled.
    """
    return F.struct(*[F.col(c) for c in order])


def freshness_bucket(lag, buckets=FRESHNESS_BUCKETS, overflow=FRESHNESS_OVERFLOW) -> Column:
    """Histogram label of a lag in minutes; NULL lags land in the overflow bucket."""
    lag = _col(lag)
    expr = None
    for label, upper in buckets:
        expr = F.when(lag <= upper, label) if expr is None else expr.when(lag <= upper, label)
    return expr.otherwise(overflow)


def invalid_reason(key, product, quantity, price, event) -> Column:
    """First validation rule that fires, or NULL for a valid row.

    ``quantity`` and ``price`` are the typed values; a NULL there means the
    text did not parse.
    """
    q, p = _col(quantity), _col(price)
    return (
        F.when(is_blank(key), REASON_MISSING_ID)
        .when(is_blank(product), REASON_MISSING_PRODUCT)
        .when(q.isNull(), REASON_QUANTITY_FORMAT)
        .when(q <= 0, REASON_QUANTITY_VALUE)
        .when(p.isNull(), REASON_PRICE_FORMAT)
        .when(p <= 0, REASON_PRICE_VALUE)
        .when(_col(event).isNull(), REASON_MISSING_TIME)
    )
