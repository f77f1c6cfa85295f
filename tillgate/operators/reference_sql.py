"""DuckDB SQL stating what each report returns, used to test the Spark plans.

Each constant is one self-contained statement over views named after the input
tables (``pos_transactions``).  The shared fragments spell the same value rules
as :mod:`tillgate.functions.exprs`: blank means NULL or only Unicode white
space, quantities are signed digits, prices finite decimals, lags whole minutes
truncated toward zero, shares rounded half up on exact integers.
"""

from __future__ import annotations


def _blank(c: str) -> str:
    return rf"({c} IS NULL OR regexp_full_match({c}, '[\t\n\x0B\f\r\x{{85}}\p{{Z}}]*'))"


def _pct(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST((({n}) * 20000 + ({d})) // (2 * ({d})) AS DOUBLE) / 100.0 END)"


def _rate(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST({n} AS DOUBLE) * 100.0 / ({d}) END)"


def _money(c: str) -> str:
    return f"CAST(round(sum(CAST({c} AS DECIMAL(38,10))), 2) AS DOUBLE)"


def _utc_date(c: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"


_Q = r"CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(quantity AS BIGINT) END"
_P0 = r"CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(unit_price AS DOUBLE) END"
_P = f"CASE WHEN isfinite({_P0}) THEN {_P0} END"
_LAG = "(epoch_us(ingestion_time) - epoch_us(transaction_time)) // 60000000"

# Bronze rows with typed numerics and the lag, under the CTE name ``typed``.
_TYPED = f"""typed AS (
  SELECT *, {_Q} AS q, {_P} AS p, {_LAG} AS lag FROM pos_transactions
)"""

_REASON = f"""CASE WHEN {_blank('transaction_id')} THEN 'Missing transaction_id'
  WHEN {_blank('product_id')} THEN 'Missing product_id'
  WHEN q IS NULL THEN 'Invalid quantity format'
  WHEN q <= 0 THEN 'Invalid quantity value'
  WHEN p IS NULL THEN 'Invalid unit_price format'
  WHEN p <= 0 THEN 'Invalid unit_price value'
  WHEN transaction_time IS NULL THEN 'Missing transaction_time' END"""

_LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      ingestion_time DESC NULLS LAST, source_batch DESC NULLS LAST, transaction_time DESC NULLS LAST,
      store_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price DESC NULLS LAST) AS rn
    FROM pos_transactions) WHERE rn = 1
)"""

# Silver over all of Bronze, under the CTE name ``silver`` (without the run time).
_SILVER = f"""{_LATEST},
latest_typed AS (SELECT *, {_Q} AS q, {_P} AS p, {_LAG} AS lag FROM latest),
flagged AS (SELECT *, {_REASON} AS reason FROM latest_typed),
silver AS (
  SELECT transaction_id, store_id, product_id, q AS quantity, p AS unit_price,
    transaction_time, ingestion_time, source_batch,
    CASE WHEN q > 0 AND p > 0 THEN q * p END AS total_amount,
    lag AS freshness_minutes, lag > 120 AS is_late, lag > 1440 AS is_significantly_late,
    reason IS NULL AS is_valid, reason AS invalid_reason
  FROM flagged
)"""

_BUCKET = """CASE WHEN freshness_minutes <= 30 THEN '0-30 mins' WHEN freshness_minutes <= 120 THEN '31-120 mins'
  WHEN freshness_minutes <= 1440 THEN '121 mins - 24 hrs' ELSE '>24 hrs' END"""

_BAD = f"({_blank('product_id')} OR q IS NULL OR q <= 0 OR p IS NULL OR p <= 0)"

DUPLICATE_KEYS_SQL = """
SELECT transaction_id, count(*) AS duplicate_count,
  string_agg(DISTINCT source_batch, ', ' ORDER BY source_batch) AS batches_present
FROM pos_transactions GROUP BY transaction_id HAVING count(*) > 1
"""

MISSING_FIELDS_SQL = f"""
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE {_blank('transaction_id')}) AS k,
  count(*) FILTER (WHERE {_blank('product_id')}) AS m FROM pos_transactions)
SELECT n AS total_rows, k AS missing_transaction_id_count, {_pct('k', 'n')} AS missing_transaction_id_pct,
  m AS missing_product_id_count, {_pct('m', 'n')} AS missing_product_id_pct FROM c
"""

INVALID_NUMERICS_SQL = f"""
WITH {_TYPED}, c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE q IS NULL OR q <= 0) AS a,
  count(*) FILTER (WHERE p IS NULL OR p <= 0) AS b FROM typed)
SELECT n AS total_rows, a AS invalid_quantity_count, {_pct('a', 'n')} AS invalid_quantity_pct,
  b AS invalid_unit_price_count, {_pct('b', 'n')} AS invalid_unit_price_pct FROM c
"""

LATE_ARRIVALS_SQL = f"""
WITH {_TYPED}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE lag > 120) AS k FROM typed)
SELECT n AS total_rows, k AS late_arriving_count, {_pct('k', 'n')} AS late_arriving_pct FROM c
"""

SIGNIFICANTLY_LATE_ARRIVALS_SQL = f"""
WITH {_TYPED}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE lag > 1440) AS k FROM typed)
SELECT n AS total_rows, k AS significantly_late_count, {_pct('k', 'n')} AS significantly_late_pct FROM c
"""

_BATCH_COUNTS = f"""{_TYPED},
dup AS (SELECT transaction_id FROM pos_transactions WHERE transaction_id IS NOT NULL
        GROUP BY transaction_id HAVING count(*) > 1),
bq AS (
  SELECT source_batch, count(*) AS total_rows,
    count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM dup)) AS duplicate_rows,
    count(*) FILTER (WHERE {_BAD}) AS invalid_rows,
    count(*) FILTER (WHERE lag > 120) AS late_rows
  FROM typed GROUP BY source_batch
)"""

BATCH_QUALITY_SQL = f"""
WITH {_BATCH_COUNTS}
SELECT source_batch, total_rows, duplicate_rows, {_pct('duplicate_rows', 'total_rows')} AS duplicate_rows_pct,
  invalid_rows, {_pct('invalid_rows', 'total_rows')} AS invalid_rows_pct,
  late_rows, {_pct('late_rows', 'total_rows')} AS late_rows_pct
FROM bq
"""

KEYLESS_ROWS_BY_BATCH_SQL = f"""
SELECT source_batch, count(*) AS keyless_rows,
  count(*) FILTER (WHERE transaction_id IS NULL) AS null_id_rows,
  count(*) FILTER (WHERE transaction_id = '') AS empty_id_rows,
  count(*) FILTER (WHERE transaction_id <> '') AS whitespace_id_rows
FROM pos_transactions WHERE {_blank('transaction_id')} GROUP BY source_batch
"""

DUPLICATE_ROWS_BY_STORE_SQL = """
WITH dup AS (SELECT transaction_id FROM pos_transactions WHERE transaction_id IS NOT NULL
             GROUP BY transaction_id HAVING count(*) > 1),
d AS (SELECT store_id, count(*) AS total_rows,
        count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM dup)) AS duplicate_rows
      FROM pos_transactions GROUP BY store_id),
e AS (SELECT store_id, CAST(sum(n - 1) AS BIGINT) AS exact_copy_rows FROM (
        SELECT store_id, count(*) AS n FROM pos_transactions
        GROUP BY transaction_id, store_id, product_id, quantity, unit_price, transaction_time,
                 ingestion_time, source_batch) GROUP BY store_id)
SELECT d.store_id, total_rows, duplicate_rows, exact_copy_rows,
  CASE WHEN total_rows = 0 THEN NULL ELSE CAST((duplicate_rows * 20000 + total_rows) // (2 * total_rows) AS DOUBLE) / 100.0 END AS duplicate_rows_pct
FROM d JOIN e ON d.store_id IS NOT DISTINCT FROM e.store_id
"""

_REDELIVERIES = f"""nb AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_time ASC NULLS LAST,
    source_batch ASC NULLS LAST) AS rn,
    first_value(source_batch) OVER w AS first_batch,
    first_value(ingestion_time) OVER w AS first_ing
  FROM pos_transactions WHERE NOT {_blank('transaction_id')}
  WINDOW w AS (PARTITION BY transaction_id ORDER BY ingestion_time ASC NULLS LAST, source_batch ASC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
r AS (SELECT * FROM nb WHERE rn > 1)"""

REPLAY_BATCH_PAIRS_SQL = f"""
WITH {_REDELIVERIES}
SELECT first_batch, source_batch AS replay_batch, count(*) AS replay_rows, count(DISTINCT transaction_id) AS keys
FROM r GROUP BY first_batch, source_batch
"""

REPLAY_DELAY_DISTRIBUTION_SQL = f"""
WITH {_REDELIVERIES},
d AS (SELECT transaction_id, (epoch_us(ingestion_time) - epoch_us(first_ing)) // 60000000 AS delay FROM r)
SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay <= 0 THEN '0 mins' WHEN delay <= 90 THEN '1-90 mins'
  WHEN delay <= 1440 THEN '91-1440 mins' ELSE '>1440 mins' END AS delay_bucket,
  count(*) AS replay_rows, count(DISTINCT transaction_id) AS keys
FROM d GROUP BY 1
"""

CONFLICTING_VERSIONS_SQL = f"""
WITH v AS (SELECT * FROM pos_transactions WHERE NOT {_blank('transaction_id')}),
dv AS (SELECT transaction_id, count(*) AS distinct_values FROM (
         SELECT DISTINCT transaction_id, store_id, product_id, quantity, unit_price, transaction_time FROM v)
       GROUP BY transaction_id)
SELECT v.transaction_id, count(*) AS versions, any_value(dv.distinct_values) AS distinct_values,
  count(DISTINCT source_batch) AS batches
FROM v JOIN dv ON v.transaction_id = dv.transaction_id
GROUP BY v.transaction_id HAVING any_value(dv.distinct_values) >= 2
"""

OUT_OF_ORDER_BY_STORE_SQL = f"""
WITH u AS (SELECT store_id, ingestion_time AS ing, transaction_time AS ev FROM pos_transactions
           WHERE store_id IS NOT NULL AND ingestion_time IS NOT NULL AND transaction_time IS NOT NULL),
m AS (SELECT store_id, ing, max(ev) AS mx FROM u GROUP BY 1, 2),
p AS (SELECT store_id, ing, max(mx) OVER (PARTITION BY store_id ORDER BY ing
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM m),
o AS (SELECT u.store_id, count(*) FILTER (WHERE u.ev < p.prev) AS k FROM u
      JOIN p ON u.store_id = p.store_id AND u.ing = p.ing GROUP BY 1),
t AS (SELECT store_id, count(*) AS n FROM pos_transactions WHERE store_id IS NOT NULL GROUP BY 1)
SELECT t.store_id, n AS total_rows, coalesce(k, 0) AS out_of_order_rows, {_pct('coalesce(k, 0)', 'n')} AS out_of_order_pct
FROM t LEFT JOIN o ON t.store_id = o.store_id
"""

KEEP_LATEST_VERSION_SQL = f"""
WITH {_LATEST} SELECT * FROM latest
"""

LATE_RATE_SQL = f"""
WITH {_SILVER}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_late) AS k FROM silver)
SELECT n AS total_rows, k AS late_rows, {_pct('k', 'n')} AS late_percentage FROM c
"""

LATE_RATE_BY_STORE_SQL = f"""
WITH {_SILVER}, c AS (SELECT store_id, count(*) AS n, count(*) FILTER (WHERE is_late) AS k FROM silver GROUP BY store_id)
SELECT store_id, n AS total_rows, k AS late_rows, {_pct('k', 'n')} AS late_percentage FROM c
"""

SIGNIFICANTLY_LATE_RATE_SQL = f"""
WITH {_SILVER}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_significantly_late) AS k FROM silver)
SELECT n AS total_rows, k AS significantly_late_rows, {_pct('k', 'n')} AS significantly_late_percentage FROM c
"""

INVALID_BY_REASON_SQL = f"""
WITH {_SILVER}, t AS (SELECT count(*) AS n FROM silver),
c AS (SELECT invalid_reason, count(*) AS k FROM silver WHERE NOT is_valid GROUP BY invalid_reason)
SELECT invalid_reason, k AS invalid_record_count, {_pct('k', 'n')} AS invalid_percentage FROM c, t
"""

RECONCILE_TOTALS_SQL = f"""
WITH {_SILVER}, b AS (SELECT count(*) AS n FROM pos_transactions), s AS (SELECT count(*) AS m FROM silver)
SELECT n AS total_bronze_rows, m AS total_silver_rows, n - m AS removed_duplicate_rows FROM b, s
"""

RECONCILE_BATCHES_SQL = f"""
WITH {_SILVER},
b AS (SELECT source_batch, count(*) AS bronze_rows FROM pos_transactions GROUP BY source_batch),
s AS (SELECT source_batch, count(*) AS silver_rows FROM silver GROUP BY source_batch)
SELECT b.source_batch, bronze_rows, silver_rows, bronze_rows - silver_rows AS removed_rows
FROM b LEFT JOIN s ON b.source_batch = s.source_batch
"""

RECONCILE_BY_INGESTION_DAY_SQL = f"""
WITH {_SILVER},
b AS (SELECT {_utc_date('ingestion_time')} AS ingestion_date, count(*) AS bronze_rows FROM pos_transactions GROUP BY 1),
s AS (SELECT {_utc_date('ingestion_time')} AS d, count(*) AS silver_rows FROM silver GROUP BY 1)
SELECT ingestion_date, bronze_rows, silver_rows, bronze_rows - silver_rows AS removed_rows
FROM b LEFT JOIN s ON b.ingestion_date = s.d
"""

FRESHNESS_DISTRIBUTION_SQL = f"""
WITH {_SILVER} SELECT {_BUCKET} AS freshness_bucket, count(*) AS row_count FROM silver GROUP BY 1
"""

REVENUE_BY_STORE_SQL = f"""
WITH {_SILVER}
SELECT store_id, {_money('total_amount')} AS total_revenue, count(*) AS valid_transaction_count
FROM silver WHERE is_valid GROUP BY store_id
"""

LATE_RATE_BY_BATCH_SQL = f"""
WITH {_SILVER}, c AS (SELECT source_batch, count(*) AS n, count(*) FILTER (WHERE is_late) AS k,
  count(*) FILTER (WHERE is_significantly_late) AS s FROM silver GROUP BY source_batch)
SELECT source_batch, n AS total_rows, k AS late_rows, s AS significantly_late_rows, {_pct('k', 'n')} AS late_percentage FROM c
"""

LATE_RATE_BY_INGESTION_DAY_SQL = f"""
WITH {_SILVER}, c AS (SELECT {_utc_date('ingestion_time')} AS ingestion_date, count(*) AS n,
  count(*) FILTER (WHERE is_late) AS k, count(*) FILTER (WHERE is_significantly_late) AS s FROM silver GROUP BY 1)
SELECT ingestion_date, n AS total_rows, k AS late_rows, s AS significantly_late_rows, {_pct('k', 'n')} AS late_percentage FROM c
"""

SILVER_DAY_PARTITION_COUNTS_SQL = f"""
WITH {_SILVER}
SELECT {_utc_date('transaction_time')} AS transaction_date, count(*) AS silver_rows,
  count(*) FILTER (WHERE is_valid) AS valid_rows, count(DISTINCT store_id) AS stores
FROM silver GROUP BY 1
"""

DAILY_REVENUE_BY_STORE_SQL = f"""
WITH {_SILVER}
SELECT store_id, {_utc_date('transaction_time')} AS sale_date, {_money('total_amount')} AS total_revenue,
  count(*) AS valid_transaction_count
FROM silver WHERE is_valid GROUP BY 1, 2
"""

FRESHNESS_DISTRIBUTION_BY_STORE_SQL = f"""
WITH {_SILVER} SELECT store_id, {_BUCKET} AS freshness_bucket, count(*) AS row_count FROM silver GROUP BY 1, 2
"""


def _invalid_share(by: str) -> str:
    return f"""
WITH {_SILVER}, t AS (SELECT {by} AS g, count(*) AS n FROM silver GROUP BY 1),
c AS (SELECT {by} AS g, invalid_reason, count(*) AS k FROM silver WHERE NOT is_valid GROUP BY 1, 2)
SELECT c.g AS {by}, invalid_reason, k AS invalid_record_count, {_pct('k', 'n')} AS invalid_percentage
FROM c JOIN t ON c.g IS NOT DISTINCT FROM t.g
"""


INVALID_BY_REASON_AND_STORE_SQL = _invalid_share("store_id")
INVALID_BY_REASON_AND_BATCH_SQL = _invalid_share("source_batch")

TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {_SILVER},
r AS (SELECT store_id, product_id, {_money('total_amount')} AS total_revenue, count(*) AS valid_transaction_count
      FROM silver WHERE is_valid GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total_revenue DESC, product_id ASC) AS product_rank FROM r)
SELECT store_id, product_rank, product_id, total_revenue, valid_transaction_count FROM k WHERE product_rank <= 5
"""

STORE_DAY_SCORECARD_SQL = f"""
WITH {_SILVER}
SELECT store_id, {_utc_date('transaction_time')} AS sale_date, count(*) AS silver_rows,
  count(*) FILTER (WHERE is_late) AS late_rows, count(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
  {_money('CASE WHEN is_valid THEN total_amount END')} AS valid_revenue
FROM silver GROUP BY 1, 2
"""

BATCH_HEALTH_SUMMARY_SQL = f"""
WITH {_BATCH_COUNTS}, {_SILVER},
s AS (SELECT source_batch, count(*) AS n, count(*) FILTER (WHERE is_valid) AS v FROM silver GROUP BY 1)
SELECT bq.source_batch, total_rows AS bronze_rows, duplicate_rows, invalid_rows, late_rows,
  coalesce(s.n, 0) AS silver_rows, coalesce(s.v, 0) AS silver_valid_rows
FROM bq LEFT JOIN s ON bq.source_batch = s.source_batch
"""

LATE_THRESHOLD_FOR_TARGET_SQL = f"""
WITH {_SILVER}, t AS (SELECT count(*) AS n FROM silver),
cand AS (SELECT 0 AS v UNION SELECT DISTINCT freshness_minutes FROM silver WHERE freshness_minutes >= 0),
ok AS (SELECT min(v) AS th FROM cand, t
       WHERE (SELECT count(*) FROM silver WHERE freshness_minutes > cand.v) * 100.0 < 10.0 * t.n),
th AS (SELECT CASE WHEN t.n = 0 THEN NULL ELSE ok.th END AS threshold_minutes, t.n FROM t, ok)
SELECT CAST(threshold_minutes AS BIGINT) AS threshold_minutes,
  (SELECT count(*) FROM silver WHERE freshness_minutes > th.threshold_minutes) AS late_rows,
  n AS total_rows,
  {_pct('(SELECT count(*) FROM silver WHERE freshness_minutes > th.threshold_minutes)', 'n')} AS late_percentage
FROM th
"""

GATE_LATE_RATE_SQL = f"""
WITH {_SILVER}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_late) AS k FROM silver)
SELECT 'late_rate' AS "check", {_rate('k', 'n')} AS observed, 10.0::DOUBLE AS threshold,
  coalesce({_rate('k', 'n')} < 10.0, false) AS passed FROM c
"""

GATE_INVALID_RATE_SQL = f"""
WITH {_SILVER}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT is_valid) AS k FROM silver)
SELECT 'invalid_rate' AS "check", {_rate('k', 'n')} AS observed, 5.0::DOUBLE AS threshold,
  coalesce({_rate('k', 'n')} < 5.0, false) AS passed FROM c
"""

GATE_UNIQUE_KEYS_SQL = f"""
WITH {_SILVER}, c AS (SELECT count(*) AS k FROM (SELECT transaction_id FROM silver GROUP BY 1 HAVING count(*) > 1))
SELECT 'unique_keys' AS "check", CAST(k AS DOUBLE) AS observed, 0.0::DOUBLE AS threshold, k <= 0 AS passed FROM c
"""

GATE_RECONCILIATION_SQL = f"""
WITH {_SILVER}, g AS (SELECT count(*) AS g FROM (SELECT DISTINCT transaction_id FROM pos_transactions)),
s AS (SELECT count(*) AS s FROM silver)
SELECT 'reconciliation' AS "check", CAST(abs(s - g) AS DOUBLE) AS observed, 0.0::DOUBLE AS threshold,
  abs(s - g) <= 0 AS passed FROM g, s
"""

GATE_RATES_BY_INGESTION_DAY_SQL = f"""
WITH {_SILVER}, c AS (SELECT {_utc_date('ingestion_time')} AS ingestion_date, count(*) AS n,
  count(*) FILTER (WHERE is_late) AS k, count(*) FILTER (WHERE NOT is_valid) AS b FROM silver GROUP BY 1)
SELECT ingestion_date, n AS silver_rows, {_rate('k', 'n')} AS late_rate, {_rate('b', 'n')} AS invalid_rate,
  coalesce({_rate('k', 'n')} < 10.0, false) AS late_passed, coalesce({_rate('b', 'n')} < 5.0, false) AS invalid_passed
FROM c
"""

DISPLACED_VALID_VERSIONS_SQL = f"""
WITH {_SILVER}, {_TYPED},
inv AS (SELECT l.* FROM flagged l WHERE reason IS NOT NULL AND NOT {_blank('l.transaction_id')}),
v AS (SELECT t.* FROM typed t WHERE ({_REASON.replace('transaction_id', 't.transaction_id')}) IS NULL)
SELECT inv.transaction_id, any_value(inv.reason) AS survivor_reason, count(*) AS valid_versions,
  max(v.ingestion_time) AS last_valid_ingestion_time
FROM inv JOIN v ON inv.transaction_id = v.transaction_id
WHERE NOT (v.store_id IS NOT DISTINCT FROM inv.store_id AND v.product_id IS NOT DISTINCT FROM inv.product_id
  AND v.quantity IS NOT DISTINCT FROM inv.quantity AND v.unit_price IS NOT DISTINCT FROM inv.unit_price
  AND v.transaction_time IS NOT DISTINCT FROM inv.transaction_time
  AND v.ingestion_time IS NOT DISTINCT FROM inv.ingestion_time
  AND v.source_batch IS NOT DISTINCT FROM inv.source_batch)
GROUP BY inv.transaction_id
"""


# Reference statement per report, by report name.
_LOOSE = r"lower(regexp_replace(id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))"

UNLISTED_IDS_SQL = f"""
WITH listed AS (
  SELECT 'store' AS kind, store_id AS id, valid_from FROM store_master
  UNION ALL SELECT 'product', product_id, valid_from FROM product_master),
used AS (
  SELECT 'store' AS kind, store_id AS id, transaction_time AS t FROM pos_transactions
  UNION ALL SELECT 'product', product_id, transaction_time FROM pos_transactions),
judged AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM listed l
    WHERE l.kind = u.kind AND l.id = u.id AND (u.t IS NULL OR l.valid_from <= u.t)) AS unlisted
  FROM used u WHERE NOT {_blank('id')}),
alike AS (SELECT kind, {_LOOSE} AS loose, min(id) AS suggested_id FROM listed GROUP BY ALL),
counts AS (
  SELECT kind, id, {_LOOSE} AS loose, count(*) AS total_rows, count(*) FILTER (WHERE unlisted) AS unlisted_rows
  FROM judged GROUP BY ALL HAVING unlisted_rows > 0)
SELECT kind, id, total_rows, unlisted_rows, suggested_id FROM counts LEFT JOIN alike USING (kind, loose)
"""

SALES_MART_SQL = f"""
WITH {_SILVER}, placed AS (
  SELECT s.*, m.region FROM silver s ASOF LEFT JOIN store_master m
  ON s.store_id = m.store_id AND s.transaction_time >= m.valid_from WHERE is_valid),
priced AS (
  SELECT p.*, m.category, m.list_price FROM placed p ASOF LEFT JOIN product_master m
  ON p.product_id = m.product_id AND p.transaction_time >= m.valid_from)
SELECT {_utc_date('transaction_time')} AS sale_date, region, category, count(*) AS sales,
  sum(total_amount) AS revenue, sum(coalesce(quantity * list_price, total_amount)) AS list_revenue
FROM priced GROUP BY ALL
"""

REPORT_SQL = {
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "missing_fields": MISSING_FIELDS_SQL,
    "invalid_numerics": INVALID_NUMERICS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "significantly_late_arrivals": SIGNIFICANTLY_LATE_ARRIVALS_SQL,
    "batch_quality": BATCH_QUALITY_SQL,
    "keyless_rows_by_batch": KEYLESS_ROWS_BY_BATCH_SQL,
    "duplicate_rows_by_store": DUPLICATE_ROWS_BY_STORE_SQL,
    "replay_batch_pairs": REPLAY_BATCH_PAIRS_SQL,
    "replay_delay_distribution": REPLAY_DELAY_DISTRIBUTION_SQL,
    "conflicting_versions": CONFLICTING_VERSIONS_SQL,
    "out_of_order_by_store": OUT_OF_ORDER_BY_STORE_SQL,
    "keep_latest_version": KEEP_LATEST_VERSION_SQL,
    "displaced_valid_versions": DISPLACED_VALID_VERSIONS_SQL,
    "late_rate": LATE_RATE_SQL,
    "late_rate_by_store": LATE_RATE_BY_STORE_SQL,
    "significantly_late_rate": SIGNIFICANTLY_LATE_RATE_SQL,
    "invalid_by_reason": INVALID_BY_REASON_SQL,
    "reconcile_totals": RECONCILE_TOTALS_SQL,
    "reconcile_batches": RECONCILE_BATCHES_SQL,
    "reconcile_by_ingestion_day": RECONCILE_BY_INGESTION_DAY_SQL,
    "freshness_distribution": FRESHNESS_DISTRIBUTION_SQL,
    "revenue_by_store": REVENUE_BY_STORE_SQL,
    "late_rate_by_batch": LATE_RATE_BY_BATCH_SQL,
    "late_rate_by_ingestion_day": LATE_RATE_BY_INGESTION_DAY_SQL,
    "silver_day_partition_counts": SILVER_DAY_PARTITION_COUNTS_SQL,
    "daily_revenue_by_store": DAILY_REVENUE_BY_STORE_SQL,
    "freshness_distribution_by_store": FRESHNESS_DISTRIBUTION_BY_STORE_SQL,
    "invalid_by_reason_and_store": INVALID_BY_REASON_AND_STORE_SQL,
    "invalid_by_reason_and_batch": INVALID_BY_REASON_AND_BATCH_SQL,
    "top_products_per_store": TOP_PRODUCTS_PER_STORE_SQL,
    "store_day_scorecard": STORE_DAY_SCORECARD_SQL,
    "batch_health_summary": BATCH_HEALTH_SUMMARY_SQL,
    "late_threshold_for_target": LATE_THRESHOLD_FOR_TARGET_SQL,
    "gate_late_rate": GATE_LATE_RATE_SQL,
    "gate_invalid_rate": GATE_INVALID_RATE_SQL,
    "gate_unique_keys": GATE_UNIQUE_KEYS_SQL,
    "gate_reconciliation": GATE_RECONCILIATION_SQL,
    "gate_rates_by_ingestion_day": GATE_RATES_BY_INGESTION_DAY_SQL,
}

STREAM_HOURLY_STORE_VOLUME_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(transaction_time) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
  store_id, count(*) AS row_count,
  count(*) FILTER (WHERE (epoch_us(ingestion_time) - epoch_us(transaction_time)) // 60000000 > 120) AS late_rows
FROM pos_transactions WHERE transaction_time IS NOT NULL GROUP BY 1, 2
"""

INJECT_MISSING_SQL = """
SELECT * REPLACE (CASE WHEN transaction_id IS NOT NULL AND suffix(transaction_id, '0') THEN '' ELSE product_id END AS product_id)
FROM pos_transactions
"""

# Streams end equal to the batch report over the whole table.
STREAM_SQL = {
    "stream_late_rate_by_store": LATE_RATE_BY_STORE_SQL,
    "stream_invalid_by_reason": INVALID_BY_REASON_SQL,
    "stream_revenue_by_store": REVENUE_BY_STORE_SQL,
    "stream_freshness_distribution": FRESHNESS_DISTRIBUTION_SQL,
    "stream_duplicate_keys": DUPLICATE_KEYS_SQL,
    "stream_batch_quality": BATCH_QUALITY_SQL,
    "stream_hourly_store_volume": STREAM_HOURLY_STORE_VOLUME_SQL,
}

UPSERT_COUNTS_PER_BATCH_SQL = """
WITH steps AS (
  SELECT source_batch, row_number() OVER (ORDER BY source_batch IS NULL, first_ing IS NULL, first_ing, source_batch) AS step
  FROM (SELECT source_batch, min(ingestion_time) AS first_ing FROM pos_transactions GROUP BY 1)
),
r AS (
  SELECT p.transaction_id, s.step, s.source_batch,
    dense_rank() OVER (PARTITION BY p.transaction_id ORDER BY p.ingestion_time ASC NULLS FIRST,
      p.source_batch ASC NULLS FIRST, p.transaction_time ASC NULLS FIRST, p.store_id ASC NULLS FIRST,
      p.product_id ASC NULLS FIRST, p.quantity ASC NULLS FIRST, p.unit_price ASC NULLS FIRST) AS rk
  FROM pos_transactions p JOIN steps s ON p.source_batch IS NOT DISTINCT FROM s.source_batch
),
g AS (SELECT step, source_batch, transaction_id, count(*) AS n, max(rk) AS best FROM r GROUP BY 1, 2, 3),
w AS (SELECT *, max(best) OVER (PARTITION BY transaction_id ORDER BY step
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM g)
SELECT step, source_batch, CAST(sum(n) AS BIGINT) AS rows_in,
  count(*) FILTER (WHERE prior IS NULL) AS inserted_keys,
  count(*) FILTER (WHERE prior IS NOT NULL AND best > prior) AS replaced_keys,
  count(*) FILTER (WHERE prior IS NOT NULL AND best <= prior) AS kept_keys
FROM w GROUP BY 1, 2
"""

GATES_SQL = [GATE_LATE_RATE_SQL, GATE_INVALID_RATE_SQL, GATE_UNIQUE_KEYS_SQL, GATE_RECONCILIATION_SQL]

QUALITY_GATE_SUMMARY_SQL = " UNION ALL ".join(f"SELECT * FROM ({g})" for g in GATES_SQL)
REPORT_SQL["quality_gate_summary"] = QUALITY_GATE_SUMMARY_SQL
