"""DuckDB SQL stating what the loading jobs return, used to test the Spark plans.

Statements run over views named after the input tables (``batch_lines``,
``load_log``, ``pos_transactions``) and spell the same file rules as
:mod:`tillgate.sources.batch_files`.
"""

from __future__ import annotations

from tillgate.config import CSV_HEADER

# The fields of a line with a comma put in front, in a dialect without possessive runs.
FIELD_PATTERN = r',((?:[^,"]|"[^"]*(?:"|$))*)'

_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _unq(f: str) -> str:
    v = f"(CASE WHEN length({f}) >= 2 AND regexp_full_match({f}, '\".*\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END)"
    return f"nullif({v}, '')"


def _ts(v: str) -> str:
    return f"(CASE WHEN regexp_full_match({v}, '{_TS}') THEN TRY_CAST({v} AS TIMESTAMP) END)"


_LINES = f"""l AS (
  SELECT file_name, line_number, regexp_replace(line, '\\r$', '') AS text FROM batch_lines
),
f AS (SELECT *, regexp_extract_all(',' || text, '{FIELD_PATTERN}', 1) AS fields FROM l),
d AS (
  SELECT *, len(fields) <> 8 AS wrong,
    ({_unq('fields[6]')} IS NOT NULL AND {_ts(_unq('fields[6]'))} IS NULL)
      OR ({_unq('fields[7]')} IS NOT NULL AND {_ts(_unq('fields[7]'))} IS NULL) AS bad_time
  FROM f WHERE line_number > 1 AND text <> ''
),
h AS (SELECT file_name, bool_or(line_number = 1 AND text = '{CSV_HEADER}') AS header_ok FROM f GROUP BY 1),
c AS (
  SELECT h.file_name, coalesce(h.header_ok, false) AS header_ok,
    count(d.file_name) AS data_rows,
    count(d.file_name) FILTER (WHERE d.wrong OR d.bad_time) AS bad_lines,
    count(d.file_name) FILTER (WHERE d.wrong) AS wrong
  FROM h LEFT JOIN d ON h.file_name = d.file_name GROUP BY 1, 2
),
v AS (
  SELECT file_name, data_rows, bad_lines,
    CASE WHEN NOT header_ok THEN 'bad header' WHEN wrong > 0 THEN 'bad field count'
         WHEN bad_lines > 0 THEN 'bad timestamp' END AS reason
  FROM c
)"""

VALIDATE_BATCH_FILES_SQL = f"""
WITH {_LINES}
SELECT file_name, data_rows, bad_lines, reason IS NULL AS accepted, reason FROM v
"""

_ROWS = f"""
SELECT {_unq('fields[1]')} AS transaction_id, {_unq('fields[2]')} AS store_id, {_unq('fields[3]')} AS product_id,
  {_unq('fields[4]')} AS quantity, {_unq('fields[5]')} AS unit_price,
  {_ts(_unq('fields[6]'))} AS transaction_time, {_ts(_unq('fields[7]'))} AS ingestion_time,
  d.file_name AS source_batch
FROM d JOIN v ON d.file_name = v.file_name AND v.reason IS NULL
"""

LOAD_BRONZE_FROM_CSV_SQL = f"WITH {_LINES} {_ROWS}"

# Rows a resumed load appends; RESUME_WITH holds the CTEs they need.
RESUME_WITH = _LINES
RESUME_ROWS_SQL = f"""{_ROWS}
WHERE d.file_name NOT IN (SELECT file_name FROM load_log WHERE status = 'committed')
"""

RESUME_BRONZE_LOAD_SQL = f"WITH {RESUME_WITH} {RESUME_ROWS_SQL}"

SCAN_BRONZE_DAY_RANGE_SQL = """
SELECT * FROM pos_transactions
WHERE (DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_time) / 86400000000) AS INTEGER))
  BETWEEN DATE '2024-03-10' AND DATE '2024-03-16'
"""

EXPORT_CSV_BATCHES_SQL = """
SELECT source_batch, count(*) AS row_count FROM pos_transactions GROUP BY source_batch
"""

# Reference statement per loading job, by job name.
LOADING_SQL = {
    "validate_batch_files": VALIDATE_BATCH_FILES_SQL,
    "load_bronze_from_csv": LOAD_BRONZE_FROM_CSV_SQL,
    "resume_bronze_load": RESUME_BRONZE_LOAD_SQL,
    "scan_bronze_day_range": SCAN_BRONZE_DAY_RANGE_SQL,
    "export_csv_batches": EXPORT_CSV_BATCHES_SQL,
}
