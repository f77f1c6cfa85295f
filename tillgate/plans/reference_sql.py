"""DuckDB SQL stating what the quality cycle returns, used to test it.

Bronze for the cycle is pos_transactions plus the rows a resumed load appends
from batch_lines given load_log; the result is the four gates on that Bronze
and its Silver.
"""

from __future__ import annotations

from tillgate.operators.reference_sql import GATES_SQL
from tillgate.sources.reference_sql import RESUME_ROWS_SQL, RESUME_WITH

_BRONZE = f"""bronze_all AS (
  SELECT transaction_id, store_id, product_id, quantity, unit_price,
    make_timestamp(epoch_us(transaction_time)) AS transaction_time,
    make_timestamp(epoch_us(ingestion_time)) AS ingestion_time, source_batch
  FROM pos_transactions
  UNION ALL {RESUME_ROWS_SQL}
)"""

RUN_QUALITY_CYCLE_SQL = f"WITH {RESUME_WITH}, {_BRONZE} " + " UNION ALL ".join(
    f"SELECT * FROM ({g.replace('pos_transactions', 'bronze_all')})" for g in GATES_SQL
)
