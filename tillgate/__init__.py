"""tillgate: trustworthy retail point-of-sale tables on Apache Spark.

Raw transaction batches land in an append-only Bronze table, are profiled for
duplicates, missing fields, bad numbers and delay, and are rebuilt into a Silver
table that keeps the latest version of each sale and flags invalid rows instead
of dropping them.  Monitoring reports, reconciliation, pass/fail quality gates,
defect injection, incremental and streaming maintenance sit on top.

Every operator is a plain function from DataFrames to a lazy DataFrame built
from Spark's own expressions, so Catalyst plans the work and no row passes
through Python on the hot path.
"""

from tillgate.config import BRONZE_COLUMNS, SILVER_COLUMNS, QualityConfig, DEFAULT_CONFIG

__all__ = ["BRONZE_COLUMNS", "SILVER_COLUMNS", "QualityConfig", "DEFAULT_CONFIG"]
