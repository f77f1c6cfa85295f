"""Reading and writing the pipeline's tables: the landed input tables, the
Bronze table, CSV batch files, the load log and versioned Silver."""
