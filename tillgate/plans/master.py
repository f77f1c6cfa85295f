"""Jobs that set sales against the master data of stores and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import master
from tillgate.operators.silver import build_silver
from tillgate.sources.silver_store import write_report
from tillgate.sources.storage import new_workspace
from tillgate.sources.tables import read_pos_transactions, read_table


def publish_sales_mart(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stores daily sales by region and category, replacing the mart at ``location`` in full."""
    silver = build_silver(read_pos_transactions(spark, data_dir))
    stores, products = (read_table(spark, data_dir, t) for t in ("store_master", "product_master"))
    mart = master.sales_mart(silver, stores, products)
    path = write_report(mart, location or new_workspace(spark, "mart"), "sales_mart")
    return spark.read.schema(mart.schema).parquet(path)


def unlisted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and product ids that sales use but master data did not list at the time."""
    stores, products = (read_table(spark, data_dir, t) for t in ("store_master", "product_master"))
    return master.unlisted_ids(read_pos_transactions(spark, data_dir), stores, products)


def misspelt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlisted ids within two typing errors of a listed one, and how many are as near."""
    stores, products = (read_table(spark, data_dir, t) for t in ("store_master", "product_master"))
    return master.misspelt_ids(unlisted_ids(spark, data_dir), stores, products)
