"""The lake's input tables, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Logical commerce table name -> raw table holding every loaded CSV row.
RAW_TABLES = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "order_payments": "raw_order_payments",
}

LINEAGE_COLUMNS = ["_metadata_ingested_at", "_metadata_source_file", "_metadata_file_hash"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Raw rows of a logical commerce table (customers, orders, ...)."""
    return read_table(spark, tables_dir, RAW_TABLES[table])
