"""Lineage jobs: reconcile raw with the ledger, recover, remove retry copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import lineage as lin
from ledgerlake.operators.staging import STAGING_SPECS, stage_with_file
from ledgerlake.plans.ingest import Lake, numbered
from ledgerlake.session import materialize, new_work_dir
from ledgerlake.sources.tables import RAW_TABLES, read_raw, read_table


def _per_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lin.raw_by_hash({t: read_raw(spark, tables_dir, t) for t in RAW_TABLES})


def lineage_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows reconciled with the ledger, one row per file hash."""
    return lin.lineage_trace(_per_hash(spark, tables_dir), read_table(spark, tables_dir, "processed_files"))


def recover_interrupted_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows for loads that reached raw but were never recorded; they
    are appended to a ledger seeded from the given one, with new file ids, and
    exact repeats of their rows are left out of the raw tables."""
    ledger = read_table(spark, tables_dir, "processed_files")
    missing = lin.interrupted_loads(_per_hash(spark, tables_dir), ledger).cache()
    lake = Lake(spark, new_work_dir(spark, "recover"))
    lake.logs.create_if_absent()
    lake.logs.seed("processed_files", ledger)
    restored = numbered(missing, "file_hash", lake.logs.next_id("processed_files", "file_id"))
    lake.logs.append("processed_files", restored.withColumnRenamed("number", "file_id"))
    # A load that was retried before it was recorded may be stored twice.
    for table in RAW_TABLES:
        lake.write_raw(table, read_raw(spark, tables_dir, table).join(missing.select(F.col("file_hash").alias("_metadata_file_hash")), "_metadata_file_hash", "left_semi").distinct())
    return missing.select("file_hash", "file_name", "row_count", "processed_at")


def remove_retry_copies(lake: Lake, table: str, hashes: list[str]) -> None:
    """Rewrite the given hash partitions of a raw table without exact copies."""
    if not hashes:
        return
    rows = materialize(lake.read_raw(table).filter(F.col("_metadata_file_hash").isin(hashes)).distinct())
    lake.write_raw(table, rows)


def raw_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows stored more than once, per table and source file hash; the
    affected partitions are rewritten without copies in a work lake."""
    report = lin.retry_duplicates(_per_hash(spark, tables_dir)).cache()
    lake = Lake(spark, new_work_dir(spark, "retry_copies"))
    for table in RAW_TABLES:
        hashes = [r[0] for r in report.filter(F.col("table_name") == table).select("_metadata_file_hash").collect()]
        if hashes:
            affected = read_raw(spark, tables_dir, table).filter(F.col("_metadata_file_hash").isin(hashes))
            lake.write_raw(table, affected)
            remove_retry_copies(lake, table, hashes)
    return report


def trace_gmv_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's merchandise value by the files that its items and orders were loaded from."""
    items, orders = (stage_with_file(read_raw(spark, tables_dir, t), STAGING_SPECS[t]) for t in ("order_items", "orders"))
    return lin.trace_gmv_to_files(items, orders, read_table(spark, tables_dir, "processed_files"))
