"""Lineage between raw rows and the file ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import table_from_file_name


def raw_by_hash(raw: dict[str, DataFrame]) -> DataFrame:
    """Per (table, file hash): all rows, distinct rows, source file, newest load."""
    parts = []
    for table, df in raw.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            per_row.groupBy("_metadata_file_hash").agg(
                F.sum("_copies").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.min("_metadata_source_file").alias("source_file"),
                F.max("_metadata_ingested_at").cast("timestamp_ntz").alias("newest_load"),
            ).withColumn("table_name", F.lit(table))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lineage_trace(per_hash: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per file hash in raw or in the ledger, reconciling row counts."""
    raw_side = per_hash.groupBy(F.col("_metadata_file_hash").alias("file_hash")).agg(
        F.min("table_name").alias("raw_table"),
        F.min("source_file").alias("raw_source"),
        F.sum("rows").cast("long").alias("raw_rows"),
    )
    ledger_side = ledger.select(
        "file_hash",
        F.col("file_name").alias("ledger_name"),
        F.col("row_count").cast("long").alias("ledger_rows"),
    )
    joined = raw_side.join(ledger_side, "file_hash", "full")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("ledger_rows").isNull(), "missing_in_ledger")
        .when((F.col("ledger_rows") > 0) & (raw_rows == 0), "missing_in_raw")
        .when(F.col("ledger_rows") != raw_rows, "count_mismatch")
        .otherwise("match")
    )
    return joined.select(
        "file_hash",
        F.coalesce(F.col("raw_table"), table_from_file_name("ledger_name")).alias("table_name"),
        F.coalesce(F.col("ledger_name"), F.col("raw_source")).alias("source_file"),
        "ledger_rows",
        raw_rows.alias("raw_rows"),
        status.alias("status"),
    )


def interrupted_loads(per_hash: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hashes that reached raw but have no ledger row: the ledger rows to
    restore (row count = distinct rows, so retried copies count once)."""
    return (
        per_hash.join(ledger.select("file_hash").withColumnRenamed("file_hash", "_metadata_file_hash"), "_metadata_file_hash", "left_anti")
        .groupBy(F.col("_metadata_file_hash").alias("file_hash"))
        .agg(
            F.min("source_file").alias("file_name"),
            F.sum("distinct_rows").cast("long").alias("row_count"),
            F.max("newest_load").alias("processed_at"),
        )
    )


def retry_duplicates(per_hash: DataFrame) -> DataFrame:
    """(table, file hash) holding exact copies of rows, lineage included."""
    return per_hash.filter(F.col("rows") > F.col("distinct_rows")).select(
        "table_name",
        "_metadata_file_hash",
        "rows",
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("extra_copies"),
    )


def trace_gmv_to_files(items: DataFrame, orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Merchandise value per purchase month and pair of source files: those of the item and of its order.

    ``items`` and ``orders`` are staged rows that name their file. Lines are totalled per pair of
    files before the ledger is looked up.
    """
    side = lambda rows, name, *columns: rows.select(
        "order_id", *columns, F.col("_metadata_file_hash").alias(f"{name}_file_hash"), F.col("_metadata_source_file").alias(f"{name}_file")
    )
    lines = side(items, "item", "price", "freight_value").join(side(orders, "order", "purchase_at"), "order_id")
    totals = lines.groupBy(F.trunc(F.to_date("purchase_at"), "month").alias("month"), "item_file_hash", "order_file_hash").agg(
        F.min("item_file").alias("item_file"),
        F.min("order_file").alias("order_file"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0)).cast("decimal(38,2)").alias("gmv"),
    )
    for name in ("item", "order"):
        known = ledger.select(F.col("file_hash").alias(f"{name}_file_hash"), F.lit(True).alias(f"_{name}_known")).distinct()
        totals = totals.join(known, f"{name}_file_hash", "left")
    return totals.select(
        "month", "item_file_hash", "order_file_hash", "item_file", "order_file", "items", "gmv",
        (F.col("_item_known").isNotNull() & F.col("_order_known").isNotNull()).alias("in_ledger"),
    )
