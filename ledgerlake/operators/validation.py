"""Staged rows marked with the data assertions they fail.

The checks follow the order of dependence: an order belongs to a customer only if that customer's row
passes, and a payment to an order only if the order's row does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import left_join_on_key
from ledgerlake.operators.quality import ORDER_STATUSES, PAYMENT_TYPES
from ledgerlake.operators.staging import LOAD_TIME

FAILED = "failed_checks"
# Column that names a record of each table, and the one that names its part.
RECORDS = {
    "customers": ("customer_id", None),
    "orders": ("order_id", None),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
}


def _mark(rows: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks.items()]))
    return rows.withColumn(FAILED, failed)


def _missing(*columns: str) -> Column:
    return F.array_contains(F.array(*[F.col(c).isNull() for c in columns]), True)


def _flag_among(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    return left_join_on_key(rows, keys.select(key).dropna().distinct().withColumn(flag, F.lit(True)), key)


def _flag_repeated(rows: DataFrame, key: str) -> DataFrame:
    return _flag_among(rows, rows.groupBy(key).count().where("count > 1"), key, "_repeated")


def passing(marked: DataFrame) -> DataFrame:
    """Rows that pass every check, as they were staged."""
    return marked.where(F.size(FAILED) == 0).drop(FAILED)


def mark_customers(customers: DataFrame) -> DataFrame:
    """Customers with the checks they fail: not_null and unique."""
    checks = {"not_null": _missing("customer_id", "customer_unique_id"), "unique": F.col("_repeated").isNotNull()}
    return _mark(_flag_repeated(customers, "customer_id"), checks).select(*customers.columns, FAILED)


def mark_orders(orders: DataFrame, valid_customers: DataFrame) -> DataFrame:
    """Orders with the checks they fail; they are orphaned without a valid customer."""
    rows = _flag_among(_flag_repeated(orders, "order_id"), valid_customers, "customer_id", "_owned")
    checks = {
        "not_null": _missing("order_id"),
        "unique": F.col("_repeated").isNotNull(),
        "accepted_values": ~F.col("order_status").isin(ORDER_STATUSES),
        "delivery_before_purchase": F.col("delivered_customer_at") < F.col("purchase_at"),
        "orphaned": F.col("_owned").isNull(),
    }
    return _mark(rows, checks).select(*orders.columns, FAILED)


def mark_items(items: DataFrame) -> DataFrame:
    """Order items with the check they fail: not_null."""
    return _mark(items, {"not_null": _missing("order_id", "product_id", "price", "freight_value")})


def mark_payments(payments: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Payments with the checks they fail; they are orphaned without a valid order."""
    checks = {
        "not_null": _missing("order_id"),
        "accepted_values": ~F.col("payment_type").isin(PAYMENT_TYPES),
        "orphaned": F.col("_owned").isNull(),
    }
    return _mark(_flag_among(payments, valid_orders, "order_id", "_owned"), checks).select(*payments.columns, FAILED)


def held_back(marked: DataFrame, table: str) -> DataFrame:
    """One row per row of ``table`` and check it fails, with its source file."""
    record, part = RECORDS[table]
    return marked.select(
        F.lit(table).alias("table_name"),
        F.explode(FAILED).alias("check_name"),
        F.col(record).alias("record_id"),
        (F.lit(None) if part is None else F.col(part)).cast("int").alias("record_part"),
        F.col(LOAD_TIME).alias("loaded_at"),
        F.col("_metadata_source_file").alias("source_file"),
    )
