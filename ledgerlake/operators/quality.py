"""Data quality assertions over the staged tables and the sales fact.

Each ``check_*`` returns the offending rows; an assertion passes when none
come back. The suite turns them into one (check, table, column, failures,
passed) row per assertion with aggregates only, so nothing but counts ever
reaches the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.timestamps import ntz_literal
from ledgerlake.operators.joins import anti_join_on_keys, split_repeated

# Allowed values of order status and payment type.
ORDER_STATUSES = ["delivered", "shipped", "canceled", "invoiced", "processing", "approved", "unavailable", "created"]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]

# (table, column, column identifying the row) of every not-NULL assertion.
NOT_NULL_USES = [
    ("stg_orders", "order_id", "order_id"),
    ("stg_order_items", "order_id", "order_id"),
    ("stg_order_payments", "order_id", "order_id"),
    ("stg_customers", "customer_id", "customer_id"),
    ("stg_customers", "customer_unique_id", "customer_id"),
    ("stg_order_items", "product_id", "order_id"),
    ("fct_sales", "gross_revenue_amount", "order_id"),
]
UNIQUE_USES = [("stg_orders", "order_id"), ("stg_customers", "customer_id")]
ACCEPTED_VALUE_USES = [
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("stg_order_payments", "payment_type", PAYMENT_TYPES),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per assertion and offending row: (table_name, column_name, row_ref)."""
    return _union(
        [
            tables[t]
            .filter(F.col(c).isNull())
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(ref).cast("string").alias("row_ref"))
            for t, c, ref in NOT_NULL_USES
        ]
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values held by more than one row, with their row counts."""
    return _union(
        [
            tables[t]
            .filter(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
            for t, c in UNIQUE_USES
        ]
    )


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values outside the allowed list, with row counts.
    Comparison is exact: 'Delivered' and 'delivered ' are bad values."""
    return _union(
        [
            tables[t]
            .filter(F.col(c).isNotNull() & ~F.col(c).isin(allowed))
            .groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
            for t, c, allowed in ACCEPTED_VALUE_USES
        ]
    )


def check_delivery_before_purchase(orders: DataFrame) -> DataFrame:
    """Orders of any status delivered strictly before purchase."""
    return orders.filter(F.col("delivered_customer_at") < F.col("purchase_at")).select(
        "order_id", "purchase_at", "delivered_customer_at"
    )


def check_orphaned_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is NULL or matches no customer (anti join)."""
    return anti_join_on_keys(orders.select("order_id", "customer_id"), customers, ["customer_id"]).select("order_id")


def check_orphaned_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order id is NULL or matches no order, one row per payment."""
    return anti_join_on_keys(payments.select("order_id", "payment_sequential"), orders, ["order_id"]).select(
        "order_id", "payment_sequential"
    )


def quality_results(tables: dict[str, DataFrame]) -> DataFrame:
    """The fourteen assertions as (check_name, table_name, column_name, failures, passed)."""
    parts = []
    for t, c, _ in NOT_NULL_USES:
        parts.append(
            tables[t].agg(F.count_if(F.col(c).isNull()).alias("failures")).select(
                F.lit("not_null").alias("check_name"), F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "failures"
            )
        )
    for t, c in UNIQUE_USES:
        _, maybe_repeated = split_repeated(tables[t].filter(F.col(c).isNotNull()), [c])
        parts.append(
            maybe_repeated.groupBy(c)
            .count()
            .agg(F.count_if(F.col("count") > 1).alias("failures"))
            .select(F.lit("unique").alias("check_name"), F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "failures")
        )
    for t, c, allowed in ACCEPTED_VALUE_USES:
        parts.append(
            tables[t]
            .filter(F.col(c).isNotNull() & ~F.col(c).isin(allowed))
            .agg(F.count_distinct(c).alias("failures"))
            .select(
                F.lit("accepted_values").alias("check_name"), F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "failures"
            )
        )
    row_checks = [
        ("delivery_before_purchase", "stg_orders", check_delivery_before_purchase(tables["stg_orders"])),
        ("orphaned_orders", "stg_orders", check_orphaned_orders(tables["stg_orders"], tables["stg_customers"])),
        (
            "orphaned_payments",
            "stg_order_payments",
            check_orphaned_payments(tables["stg_order_payments"], tables["stg_orders"]),
        ),
    ]
    for name, t, rows in row_checks:
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(name).alias("check_name"),
                F.lit(t).alias("table_name"),
                F.lit(None).cast("string").alias("column_name"),
                "failures",
            )
        )
    return _union(parts).select(
        "check_name", "table_name", "column_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed")
    )


def check_freshness(raw: dict[str, DataFrame], as_of: dt.datetime, max_hours: int = 24) -> DataFrame:
    """Per raw table: newest load time and whether it is at most ``max_hours``
    old at ``as_of``; an empty table fails."""
    limit = ntz_literal(as_of) - F.make_dt_interval(hours=F.lit(max_hours))
    parts = [
        df.agg(F.max("_metadata_ingested_at").cast("timestamp_ntz").alias("newest_at")).select(
            F.lit(t).alias("table_name"), "newest_at", F.coalesce(F.col("newest_at") >= limit, F.lit(False)).alias("passed")
        )
        for t, df in raw.items()
    ]
    return _union(parts)


def job_health_summary(audit: DataFrame) -> DataFrame:
    """Per job name: runs, failures, still running, rows, duration, last failure."""
    return audit.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.sum("rows_processed").cast("long").alias("rows_processed"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        F.max(F.when(F.col("status") == "FAILED", F.col("start_time"))).cast("timestamp_ntz").alias("last_failure_at"),
    )
