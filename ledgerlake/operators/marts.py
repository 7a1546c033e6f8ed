"""Business models built from the staging tables.

None of the four staging tables gets a broadcast hint: all grow with order
volume. Joins are equi-joins on order or customer id, left to Catalyst and
AQE (which switches to a broadcast only from measured runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_rounded_ratio
from ledgerlake.functions.timestamps import whole_days

# Customer value segments by lifetime value: strictly above each bound.
HIGH_VALUE_ABOVE = 500
MEDIUM_VALUE_ABOVE = 100

# Dashboard labels of the KPI row, in column order (Portuguese, accents lost
# as in the published dashboards).
KPI_LABELS = [
    ("total_revenue", "Receita Total"),
    ("total_delivered_orders", "Total de Pedidos Entregues"),
    ("average_ticket", "Ticket Mdio"),
    ("avg_days_to_deliver", "Mdia Dias de Entrega"),
    ("delay_rate_percentage", "Taxa de Atraso (%)"),
    ("total_unique_customers", "Total de Clientes nicos"),
    ("high_value_customer_count", "Clientes de Alto Valor"),
]


def fct_sales(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order item and matching payment; gross = price + freight.

    Items of absent orders drop out; an item with no payment appears once
    with NULL payment fields. An order with 2 items and 3 payments gives 6
    rows, so summing gross overstates revenue by design.
    """
    i = items.select("order_id", "price", "freight_value")
    o = orders.select("order_id", "customer_id", "purchase_at", "order_status")
    p = payments.select("order_id", "payment_type", "payment_installments")
    return (
        i.join(o, "order_id", "inner")
        .join(p, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "purchase_at",
            "order_status",
            F.col("price").alias("price_amount"),
            F.col("freight_value").alias("freight_amount"),
            (F.col("price") + F.col("freight_value")).alias("gross_revenue_amount"),
            "payment_type",
            "payment_installments",
        )
    )


def fct_delivery_performance(orders: DataFrame) -> DataFrame:
    """Delivered orders with whole-day delivery time and delay.

    Status must be exactly 'delivered'. ``is_delayed`` is false when either
    time is unknown; ``is_data_error`` marks a missing delivery time.
    """
    delivered = F.col("delivered_customer_at")
    estimate = F.col("estimated_delivery_at")
    return orders.filter(F.col("order_status") == "delivered").select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_at",
        "delivered_customer_at",
        "estimated_delivery_at",
        whole_days(delivered, "purchase_at").alias("days_to_deliver"),
        whole_days(delivered, estimate).alias("delay_days"),
        F.coalesce(delivered > estimate, F.lit(False)).alias("is_delayed"),
        delivered.isNull().alias("is_data_error"),
    )


def segment(value_col: str = "lifetime_value"):
    v = F.col(value_col)
    return (
        F.when(v > HIGH_VALUE_ABOVE, "High Value")
        .when(v > MEDIUM_VALUE_ABOVE, "Medium Value")
        .otherwise("Low Value")
    )


def dim_customer_ltv(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``), over orders not 'canceled':
    distinct orders and sum / min / max / mean of per-order payment totals.

    Payments are totalled per order before any join (partial aggregation on
    the payment side), so the join fans out by customer rows only. Every
    customer-order pair counts, so a repeated customer row doubles its sums.
    """
    totals = payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_total"))
    live = orders.filter(F.col("order_status") != "canceled").select("order_id", "customer_id")
    pairs = (
        customers.select("customer_id", "customer_unique_id")
        .join(live, "customer_id", "inner")
        .join(totals, "order_id", "left")
    )
    return (
        pairs.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("order_total").cast("decimal(28,2)").alias("lifetime_value"),
            F.min("order_total").cast("decimal(28,2)").alias("min_order_value"),
            F.max("order_total").cast("decimal(28,2)").alias("max_order_value"),
            F.try_divide(F.sum("order_total").cast("double"), F.count("order_total")).alias("avg_order_value"),
        )
        .withColumn("customer_segment", segment())
    )


def mart_kpis(ltv: DataFrame, delivery: DataFrame) -> DataFrame:
    """The single headline KPI row.

    Both inputs are stacked (each row tagged with its side) and reduced by
    one global aggregation: one pass, partial aggregates per task, no join.
    Means and the delay rate are rounded exactly from their totals. The delay
    rate keeps undated deliveries in its denominator and is NULL when nothing
    was delivered.
    """
    people = ltv.select(
        F.lit(False).alias("_delivery"), "lifetime_value", "customer_unique_id", "customer_segment"
    )
    deliveries = delivery.select(F.lit(True).alias("_delivery"), "order_id", "days_to_deliver", "is_delayed")
    both = people.unionByName(deliveries, allowMissingColumns=True)
    totals = both.agg(
        F.sum("lifetime_value").cast("decimal(38,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_delivered_orders"),
        F.count("lifetime_value").alias("_values"),
        F.sum("days_to_deliver").alias("_days"),
        F.count("days_to_deliver").alias("_dated"),
        F.count_if(F.col("is_delayed")).alias("_delayed"),
        F.count_if(F.col("_delivery")).alias("_delivered_rows"),
        F.count_distinct("customer_unique_id").alias("total_unique_customers"),
        F.count_if(F.col("customer_segment") == "High Value").alias("high_value_customer_count"),
    )
    return totals.select(
        "total_revenue",
        "total_delivered_orders",
        exact_rounded_ratio("total_revenue", "_values", 2).alias("average_ticket"),
        exact_rounded_ratio("_days", "_dated", 1).alias("avg_days_to_deliver"),
        exact_rounded_ratio(F.col("_delayed") * F.lit(100), "_delivered_rows", 2).alias("delay_rate_percentage"),
        "total_unique_customers",
        "high_value_customer_count",
    )


def kpi_dashboard_labels(kpis: DataFrame) -> DataFrame:
    """The KPI row with the dashboard's column labels."""
    return kpis.select([F.col(name).alias(label) for name, label in KPI_LABELS])


def revenue_by_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders and paid revenue per status, highest revenue first.

    Unpaid orders drop out (inner join); canceled ones stay. Ties are broken
    by status, NULL last, so the order is total.
    """
    return (
        orders.select("order_id", "order_status")
        .join(payments.select("order_id", "payment_value"), "order_id", "inner")
        .groupBy("order_status")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("payment_value").cast("decimal(28,2)").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("order_status").asc_nulls_last())
    )
