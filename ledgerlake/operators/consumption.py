"""Consumption tables behind the dashboards, with their display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import left_join_on_key

# Dashboard labels, in column order (Portuguese, accents lost as published).
SALES_DASHBOARD_LABELS = [
    ("order_id", "ID Pedido"),
    ("purchase_at", "Data do Pedido"),
    ("order_status", "Status"),
    ("customer_city", "Cidade"),
    ("customer_state", "Estado"),
    ("price_amount", "Valor Item"),
    ("freight_amount", "Frete"),
    ("gross_revenue_amount", "Total Bruto"),
    ("payment_type", "Forma de Pagamento"),
    ("payment_installments", "Parcelas"),
]
DELIVERY_ANALYSIS_LABELS = [
    ("order_id", "order_id"),
    ("purchase_at", "Data da Compra"),
    ("delivered_customer_at", "Data de Entrega"),
    ("estimated_delivery_at", "Data Estimada"),
    ("days_to_deliver", "Dias para Entrega"),
    ("delay_days", "Dias de Atraso"),
    ("is_delayed", "Atrasado?"),
    ("customer_city", "Cidade"),
    ("customer_state", "Estado"),
]
CUSTOMER_SEGMENTS_LABELS = [
    ("customer_unique_id", "ID nico Cliente"),
    ("total_orders", "Total de Pedidos"),
    ("lifetime_value", "Valor Total Gasto (LTV)"),
    ("avg_order_value", "Ticket Mdio"),
    ("customer_segment", "Segmento de Valor"),
]


def _place(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_city", "customer_state")


def view_sales_dashboard(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact with every customer row's city and state (left join)."""
    return left_join_on_key(sales, _place(customers), "customer_id").select(
        [name for name, _ in SALES_DASHBOARD_LABELS]
    )


def view_delivery_analysis(delivery: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery performance with every customer row's city and state."""
    return left_join_on_key(delivery, _place(customers), "customer_id").select(
        [name for name, _ in DELIVERY_ANALYSIS_LABELS]
    )


def view_customer_segments(ltv: DataFrame) -> DataFrame:
    """Each person's orders, lifetime value, mean order value and segment."""
    return ltv.select([name for name, _ in CUSTOMER_SEGMENTS_LABELS])


def with_labels(df: DataFrame, labels: list[tuple[str, str]]) -> DataFrame:
    """Rename columns to the dashboard labels; spaces, '(%)' and '?' survive Parquet."""
    return df.select([F.col(name).alias(label) for name, label in labels])
