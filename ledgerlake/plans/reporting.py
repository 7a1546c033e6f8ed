"""Dashboard reporting jobs over freshly staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import consumption, delivery_risk, history, marts, reporting, sellers
from ledgerlake.plans.warehouse import staged
from ledgerlake.session import new_work_dir
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.tables import read_raw, read_table

# Orders from here on are scored, those before are learned from.
RISK_SINCE = dt.datetime(2023, 7, 1)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.sales_lines(staged(spark, tables_dir, "order_items"), staged(spark, tables_dir, "orders"))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV, distinct orders and average ticket over all sales lines."""
    return reporting.sales_kpis(_lines(spark, tables_dir))


def monthly_gmv_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV, orders and average ticket per purchase month."""
    return reporting.monthly_gmv_ticket(_lines(spark, tables_dir))


def order_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status and their share of all orders."""
    return reporting.order_status_share(staged(spark, tables_dir, "orders"))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten product categories with the most item revenue."""
    return reporting.top_categories(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "category_names")
    )


def sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons, orders and GMV per customer state."""
    return reporting.sales_by_state(_lines(spark, tables_dir), staged(spark, tables_dir, "customers"))


def lead_time_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivery days and delayed share per customer state."""
    delivery = marts.fct_delivery_performance(staged(spark, tables_dir, "orders"))
    view = consumption.view_delivery_analysis(delivery, staged(spark, tables_dir, "customers"))
    return reporting.lead_time_by_state(view)


def approx_persons_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying persons per customer state and purchase month."""
    return reporting.approx_persons_by_state_month(staged(spark, tables_dir, "customers"), staged(spark, tables_dir, "orders"))


def delivery_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail of delivery days per purchase month."""
    return reporting.delivery_days_quantiles(marts.fct_delivery_performance(staged(spark, tables_dir, "orders")))


def seller_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's share of items and revenue, rank and cumulative share."""
    return sellers.seller_concentration(staged(spark, tables_dir, "order_items"), staged(spark, tables_dir, "orders"))


def seller_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's late dispatches, late deliveries, delivery days and freight."""
    return sellers.seller_performance(staged(spark, tables_dir, "order_items"), staged(spark, tables_dir, "orders"))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons who buy again in the months after their first purchase."""
    return reporting.customer_cohorts(staged(spark, tables_dir, "customers"), staged(spark, tables_dir, "orders"))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of each order's items against its payments."""
    return reporting.payment_reconciliation(*[staged(spark, tables_dir, t) for t in ("orders", "order_items", "order_payments")])


def gmv_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's merchandise value as reported on every load day."""
    return history.gmv_restatements(read_raw(spark, tables_dir, "orders"), read_raw(spark, tables_dir, "order_items"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer's person and place, stored as a table."""
    store = TableStore(spark, new_work_dir(spark, "customer_history"))
    return store.write("customer_history", history.customer_history(read_raw(spark, tables_dir, "customers")))


def delivery_delay_risk(spark: SparkSession, tables_dir: str, since: dt.datetime = RISK_SINCE) -> DataFrame:
    """Chance of late delivery of each order bought since ``since``, learned from earlier ones."""
    tables = [staged(spark, tables_dir, t) for t in ("orders", "customers", "order_items", "order_payments")]
    return delivery_risk.late_probability(*tables, since)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month, status, state and category, with all subtotals."""
    return reporting.sales_cube(_lines(spark, tables_dir), staged(spark, tables_dir, "customers"), read_table(spark, tables_dir, "products"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same order and their lift."""
    return reporting.products_bought_together(_lines(spark, tables_dir))


def city_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agreed name of every city spelling."""
    return reporting.city_directory(staged(spark, tables_dir, "customers"))
