"""Staging and model jobs against independently written reference SQL."""

import pytest

from ledgerlake.plans import warehouse
from ledgerlake.plans import warehouse_sql as sql
from tests.compare import assert_same, duckdb_over

CASES = [
    ("stg_orders", sql.STG_ORDERS_SQL),
    ("stg_customers", sql.STG_CUSTOMERS_SQL),
    ("stg_order_items", sql.STG_ORDER_ITEMS_SQL),
    ("stg_order_payments", sql.STG_ORDER_PAYMENTS_SQL),
    ("fct_sales", sql.FCT_SALES_SQL),
    ("fct_delivery_performance", sql.FCT_DELIVERY_PERFORMANCE_SQL),
    ("dim_customer_ltv", sql.DIM_CUSTOMER_LTV_SQL),
    ("mart_kpis", sql.MART_KPIS_SQL),
    ("view_sales_dashboard", sql.VIEW_SALES_DASHBOARD_SQL),
    ("view_delivery_analysis", sql.VIEW_DELIVERY_ANALYSIS_SQL),
    ("view_customer_segments", sql.VIEW_CUSTOMER_SEGMENTS_SQL),
    ("high_watermark", sql.HIGH_WATERMARK_SQL),
    ("keyed_upsert", sql.KEYED_UPSERT_SQL),
    ("conform_to_registry", sql.CONFORM_TO_REGISTRY_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, scale, name, statement):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(warehouse, name)(spark, folder), duckdb_over(folder), statement)


def test_revenue_by_status_is_ordered(spark, small):
    assert_same(
        warehouse.revenue_by_status(spark, small), duckdb_over(small), sql.REVENUE_BY_STATUS_SQL, ordered=True
    )
