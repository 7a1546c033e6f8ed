"""Quality and reporting jobs against independently written reference SQL."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.plans import quality, reporting
from ledgerlake.plans import quality_sql as qsql
from ledgerlake.plans import reporting_sql as rsql
from ledgerlake.plans.quality import checked_tables
from ledgerlake.plans.warehouse import staged_set
from tests.compare import assert_same, duckdb_over, rows_of_spark

CASES = [
    (quality.check_not_null, qsql.CHECK_NOT_NULL_SQL),
    (quality.check_unique, qsql.CHECK_UNIQUE_SQL),
    (quality.check_accepted_values, qsql.CHECK_ACCEPTED_VALUES_SQL),
    (quality.check_delivery_before_purchase, qsql.CHECK_DELIVERY_BEFORE_PURCHASE_SQL),
    (quality.check_orphaned_orders, qsql.CHECK_ORPHANED_ORDERS_SQL),
    (quality.check_orphaned_payments, qsql.CHECK_ORPHANED_PAYMENTS_SQL),
    (quality.quality_suite, qsql.QUALITY_SUITE_SQL),
    (quality.check_freshness, qsql.CHECK_FRESHNESS_SQL),
    (quality.job_health_summary, qsql.JOB_HEALTH_SUMMARY_SQL),
    (reporting.sales_kpis, rsql.SALES_KPIS_SQL),
    (reporting.monthly_gmv_ticket, rsql.MONTHLY_GMV_TICKET_SQL),
    (reporting.order_status_share, rsql.ORDER_STATUS_SHARE_SQL),
    (reporting.top_categories, rsql.TOP_CATEGORIES_SQL),
    (reporting.sales_by_state, rsql.SALES_BY_STATE_SQL),
    (reporting.lead_time_by_state, rsql.LEAD_TIME_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, scale, job, statement):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duckdb_over(folder), statement)


def test_suite_has_fourteen_rows(spark, small):
    assert quality.quality_suite(spark, small).count() == 14


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_approx_persons_within_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    from tests.compare import rows_of_sql
    from ledgerlake.plans.warehouse_sql import STAGING_CTES

    exact_sql = f"""WITH {STAGING_CTES}
    SELECT c.customer_state, CAST(date_trunc('month', o.purchase_at) AS DATE) AS month,
      count(DISTINCT c.customer_unique_id) AS persons
    FROM stg_customers c JOIN stg_orders o ON o.customer_id = c.customer_id GROUP BY 1, 2"""
    _, exact = rows_of_sql(duckdb_over(folder), exact_sql)
    got = {(r[0], r[1]): r[2] for r in rows_of_spark(reporting.approx_persons_by_state_month(spark, folder))}
    assert set(got) == {(r[0], r[1]) for r in exact}
    for state, month, n in exact:
        est = got[(state, month)]
        if n <= 1:
            assert est == n
        elif n < 1000:
            assert abs(est - n) <= 1
        else:
            assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_delivery_quantiles_rank_error(spark, request, scale):
    small = request.getfixturevalue(scale)
    from tests.compare import rows_of_sql
    from ledgerlake.plans.warehouse_sql import STAGING_CTES, FCT_DELIVERY_BODY
    import math

    sql = f"""WITH {STAGING_CTES}, d AS ({FCT_DELIVERY_BODY})
    SELECT CAST(date_trunc('month', purchase_at) AS DATE) AS month, list(days_to_deliver ORDER BY days_to_deliver)
    FROM d WHERE days_to_deliver IS NOT NULL GROUP BY 1"""
    _, rows = rows_of_sql(duckdb_over(small), sql)
    values = {m: list(v) for m, v in rows}
    got = rows_of_spark(reporting.delivery_days_quantiles(spark, small))
    assert {r[0] for r in got} == set(values)
    for month, deliveries, *ps in got:
        vals = values[month]
        n = len(vals)
        assert deliveries == n
        for q, p in zip([0.5, 0.9, 0.99], ps):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks, (month, p)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sales_are_checked_without_building_all_of_them(spark, small):
    staging = staged_set(spark, small)
    # More items without a price, made up for this test.
    staging["order_items"] = staging["order_items"].withColumn("price", F.when(F.crc32("order_id") % 7 != 0, F.col("price")))
    sales = marts.fct_sales(staging["order_items"], staging["orders"], staging["order_payments"]).where("gross_revenue_amount IS NULL")
    checked = checked_tables(staging)["fct_sales"]
    assert checked.count() == sales.count() > 0
    assert checked.exceptAll(sales).isEmpty()
