"""Reference SQL (DuckDB dialect) stating what the quality jobs return."""

from ledgerlake.plans.warehouse_sql import FCT_SALES_BODY, STAGING_CTES

_STATUSES = "'delivered','shipped','canceled','invoiced','processing','approved','unavailable','created'"
_PAYMENT_TYPES = "'credit_card','boleto','voucher','debit_card','not_defined'"

_NOT_NULL = [
    ("stg_orders", "order_id", "order_id"),
    ("stg_order_items", "order_id", "order_id"),
    ("stg_order_payments", "order_id", "order_id"),
    ("stg_customers", "customer_id", "customer_id"),
    ("stg_customers", "customer_unique_id", "customer_id"),
    ("stg_order_items", "product_id", "order_id"),
    ("fct_sales", "gross_revenue_amount", "order_id"),
]

CHECK_NOT_NULL_SQL = f"WITH {STAGING_CTES}, fct_sales AS ({FCT_SALES_BODY})\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({r} AS VARCHAR) AS row_ref FROM {t} WHERE {c} IS NULL"
    for t, c, r in _NOT_NULL
)

CHECK_UNIQUE_SQL = f"""WITH {STAGING_CTES}
SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, order_id AS value, count(*) AS occurrences
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers', 'customer_id', customer_id, count(*)
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {STAGING_CTES}
SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, order_status AS value, count(*) AS occurrences
FROM stg_orders WHERE order_status NOT IN ({_STATUSES}) GROUP BY order_status
UNION ALL
SELECT 'stg_order_payments', 'payment_type', payment_type, count(*)
FROM stg_order_payments WHERE payment_type NOT IN ({_PAYMENT_TYPES}) GROUP BY payment_type"""

CHECK_DELIVERY_BEFORE_PURCHASE_SQL = f"""WITH {STAGING_CTES}
SELECT order_id, purchase_at, delivered_customer_at FROM stg_orders WHERE delivered_customer_at < purchase_at"""

CHECK_ORPHANED_ORDERS_SQL = f"""WITH {STAGING_CTES}
SELECT o.order_id FROM stg_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)"""

CHECK_ORPHANED_PAYMENTS_SQL = f"""WITH {STAGING_CTES}
SELECT p.order_id, p.payment_sequential FROM stg_order_payments p
WHERE p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id)"""

QUALITY_SUITE_SQL = f"""WITH {STAGING_CTES}, fct_sales AS ({FCT_SALES_BODY}),
r AS (
""" + "\nUNION ALL\n".join(
    f"SELECT 'not_null' AS check_name, '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {t}"
    for t, c, _ in _NOT_NULL
) + f"""
UNION ALL SELECT 'unique', 'stg_orders', 'order_id', (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'unique', 'stg_customers', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'accepted_values', 'stg_orders', 'order_status', (SELECT count(DISTINCT order_status) FROM stg_orders WHERE order_status NOT IN ({_STATUSES}))
UNION ALL SELECT 'accepted_values', 'stg_order_payments', 'payment_type', (SELECT count(DISTINCT payment_type) FROM stg_order_payments WHERE payment_type NOT IN ({_PAYMENT_TYPES}))
UNION ALL SELECT 'delivery_before_purchase', 'stg_orders', NULL, (SELECT count(*) FROM stg_orders WHERE delivered_customer_at < purchase_at)
UNION ALL SELECT 'orphaned_orders', 'stg_orders', NULL, (SELECT count(*) FROM stg_orders o WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'orphaned_payments', 'stg_order_payments', NULL, (SELECT count(*) FROM stg_order_payments p WHERE p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id))
)
SELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r"""

CHECK_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(_metadata_ingested_at) AS newest_at, "
    f"coalesce(max(_metadata_ingested_at) >= TIMESTAMP '2024-01-02 00:00:00' - INTERVAL 24 HOUR, false) AS passed "
    f"FROM raw_{t}"
    for t in ["customers", "orders", "order_items", "order_payments"]
)

JOB_HEALTH_SUMMARY_SQL = """SELECT job_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'RUNNING') AS running,
  CAST(sum(rows_processed) AS BIGINT) AS rows_processed,
  avg(duration_seconds) AS mean_duration_seconds,
  max(duration_seconds) AS max_duration_seconds,
  max(start_time) FILTER (WHERE status = 'FAILED') AS last_failure_at
FROM audit_jobs GROUP BY job_name"""

