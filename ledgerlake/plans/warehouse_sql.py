"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Written independently of the DataFrame code, over the lake's tables
registered as views under their own names; the tests run each statement and
compare it with the job. Means are rounded from integer cents, because
rounding a binary double can land on the other side of a half.
"""

_TS = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"


def _ts(col: str, alias: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_TS}) THEN TRY_CAST({col} AS TIMESTAMP) END AS {alias}"


def _int(col: str) -> str:
    return f"CAST(TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,6)) AS INTEGER)"


def _money(col: str) -> str:
    return (
        f"CAST(ROUND(CAST(TRY_CAST(CAST({col} AS VARCHAR) AS DOUBLE) AS DECIMAL(38,6)), 2) "
        "AS DECIMAL(18,2))"
    )


def _current(raw_select: str, key: list[str]) -> str:
    keys = ", ".join(key)
    on = " AND ".join(f"t.{k} = l.{k}" for k in key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    not_nulls = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return f"""(
  WITH typed AS (SELECT DISTINCT * FROM ({raw_select}))
  SELECT t.* FROM typed t
  JOIN (SELECT {keys}, max(_metadata_ingested_at) AS m FROM typed WHERE {not_nulls} GROUP BY {keys}) l
    ON {on} AND t._metadata_ingested_at = l.m
  UNION ALL
  SELECT * FROM typed WHERE {nulls}
)"""


TYPED_ORDERS_SQL = f"""SELECT order_id, customer_id, order_status,
  {_ts('order_purchase_timestamp', 'purchase_at')},
  {_ts('order_approved_at', 'approved_at')},
  {_ts('order_delivered_carrier_date', 'delivered_carrier_at')},
  {_ts('order_delivered_customer_date', 'delivered_customer_at')},
  {_ts('order_estimated_delivery_date', 'estimated_delivery_at')},
  _metadata_ingested_at, _metadata_source_file
FROM raw_orders"""

TYPED_CUSTOMERS_SQL = f"""SELECT customer_id, customer_unique_id,
  {_int('customer_zip_code_prefix')} AS customer_zip_code_prefix,
  customer_city, customer_state, _metadata_ingested_at, _metadata_source_file
FROM raw_customers"""

TYPED_ORDER_ITEMS_SQL = f"""SELECT order_id, {_int('order_item_id')} AS order_item_id,
  product_id, seller_id, {_ts('shipping_limit_date', 'shipping_limit_at')},
  {_money('price')} AS price, {_money('freight_value')} AS freight_value,
  _metadata_ingested_at, _metadata_source_file
FROM raw_order_items"""

TYPED_ORDER_PAYMENTS_SQL = f"""SELECT order_id, {_int('payment_sequential')} AS payment_sequential,
  payment_type, {_int('payment_installments')} AS payment_installments,
  {_money('payment_value')} AS payment_value,
  _metadata_ingested_at, _metadata_source_file
FROM raw_order_payments"""

STG_ORDERS_SQL = "SELECT * FROM " + _current(TYPED_ORDERS_SQL, ["order_id"])
STG_CUSTOMERS_SQL = "SELECT * FROM " + _current(TYPED_CUSTOMERS_SQL, ["customer_id"])
STG_ORDER_ITEMS_SQL = "SELECT * FROM " + _current(TYPED_ORDER_ITEMS_SQL, ["order_id", "order_item_id"])
STG_ORDER_PAYMENTS_SQL = "SELECT * FROM " + _current(
    TYPED_ORDER_PAYMENTS_SQL, ["order_id", "payment_sequential"]
)

# Staging as common table expressions, shared by the model statements.
STAGING_CTES = f"""stg_orders AS ({STG_ORDERS_SQL}),
stg_customers AS ({STG_CUSTOMERS_SQL}),
stg_order_items AS ({STG_ORDER_ITEMS_SQL}),
stg_order_payments AS ({STG_ORDER_PAYMENTS_SQL})"""

FCT_SALES_BODY = """SELECT o.order_id, o.customer_id, o.purchase_at, o.order_status,
  i.price AS price_amount, i.freight_value AS freight_amount,
  CAST(i.price + i.freight_value AS DECIMAL(19,2)) AS gross_revenue_amount,
  p.payment_type, p.payment_installments
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_order_payments p ON p.order_id = i.order_id"""

FCT_DELIVERY_BODY = """SELECT order_id, customer_id, order_status, purchase_at,
  delivered_customer_at, estimated_delivery_at,
  CAST(trunc((epoch(delivered_customer_at) - epoch(purchase_at)) / 86400) AS INTEGER) AS days_to_deliver,
  CAST(trunc((epoch(delivered_customer_at) - epoch(estimated_delivery_at)) / 86400) AS INTEGER) AS delay_days,
  coalesce(delivered_customer_at > estimated_delivery_at, false) AS is_delayed,
  delivered_customer_at IS NULL AS is_data_error
FROM stg_orders WHERE order_status = 'delivered'"""

DIM_LTV_BODY = """SELECT c.customer_unique_id,
  count(DISTINCT o.order_id) AS total_orders,
  CAST(sum(t.total) AS DECIMAL(28,2)) AS lifetime_value,
  CAST(min(t.total) AS DECIMAL(28,2)) AS min_order_value,
  CAST(max(t.total) AS DECIMAL(28,2)) AS max_order_value,
  CAST(sum(t.total) AS DOUBLE) / count(t.total) AS avg_order_value,
  CASE WHEN sum(t.total) > 500 THEN 'High Value' WHEN sum(t.total) > 100 THEN 'Medium Value'
       ELSE 'Low Value' END AS customer_segment
FROM stg_customers c
JOIN stg_orders o ON o.customer_id = c.customer_id AND o.order_status <> 'canceled'
LEFT JOIN (SELECT order_id, sum(payment_value) AS total FROM stg_order_payments GROUP BY order_id) t
  ON t.order_id = o.order_id
GROUP BY c.customer_unique_id"""

FCT_SALES_SQL = f"WITH {STAGING_CTES} {FCT_SALES_BODY}"
FCT_DELIVERY_PERFORMANCE_SQL = f"WITH {STAGING_CTES} {FCT_DELIVERY_BODY}"
DIM_CUSTOMER_LTV_SQL = f"WITH {STAGING_CTES} {DIM_LTV_BODY}"


def _round_half_away(num: str, den: str, places: int) -> str:
    """Exact round-half-away-from-zero of num/den (integers) to ``places``."""
    return (
        f"CAST(CAST(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))) AS DOUBLE) "
        f"/ {10 ** places} AS DECIMAL(38,{places}))"
    )


MART_KPIS_SQL = f"""WITH {STAGING_CTES},
l AS ({DIM_LTV_BODY}), d AS ({FCT_DELIVERY_BODY}),
la AS (SELECT CAST(sum(lifetime_value) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(lifetime_value) * 100 AS HUGEINT) AS cents, count(lifetime_value) AS n,
         count(DISTINCT customer_unique_id) AS total_unique_customers,
         count(*) FILTER (WHERE customer_segment = 'High Value') AS high_value_customer_count
       FROM l),
da AS (SELECT count(DISTINCT order_id) AS total_delivered_orders,
         CAST(sum(days_to_deliver) AS HUGEINT) AS days, count(days_to_deliver) AS nd,
         count(*) FILTER (WHERE is_delayed) AS delayed, count(*) AS nall
       FROM d)
SELECT total_revenue, total_delivered_orders,
  CASE WHEN n > 0 THEN {_round_half_away('cents', 'n', 2)} END AS average_ticket,
  CASE WHEN nd > 0 THEN {_round_half_away('days * 10', 'nd', 1)} END AS avg_days_to_deliver,
  CASE WHEN nall > 0 THEN {_round_half_away('CAST(delayed AS HUGEINT) * 10000', 'nall', 2)} END
    AS delay_rate_percentage,
  total_unique_customers, high_value_customer_count
FROM la, da"""

VIEW_SALES_DASHBOARD_SQL = f"""WITH {STAGING_CTES}, s AS ({FCT_SALES_BODY})
SELECT s.order_id, s.purchase_at, s.order_status, c.customer_city, c.customer_state,
  s.price_amount, s.freight_amount, s.gross_revenue_amount, s.payment_type, s.payment_installments
FROM s LEFT JOIN stg_customers c ON c.customer_id = s.customer_id"""

VIEW_DELIVERY_ANALYSIS_SQL = f"""WITH {STAGING_CTES}, d AS ({FCT_DELIVERY_BODY})
SELECT d.order_id, d.purchase_at, d.delivered_customer_at, d.estimated_delivery_at,
  d.days_to_deliver, d.delay_days, d.is_delayed, c.customer_city, c.customer_state
FROM d LEFT JOIN stg_customers c ON c.customer_id = d.customer_id"""

VIEW_CUSTOMER_SEGMENTS_SQL = f"""WITH {STAGING_CTES}, l AS ({DIM_LTV_BODY})
SELECT customer_unique_id, total_orders, lifetime_value, avg_order_value, customer_segment FROM l"""

REVENUE_BY_STATUS_SQL = f"""WITH {STAGING_CTES}
SELECT o.order_status, count(DISTINCT o.order_id) AS total_orders,
  CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS total_revenue
FROM stg_orders o JOIN stg_order_payments p ON p.order_id = o.order_id
GROUP BY o.order_status
ORDER BY total_revenue DESC NULLS LAST, o.order_status ASC NULLS LAST"""

HIGH_WATERMARK_SQL = """SELECT * FROM raw_orders
WHERE _metadata_ingested_at > TIMESTAMP '2023-06-01 02:10:00'"""

KEYED_UPSERT_SQL = f"""WITH typed AS ({TYPED_ORDER_ITEMS_SQL}),
target AS (SELECT * FROM {_current(
    TYPED_ORDER_ITEMS_SQL + " WHERE _metadata_ingested_at <= TIMESTAMP '2023-06-01 02:25:00'",
    ["order_id", "order_item_id"],
)}),
batch AS (SELECT DISTINCT * FROM typed WHERE _metadata_ingested_at > TIMESTAMP '2023-06-01 02:25:00')
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_id = t.order_id AND b.order_item_id = t.order_item_id)
UNION ALL SELECT * FROM batch"""

CONFORM_TO_REGISTRY_SQL = f"""SELECT order_id, customer_id, order_status,
  {_ts('order_purchase_timestamp', 'order_purchase_timestamp')},
  {_ts('order_approved_at', 'order_approved_at')},
  {_ts('order_delivered_carrier_date', 'order_delivered_carrier_date')},
  {_ts('order_delivered_customer_date', 'order_delivered_customer_date')},
  {_ts('order_estimated_delivery_date', 'order_estimated_delivery_date')},
  NOT (
    (order_purchase_timestamp IS NOT NULL AND NOT coalesce(regexp_matches(order_purchase_timestamp, {_TS}) AND TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL, false))
    OR (order_approved_at IS NOT NULL AND NOT coalesce(regexp_matches(order_approved_at, {_TS}) AND TRY_CAST(order_approved_at AS TIMESTAMP) IS NOT NULL, false))
    OR (order_delivered_carrier_date IS NOT NULL AND NOT coalesce(regexp_matches(order_delivered_carrier_date, {_TS}) AND TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) IS NOT NULL, false))
    OR (order_delivered_customer_date IS NOT NULL AND NOT coalesce(regexp_matches(order_delivered_customer_date, {_TS}) AND TRY_CAST(order_delivered_customer_date AS TIMESTAMP) IS NOT NULL, false))
    OR (order_estimated_delivery_date IS NOT NULL AND NOT coalesce(regexp_matches(order_estimated_delivery_date, {_TS}) AND TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) IS NOT NULL, false))
  ) AS conforms
FROM raw_orders"""


_TYPED = {
    "customers": (TYPED_CUSTOMERS_SQL, ["customer_id"]),
    "orders": (TYPED_ORDERS_SQL, ["order_id"]),
    "order_items": (TYPED_ORDER_ITEMS_SQL, ["order_id", "order_item_id"]),
    "order_payments": (TYPED_ORDER_PAYMENTS_SQL, ["order_id", "payment_sequential"]),
}


def _catch_up(table: str) -> str:
    """Per load L: a row is staged after L when it was loaded at or before L
    and no later load up to L holds its key (brute force over all loads)."""
    typed, key = _TYPED[table]
    keys = ", ".join(key)
    null_key = " OR ".join(f"r.{k} IS NULL" for k in key)
    same_key = " AND ".join(f"p.{k} = r.{k}" for k in key)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return f"""(WITH rows AS (SELECT DISTINCT * FROM ({typed})),
loads AS (SELECT DISTINCT _metadata_ingested_at AS loaded_at FROM rows),
pairs AS (SELECT DISTINCT {keys}, _metadata_ingested_at AS t FROM rows WHERE {not_null})
SELECT '{table}' AS table_name, l.loaded_at,
  (SELECT count(*) FROM rows r WHERE r._metadata_ingested_at = l.loaded_at) AS batch_rows,
  (SELECT count(*) FROM rows r WHERE r._metadata_ingested_at <= l.loaded_at
     AND ({null_key} OR NOT EXISTS (SELECT 1 FROM pairs p WHERE {same_key}
       AND p.t > r._metadata_ingested_at AND p.t <= l.loaded_at))) AS staged_rows
FROM loads l)"""


STAGING_CATCH_UP_SQL = "\nUNION ALL\n".join(f"SELECT * FROM {_catch_up(t)}" for t in _TYPED)

FULL_REFRESH_STAGING_SQL = f"WITH {STAGING_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM stg_{t}) AS full_rows, "
    f"(SELECT count(*) FROM stg_{t}) AS incremental_rows, CAST(0 AS BIGINT) AS rows_only_in_full, "
    f"CAST(0 AS BIGINT) AS rows_only_in_incremental"
    for t in _TYPED
)

REFRESH_WAREHOUSE_SQL = f"""WITH {STAGING_CTES},
fct_sales AS ({FCT_SALES_BODY}), fct_delivery_performance AS ({FCT_DELIVERY_BODY}),
dim_customer_ltv AS ({DIM_LTV_BODY})
""" + "\nUNION ALL\n".join(
    [f"SELECT 'stg_{t}' AS table_name, count(*) AS row_count FROM stg_{t}" for t in _TYPED]
    + [
        "SELECT 'fct_sales', count(*) FROM fct_sales",
        "SELECT 'fct_delivery_performance', count(*) FROM fct_delivery_performance",
        "SELECT 'dim_customer_ltv', count(*) FROM dim_customer_ltv",
        "SELECT 'mart_kpis', 1",
        "SELECT 'view_sales_dashboard', count(*) FROM fct_sales s LEFT JOIN stg_customers c ON c.customer_id = s.customer_id",
        "SELECT 'view_delivery_analysis', count(*) FROM fct_delivery_performance d LEFT JOIN stg_customers c ON c.customer_id = d.customer_id",
        "SELECT 'view_customer_segments', count(*) FROM dim_customer_ltv",
    ]
)
