"""Reference SQL (DuckDB dialect) stating what the reporting jobs return."""

from ledgerlake.plans.warehouse_sql import (
    FCT_DELIVERY_BODY,
    STAGING_CTES,
    TYPED_CUSTOMERS_SQL,
    TYPED_ORDER_ITEMS_SQL,
    TYPED_ORDERS_SQL,
    _round_half_away,
)

_LINES = f"""{STAGING_CTES},
lines AS (SELECT i.order_id, i.product_id, i.price, i.freight_value, o.customer_id, o.order_status,
  o.purchase_at, i.price + i.freight_value AS line_value
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id)"""


def _ticket(gmv: str, orders: str) -> str:
    return (
        f"CASE WHEN {orders} > 0 THEN "
        + _round_half_away(f"CAST({gmv} * 100 AS HUGEINT)", orders, 2)
        + " END"
    )


SALES_KPIS_SQL = f"""WITH {_LINES},
a AS (SELECT CAST(sum(line_value) AS DECIMAL(38,2)) AS gmv, count(DISTINCT order_id) AS orders FROM lines)
SELECT gmv, orders, {_ticket('gmv', 'orders')} AS avg_ticket FROM a"""

MONTHLY_GMV_TICKET_SQL = f"""WITH {_LINES},
a AS (SELECT CAST(date_trunc('month', purchase_at) AS DATE) AS month,
  CAST(sum(line_value) AS DECIMAL(38,2)) AS gmv, count(DISTINCT order_id) AS orders FROM lines GROUP BY 1)
SELECT month, gmv, orders, {_ticket('gmv', 'orders')} AS avg_ticket FROM a"""

ORDER_STATUS_SHARE_SQL = f"""WITH {STAGING_CTES}
SELECT order_status, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM stg_orders) AS share
FROM stg_orders GROUP BY order_status"""

TOP_CATEGORIES_SQL = f"""WITH {_LINES},
c AS (SELECT p.product_category_name AS category, CAST(sum(l.price) AS DECIMAL(38,2)) AS revenue,
  count(*) AS items FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.category, n.product_category_name_english AS category_english,
  r.revenue, r.items
FROM r LEFT JOIN category_names n ON n.product_category_name = r.category
WHERE r.rank <= 10 ORDER BY r.rank"""

SALES_BY_STATE_SQL = f"""WITH {_LINES}
SELECT c.customer_state, count(DISTINCT c.customer_unique_id) AS persons,
  count(DISTINCT l.order_id) AS orders, CAST(sum(l.line_value) AS DECIMAL(38,2)) AS gmv
FROM lines l JOIN stg_customers c ON c.customer_id = l.customer_id GROUP BY c.customer_state"""

LEAD_TIME_BY_STATE_SQL = f"""WITH {STAGING_CTES}, d AS ({FCT_DELIVERY_BODY})
SELECT c.customer_state AS state, count(*) AS deliveries, avg(d.days_to_deliver) AS mean_days,
  count(*) FILTER (WHERE d.is_delayed) / count(*) AS delayed_share
FROM d LEFT JOIN stg_customers c ON c.customer_id = d.customer_id GROUP BY c.customer_state"""

SELLER_CONCENTRATION_SQL = f"""WITH {STAGING_CTES},
s AS (SELECT i.seller_id, count(*) AS items, CAST(sum(coalesce(i.price, 0)) AS DECIMAL(38,2)) AS revenue
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id GROUP BY 1)
SELECT seller_id, items, revenue, items / sum(items) OVER () AS item_share,
  CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS revenue_share,
  rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
  CAST(sum(revenue) OVER (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING) AS DOUBLE)
    / nullif(sum(revenue) OVER (), 0) AS cumulative_revenue_share
FROM s"""

SELLER_PERFORMANCE_SQL = f"""WITH {STAGING_CTES},
lines AS (SELECT i.seller_id, i.freight_value, i.shipping_limit_at, o.*,
    CAST(trunc((epoch(delivered_customer_at) - epoch(purchase_at)) / 86400) AS INTEGER) AS days
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id)
SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
  count(*) FILTER (WHERE delivered_carrier_at > shipping_limit_at) AS late_dispatch_items,
  count(*) FILTER (WHERE order_status = 'delivered') AS delivered_items,
  count(*) FILTER (WHERE order_status = 'delivered' AND delivered_customer_at > estimated_delivery_at)
    / nullif(count(*) FILTER (WHERE order_status = 'delivered'), 0) AS delayed_share,
  avg(days) FILTER (WHERE order_status = 'delivered') AS mean_days_to_deliver,
  CAST(sum(freight_value) AS DOUBLE) / nullif(count(freight_value), 0) AS mean_freight
FROM lines GROUP BY seller_id"""

CUSTOMER_COHORTS_SQL = f"""WITH {STAGING_CTES},
p AS (SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.purchase_at) AS DATE) AS month
  FROM stg_customers c JOIN stg_orders o ON o.customer_id = c.customer_id
  WHERE o.order_status <> 'canceled' AND c.customer_unique_id IS NOT NULL AND o.purchase_at IS NOT NULL),
f AS (SELECT person, min(month) AS cohort_month FROM p GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
  count(*) AS persons, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM p JOIN f USING (person) JOIN n USING (cohort_month) GROUP BY cohort_month, month"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {STAGING_CTES},
i AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS cost FROM stg_order_items GROUP BY 1),
p AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM stg_order_payments GROUP BY 1),
k AS (SELECT order_id FROM stg_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p),
t AS (SELECT k.order_id, CAST(coalesce(cost, 0) AS DECIMAL(38,2)) AS items_total,
    CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid_total, i.order_id IS NULL AS no_items, p.order_id IS NULL AS no_payment,
    k.order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL) AS no_order
  FROM k LEFT JOIN i ON i.order_id = k.order_id LEFT JOIN p ON p.order_id = k.order_id WHERE k.order_id IS NOT NULL)
SELECT order_id, items_total, paid_total, paid_total - items_total AS difference,
  CASE WHEN no_order THEN 'no_order' WHEN no_items THEN 'no_items' WHEN no_payment THEN 'no_payment'
    WHEN paid_total = items_total THEN 'balanced' WHEN paid_total > items_total THEN 'overpaid' ELSE 'underpaid' END AS status
FROM t"""

CUSTOMER_HISTORY_SQL = f"""WITH typed AS ({TYPED_CUSTOMERS_SQL}),
l AS (SELECT * FROM typed WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, _metadata_ingested_at ORDER BY customer_unique_id NULLS LAST,
    customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) = 1),
c AS (SELECT *, row(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) AS v FROM l),
v AS (SELECT * FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY _metadata_ingested_at)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w),
n AS (SELECT *, lead(_metadata_ingested_at) OVER (PARTITION BY customer_id ORDER BY _metadata_ingested_at) AS valid_to FROM v)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  _metadata_ingested_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM n"""


def _as_of_day(typed: str, key: str) -> str:
    """Rows current on each report day ``d``: those of the newest load up to then that holds their key."""
    some = " OR ".join(f"{k} IS NULL" for k in key.split(", "))
    return f"""SELECT d, t.* FROM days JOIN (SELECT DISTINCT * FROM ({typed})) t ON CAST(t._metadata_ingested_at AS DATE) <= d
  QUALIFY {some} OR _metadata_ingested_at = max(_metadata_ingested_at) OVER (PARTITION BY d, {key})"""


GMV_RESTATEMENTS_SQL = f"""WITH days AS (SELECT CAST(_metadata_ingested_at AS DATE) AS d FROM raw_orders
  UNION SELECT CAST(_metadata_ingested_at AS DATE) FROM raw_order_items),
o AS ({_as_of_day(TYPED_ORDERS_SQL, "order_id")}),
i AS ({_as_of_day(TYPED_ORDER_ITEMS_SQL, "order_id, order_item_id")}),
r AS (SELECT o.d AS report_date, CAST(date_trunc('month', purchase_at) AS DATE) AS month,
    CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS gmv, count(DISTINCT o.order_id) AS orders
  FROM o JOIN i ON i.d = o.d AND i.order_id = o.order_id GROUP BY 1, 2),
n AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM days)
SELECT r.report_date, r.month, r.gmv, r.orders, coalesce(r.gmv, 0) - coalesce(p.gmv, 0) AS gmv_change
FROM r JOIN n ON n.d = r.report_date
LEFT JOIN r p ON p.report_date = n.before AND p.month IS NOT DISTINCT FROM r.month"""

_CELL = "month, order_status, customer_state, category"
_CELL_NAME = "concat_ws('+', " + ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in _CELL.split(", ")) + ")"

SALES_CUBE_SQL = f"""WITH {_LINES},
s AS (SELECT customer_id, min(customer_state) AS customer_state FROM stg_customers GROUP BY 1),
d AS (SELECT l.order_id, line_value, CAST(date_trunc('month', purchase_at) AS DATE) AS month, order_status, customer_state,
    p.product_category_name AS category
  FROM lines l LEFT JOIN s ON s.customer_id = l.customer_id LEFT JOIN products p ON p.product_id = l.product_id),
a AS (SELECT {_CELL_NAME} AS grouped_by, {_CELL}, CAST(sum(line_value) AS DECIMAL(38,2)) AS gmv, count(DISTINCT order_id) AS orders
  FROM d GROUP BY CUBE ({_CELL}))
SELECT grouped_by, {_CELL}, gmv, orders, {_ticket('gmv', 'orders')} AS avg_ticket FROM a WHERE orders > 0"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_LINES},
b AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
  orders_together * (SELECT count(DISTINCT order_id) FROM b) / (a.orders * c.orders) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b"""

_SPACE = r"'[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g'"

CITY_DIRECTORY_SQL = f"""WITH {STAGING_CTES},
c AS (SELECT customer_state, customer_city, nullif(upper(trim(regexp_replace(customer_state, {_SPACE}))), '') AS state,
    trim(regexp_replace(customer_city, {_SPACE})) AS spelling, count(*) AS customers FROM stg_customers GROUP BY 1, 2),
k AS (SELECT *, strip_accents(lower(spelling)) AS place FROM c WHERE spelling <> ''),
n AS (SELECT state, place, spelling, sum(customers) AS n FROM k GROUP BY 1, 2, 3),
best AS (SELECT state, place, spelling AS city FROM n
  QUALIFY row_number() OVER (PARTITION BY state, place ORDER BY n DESC, spelling) = 1)
SELECT customer_state, customer_city, k.state, city, customers
FROM k JOIN best ON k.place = best.place AND k.state IS NOT DISTINCT FROM best.state"""
