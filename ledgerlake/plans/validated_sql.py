"""Reference SQL (DuckDB dialect) of the staged rows held back from the marts."""

from ledgerlake.operators.quality import ORDER_STATUSES, PAYMENT_TYPES
from ledgerlake.plans.warehouse_sql import STAGING_CTES


def _held(table: str, rows: str, check: str, record: str, part: str, bad: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{check}' AS check_name, {record} AS record_id, {part} AS record_part,
  _metadata_ingested_at AS loaded_at, _metadata_source_file AS source_file FROM {rows} WHERE {bad}"""


_CUSTOMER = {
    "not_null": "customer_id IS NULL OR customer_unique_id IS NULL",
    "unique": "customer_id IN (SELECT customer_id FROM stg_customers GROUP BY 1 HAVING count(*) > 1)",
}
_ORDER = {
    "not_null": "order_id IS NULL",
    "unique": "order_id IN (SELECT order_id FROM stg_orders GROUP BY 1 HAVING count(*) > 1)",
    "accepted_values": f"order_status NOT IN {tuple(ORDER_STATUSES)}",
    "delivery_before_purchase": "delivered_customer_at < purchase_at",
    "orphaned": "(customer_id IN (SELECT customer_id FROM good_customers)) IS NOT TRUE",
}
_ITEM = {"not_null": "order_id IS NULL OR product_id IS NULL OR price IS NULL OR freight_value IS NULL"}
_PAYMENT = {
    "not_null": "order_id IS NULL",
    "accepted_values": f"payment_type NOT IN {tuple(PAYMENT_TYPES)}",
    "orphaned": "(order_id IN (SELECT order_id FROM good_orders)) IS NOT TRUE",
}


def _good(checks: dict[str, str]) -> str:
    return " AND ".join(f"({bad}) IS NOT TRUE" for bad in checks.values())


PUBLISH_VALIDATED_SQL = f"""WITH {STAGING_CTES},
good_customers AS (SELECT * FROM stg_customers WHERE {_good(_CUSTOMER)}),
good_orders AS (SELECT * FROM stg_orders WHERE {_good(_ORDER)})
""" + "\nUNION ALL\n".join(
    _held(table, f"stg_{table}", check, record, part, bad)
    for table, record, part, checks in [
        ("customers", "customer_id", "NULL", _CUSTOMER),
        ("orders", "order_id", "NULL", _ORDER),
        ("order_items", "order_id", "order_item_id", _ITEM),
        ("order_payments", "order_id", "payment_sequential", _PAYMENT),
    ]
    for check, bad in checks.items()
)
