"""Reference SQL (DuckDB dialect) of the partitioned staging refresh."""

from ledgerlake.plans.warehouse_sql import (
    TYPED_CUSTOMERS_SQL,
    TYPED_ORDER_ITEMS_SQL,
    TYPED_ORDER_PAYMENTS_SQL,
    TYPED_ORDERS_SQL,
    _current,
)


def _partitions(table: str, typed: str, key: list[str]) -> str:
    """Staged rows per load before and after the newest load, and whether that load changes them."""
    old = f"SELECT * FROM ({typed}) WHERE _metadata_ingested_at < (SELECT max(_metadata_ingested_at) FROM raw_{table})"
    new = f"SELECT {', '.join(key)} FROM ({typed}) WHERE _metadata_ingested_at = (SELECT max(_metadata_ingested_at) FROM raw_{table})"
    return f"""SELECT '{table}' AS table_name, coalesce(b.l, a.l) AS loaded_at, coalesce(b.n, 0) AS rows_before,
  coalesce(a.n, 0) AS rows_after, b.l IS NULL OR b.hit AS rewritten
FROM (SELECT _metadata_ingested_at AS l, count(*) AS n, bool_or(({', '.join(key)}) IN ({new})) IS TRUE AS hit
  FROM {_current(old, key)} GROUP BY 1) b
FULL JOIN (SELECT _metadata_ingested_at AS l, count(*) AS n FROM {_current(typed, key)} GROUP BY 1) a ON a.l = b.l"""


INCREMENTAL_STAGING_PARTITIONS_SQL = "\nUNION ALL\n".join(
    [
        _partitions("customers", TYPED_CUSTOMERS_SQL, ["customer_id"]),
        _partitions("orders", TYPED_ORDERS_SQL, ["order_id"]),
        _partitions("order_items", TYPED_ORDER_ITEMS_SQL, ["order_id", "order_item_id"]),
        _partitions("order_payments", TYPED_ORDER_PAYMENTS_SQL, ["order_id", "payment_sequential"]),
    ]
)
