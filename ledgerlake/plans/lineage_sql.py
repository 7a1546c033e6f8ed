"""Reference SQL (DuckDB dialect) for the lineage jobs."""

from ledgerlake.plans.ingest_sql import table_of
from ledgerlake.plans.warehouse_sql import TYPED_ORDER_ITEMS_SQL, TYPED_ORDERS_SQL, _current

_TABLES = ["customers", "orders", "order_items", "order_payments"]

_RAW_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, _metadata_file_hash AS h, _metadata_source_file AS src FROM raw_{t}" for t in _TABLES
)

LINEAGE_TRACE_SQL = f"""WITH raw AS ({_RAW_ROWS}),
r AS (SELECT h AS file_hash, min(table_name) AS raw_table, min(src) AS raw_source, count(*) AS raw_rows FROM raw GROUP BY h),
l AS (SELECT file_hash, file_name, row_count FROM processed_files)
SELECT coalesce(r.file_hash, l.file_hash) AS file_hash,
  coalesce(r.raw_table, {table_of('l.file_name')}) AS table_name,
  coalesce(l.file_name, r.raw_source) AS source_file,
  l.row_count AS ledger_rows,
  CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows,
  CASE WHEN l.file_hash IS NULL THEN 'missing_in_ledger'
       WHEN l.row_count > 0 AND coalesce(r.raw_rows, 0) = 0 THEN 'missing_in_raw'
       WHEN l.row_count <> coalesce(r.raw_rows, 0) THEN 'count_mismatch'
       ELSE 'match' END AS status
FROM r FULL JOIN l ON r.file_hash = l.file_hash"""

_DISTINCT_ROWS = "\nUNION ALL\n".join(
    f"SELECT _metadata_file_hash AS h, _metadata_source_file AS s, _metadata_ingested_at AS t "
    f"FROM (SELECT DISTINCT * FROM raw_{t})"
    for t in _TABLES
)

RECOVER_INTERRUPTED_LOADS_SQL = f"""WITH d AS ({_DISTINCT_ROWS})
SELECT h AS file_hash, min(s) AS file_name, count(*) AS row_count, max(t) AS processed_at
FROM d WHERE h NOT IN (SELECT file_hash FROM processed_files) GROUP BY h"""

RAW_RETRY_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, _metadata_file_hash, CAST(sum(c) AS BIGINT) AS rows,
  count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT *, count(*) AS c FROM raw_{t} GROUP BY ALL) GROUP BY _metadata_file_hash HAVING sum(c) > count(*)"""
    for t in _TABLES
)


def _with_file(typed: str, key: list[str]) -> str:
    """Staged rows with the smallest hash of the files that hold them."""
    return _current(typed.replace("_metadata_source_file\nFROM", "_metadata_source_file, min(_metadata_file_hash) AS file_hash\nFROM") + " GROUP BY ALL", key)


TRACE_GMV_TO_FILES_SQL = f"""SELECT CAST(date_trunc('month', o.purchase_at) AS DATE) AS month,
  i.file_hash AS item_file_hash, o.file_hash AS order_file_hash, min(i._metadata_source_file) AS item_file,
  min(o._metadata_source_file) AS order_file, count(*) AS items,
  CAST(coalesce(sum(i.price + i.freight_value), 0) AS DECIMAL(38,2)) AS gmv,
  i.file_hash IN (SELECT file_hash FROM processed_files) AND o.file_hash IN (SELECT file_hash FROM processed_files) AS in_ledger
FROM {_with_file(TYPED_ORDER_ITEMS_SQL, ["order_id", "order_item_id"])} i
JOIN {_with_file(TYPED_ORDERS_SQL, ["order_id"])} o ON o.order_id = i.order_id
GROUP BY 1, 2, 3"""
