"""Reference SQL (DuckDB dialect) of the changes that the newest loads make to the marts."""

import re

from ledgerlake.plans import warehouse_sql as sql
from ledgerlake.sources.tables import RAW_TABLES

_MODELS = {
    "fct_sales": sql.FCT_SALES_SQL,
    "fct_delivery_performance": sql.FCT_DELIVERY_PERFORMANCE_SQL,
    "dim_customer_ltv": sql.DIM_CUSTOMER_LTV_SQL,
    "mart_kpis": sql.MART_KPIS_SQL,
    "view_sales_dashboard": sql.VIEW_SALES_DASHBOARD_SQL,
    "view_delivery_analysis": sql.VIEW_DELIVERY_ANALYSIS_SQL,
    "view_customer_segments": sql.VIEW_CUSTOMER_SEGMENTS_SQL,
}
_EARLIER = ",\n".join(
    f"earlier_{raw} AS (SELECT * FROM {raw} WHERE _metadata_ingested_at < (SELECT max(_metadata_ingested_at) FROM {raw}))"
    for raw in RAW_TABLES.values()
)


def _changes(name: str, model: str) -> str:
    earlier = re.sub(r"\braw_(?=customers|order)", "earlier_raw_", model)
    return f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM ({earlier})) AS rows_before,
  (SELECT count(*) FROM ({model})) AS rows_after,
  (SELECT count(*) FROM (SELECT * FROM ({earlier}) EXCEPT ALL SELECT * FROM ({model}))) AS rows_removed,
  (SELECT count(*) FROM (SELECT * FROM ({model}) EXCEPT ALL SELECT * FROM ({earlier}))) AS rows_added"""


INCREMENTAL_MARTS_SQL = f"WITH {_EARLIER}\n" + "\nUNION ALL\n".join(_changes(*model) for model in _MODELS.items())
