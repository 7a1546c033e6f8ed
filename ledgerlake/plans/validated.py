"""Publish marts and dashboards from validated rows only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import validation
from ledgerlake.plans.concurrent import run_all
from ledgerlake.plans.metadata import MetadataLogs, utc_now
from ledgerlake.plans.warehouse import stored_staging, write_models
from ledgerlake.session import new_work_dir
from ledgerlake.sources.store import TableStore


def publish(staging: dict[str, DataFrame], checked: TableStore, published: TableStore, logs: MetadataLogs) -> DataFrame:
    """Check the staged rows, keep the failing ones aside and build the models from the others.

    ``checked`` gets every staged row with the checks it fails. ``published`` gets the table
    ``quarantine``, which is returned, and the seven models. The run is audited as 'publish_validated'.
    """
    start = utc_now()
    try:
        customers, items = run_all(
            [
                lambda: checked.write("customers", validation.mark_customers(staging["customers"])),
                lambda: checked.write("order_items", validation.mark_items(staging["order_items"])),
            ]
        )
        orders = checked.write("orders", validation.mark_orders(staging["orders"], validation.passing(customers)))
        payments = checked.write("order_payments", validation.mark_payments(staging["order_payments"], validation.passing(orders)))
        marked = {"customers": customers, "orders": orders, "order_items": items, "order_payments": payments}
        quarantine = published.write("quarantine", reduce(DataFrame.union, [validation.held_back(rows, t) for t, rows in marked.items()]))
        counts = write_models(published, {t: validation.passing(rows) for t, rows in marked.items()})
    except Exception as exc:
        logs.audit("publish_validated", "FAILED", start, error=f"{type(exc).__name__}: {exc}")
        raise
    logs.audit("publish_validated", "SUCCESS", start, rows=sum(rows for _, rows in counts))
    return quarantine


def publish_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows held back from the marts, with the check each fails and its source file."""
    root = new_work_dir(spark, "publish_validated")
    logs = MetadataLogs(spark, f"{root}/meta")
    logs.create_if_absent()
    return publish(stored_staging(spark, tables_dir, "validated_staging"), TableStore(spark, f"{root}/checked"), TableStore(spark, f"{root}/published"), logs)
