"""Data quality jobs over freshly staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import marts, quality
from ledgerlake.operators.joins import rows_with_key_among
from ledgerlake.plans.metadata import MetadataLogs, utc_now
from ledgerlake.plans.warehouse import STAGING_TABLES, staged, staged_set, stored_staging
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_raw, read_table

# Point in time and allowed age used by the demonstration freshness job.
EXAMPLE_FRESHNESS_AS_OF = dt.datetime(2024, 1, 2, 0, 0, 0)


def checked_tables(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables the assertions read, by their published names.

    Of the sales fact they ask only for rows without gross revenue, so it is built from the items
    that lack an amount, and from the orders and payments of these.
    """
    tables = {f"stg_{t}": df for t, df in staging.items()}
    unpriced = staging["order_items"].where((F.col("price") + F.col("freight_value")).isNull())
    orders, payments = rows_with_key_among([staging["orders"], staging["order_payments"]], unpriced, ["order_id"])
    tables["fct_sales"] = marts.fct_sales(unpriced, orders, payments)
    return tables


def run_suite(staging: dict[str, DataFrame], logs: MetadataLogs | None = None) -> tuple[DataFrame, bool]:
    """Run the fourteen assertions; audit 'test_models', FAILED if any fails."""
    start = utc_now()
    results = quality.quality_results(checked_tables(staging)).cache()
    failed = results.filter("NOT passed").count()
    if logs is not None:
        logs.audit(
            "test_models",
            "FAILED" if failed else "SUCCESS",
            start,
            rows=results.count(),
            error=f"{failed} assertion(s) failed" if failed else None,
        )
    return results, failed == 0


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen assertions after a staging build; one row per assertion."""
    logs = MetadataLogs(spark, f"{new_work_dir(spark, 'quality_suite')}/meta")
    logs.create_if_absent()
    results, _ = run_suite(stored_staging(spark, tables_dir, "quality_staging"), logs)
    return results


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose required column is NULL, per assertion."""
    return quality.check_not_null(checked_tables(staged_set(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and customer ids held by more than one staged row."""
    return quality.check_unique(
        {"stg_orders": staged(spark, tables_dir, "orders"), "stg_customers": staged(spark, tables_dir, "customers")}
    )


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order statuses and payment types outside their allowed lists."""
    return quality.check_accepted_values(
        {
            "stg_orders": staged(spark, tables_dir, "orders"),
            "stg_order_payments": staged(spark, tables_dir, "order_payments"),
        }
    )


def check_delivery_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered strictly before purchase."""
    return quality.check_delivery_before_purchase(staged(spark, tables_dir, "orders"))


def check_orphaned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer does not exist."""
    return quality.check_orphaned_orders(staged(spark, tables_dir, "orders"), staged(spark, tables_dir, "customers"))


def check_orphaned_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose order does not exist."""
    return quality.check_orphaned_payments(
        staged(spark, tables_dir, "order_payments"), staged(spark, tables_dir, "orders")
    )


def check_freshness(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXAMPLE_FRESHNESS_AS_OF, max_hours: int = 24
) -> DataFrame:
    """Whether each raw table received a load within ``max_hours`` of ``as_of``."""
    raw = {t: read_raw(spark, tables_dir, t) for t in STAGING_TABLES}
    return quality.check_freshness(raw, as_of, max_hours)


def job_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures, running jobs, rows and durations per audited job name."""
    return quality.job_health_summary(read_table(spark, tables_dir, "audit_jobs"))
