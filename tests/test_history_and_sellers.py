"""Partitioned staging, record history, restatements, sellers and cohorts."""

import datetime as dt
import os

import pytest

from ledgerlake.operators import sellers
from ledgerlake.operators import staging as stg
from ledgerlake.plans import partitions, partitions_sql, reporting, reporting_sql
from tests.compare import assert_same, duckdb_over, rows_of_spark

JOBS = {
    "incremental_staging_partitions": (partitions.incremental_staging_partitions, partitions_sql.INCREMENTAL_STAGING_PARTITIONS_SQL),
    "customer_history": (reporting.customer_history, reporting_sql.CUSTOMER_HISTORY_SQL),
    "gmv_restatements": (reporting.gmv_restatements, reporting_sql.GMV_RESTATEMENTS_SQL),
    "seller_concentration": (reporting.seller_concentration, reporting_sql.SELLER_CONCENTRATION_SQL),
    "seller_performance": (reporting.seller_performance, reporting_sql.SELLER_PERFORMANCE_SQL),
    "customer_cohorts": (reporting.customer_cohorts, reporting_sql.CUSTOMER_COHORTS_SQL),
    "payment_reconciliation": (reporting.payment_reconciliation, reporting_sql.PAYMENT_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_equals_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    assert_same(job(spark, tables), duckdb_over(tables), sql)


def day(n, hour=0):
    return dt.datetime(2023, 1, n, hour)


CUSTOMERS = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix double, customer_city string, "
    "customer_state string, _metadata_ingested_at timestamp_ntz, _metadata_source_file string, _metadata_file_hash string"
)


def customers(spark, rows):
    return spark.createDataFrame([(*row, "f.csv", "h") for row in rows], CUSTOMERS)


def files(table):
    return {p.loaded_at: {f: os.stat(f"{p.path}/{f}").st_mtime_ns for f in os.listdir(p.path)} for p in table.partitions()}


def test_refresh_leaves_untouched_partitions_alone(spark, tmp_path):
    # Customers made up for the test.
    rows = [("a", "p", 1.0, "x", "s", day(1)), ("b", "p", 1.0, "x", "s", day(2)), ("c", "p", 1.0, "x", "s", day(2)), (None, "p", 1.0, "x", "s", day(1))]
    raw = customers(spark, rows)
    table = partitions.staging_partitions(spark, str(tmp_path), raw, "customers")
    assert table.partitions() is None
    partitions.refresh_partitions(table, raw, "customers")
    before, reader = files(table), table.read()
    more = raw.union(customers(spark, [("b", "q", 2.0, "x", "s", day(3)), (None, "p", 1.0, "x", "s", day(3))]))
    after = partitions.refresh_partitions(table, more, "customers")
    assert [(p.loaded_at, p.rows) for p in sorted(after, key=lambda p: p.loaded_at)] == [(day(1), 2), (day(2), 1), (day(3), 2)]
    assert files(table)[day(1)] == before[day(1)] and files(table)[day(2)] != before[day(2)]
    # Whoever opened the old version still reads it in full.
    assert reader.count() == 4
    full = stg.stage(more, stg.STAGING_SPECS["customers"])
    assert sorted(map(str, rows_of_spark(table.read()))) == sorted(map(str, rows_of_spark(full)))
    assert partitions.refresh_partitions(table, more, "customers") == table.partitions()


def test_stop_before_publishing_leaves_the_old_version(spark, tmp_path, monkeypatch):
    # Customers made up for the test.
    raw = customers(spark, [("a", "p", 1.0, "x", "s", day(1))])
    table = partitions.staging_partitions(spark, str(tmp_path), raw, "customers")
    old = partitions.refresh_partitions(table, raw, "customers")
    more = raw.union(customers(spark, [("a", "q", 1.0, "x", "s", day(2))]))
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "publish", lambda _: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            partitions.refresh_partitions(table, more, "customers")
    assert table.partitions() == old
    partitions.refresh_partitions(table, more, "customers")
    assert [(r.customer_unique_id, r._metadata_ingested_at) for r in table.read().collect()] == [("q", day(2))]


def test_concentration_with_ties_and_a_hot_seller(spark):
    # Sales made up for the test.
    sales = [("o", "hot", 5.0)] * 30 + [("o", s, 50.0) for s in "abc"] + [("o", None, None), ("x", "a", 9.0)]
    items = spark.createDataFrame(sales, "order_id string, seller_id string, price double").withColumn("price", stg.to_cents("price"))
    orders = spark.createDataFrame([("o",)], "order_id string")
    rows = {r.seller_id: r for r in sellers.seller_concentration(items, orders).collect()}
    assert {s: (r.revenue_rank, round(r.cumulative_revenue_share, 9)) for s, r in rows.items()} == {
        "hot": (1, 0.5), "a": (2, 1.0), "b": (2, 1.0), "c": (2, 1.0), None: (5, 1.0),
    }
    free = sellers.seller_concentration(items.filter("price is null"), orders).first()
    assert (free.item_share, free.revenue_share, free.cumulative_revenue_share) == (1.0, None, None)


def test_last_report_equals_the_monthly_report(spark, small):
    reports = reporting.gmv_restatements(spark, small)
    last = reports.agg({"report_date": "max"}).first()[0]
    now = reporting.monthly_gmv_ticket(spark, small).select("month", "gmv", "orders")
    assert sorted(map(str, rows_of_spark(reports.filter(reports.report_date == last).select("month", "gmv", "orders")))) == sorted(map(str, rows_of_spark(now)))
