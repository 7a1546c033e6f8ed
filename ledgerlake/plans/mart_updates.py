"""Marts and dashboard tables that a load changes only where it has an effect.

Each table is stored in monthly partitions: orders by their purchase, persons by their
latest one. After a load, the rows of the orders and persons it touches are computed anew
and compared with the stored ones. Only months with a row that differs are written again,
so the work grows with the load and not with the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.timestamps import ntz_literal
from ledgerlake.operators import consumption, marts
from ledgerlake.operators import staging as stg
from ledgerlake.plans.concurrent import run_all
from ledgerlake.plans.partitions import refresh_partitions, staging_partitions
from ledgerlake.plans.warehouse import MODEL_TABLES, STAGING_TABLES, build_models
from ledgerlake.session import new_work_dir
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.tables import read_raw

MONTH = "_month"
# Partition of rows without a purchase time.
UNDATED = dt.datetime(1970, 1, 1)
REPORT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint"


def _month(purchase: Column) -> Column:
    return F.coalesce(F.trunc(F.to_date(purchase), "month").cast("timestamp_ntz"), ntz_literal(UNDATED)).alias(MONTH)


def _among(rows: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``column`` is among ``keys`` (or isn't, with 'left_anti'); NULL equals NULL."""
    return rows.join(keys.select(F.col(column).alias("_wanted")), F.col(column).eqNullSafe(F.col("_wanted")), how)


def order_models(staging: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The tables with a row per order, item or payment, each row with its month.

    ``keep`` stores each under the name given and returns the stored rows. The dashboard
    tables are made from the stored sales and deliveries.
    """
    dated = lambda rows: rows.select("*", _month(F.col("purchase_at")))
    keep_all = lambda tables: dict(zip(tables, run_all([lambda n=n, rows=rows: keep(n, dated(rows)) for n, rows in tables.items()])))
    models = build_models(staging)
    facts = keep_all({name: models[name] for name in ("fct_sales", "fct_delivery_performance")})
    return facts | keep_all({
        "view_sales_dashboard": consumption.view_sales_dashboard(facts["fct_sales"], staging["customers"]),
        "view_delivery_analysis": consumption.view_delivery_analysis(facts["fct_delivery_performance"], staging["customers"]),
    })


def person_models(staging: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The tables with a row per person, each row with the month of the latest purchase.

    ``keep`` stores the persons' values, from which both tables are made, under the name given.
    """
    values = build_models(staging)["dim_customer_ltv"]
    buyers = staging["customers"].select("customer_id", F.col("customer_unique_id").alias("_person"))
    latest = buyers.join(staging["orders"].select("customer_id", "purchase_at"), "customer_id").groupBy("_person").agg(F.max("purchase_at").alias("_latest"))
    dated = values.join(latest, F.col("customer_unique_id").eqNullSafe(F.col("_person")), "left")
    dated = keep("dim_customer_ltv", dated.select(*values.columns, _month(F.col("_latest"))))
    return {"dim_customer_ltv": dated, "view_customer_segments": dated.select(*consumption.view_customer_segments(values).columns, MONTH)}


def touched_keys(
    ever: dict[str, DataFrame], after: dict[str, DataFrame], new: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Orders and persons whose rows can differ once the staged rows ``new`` have arrived.

    ``ever`` has the staged rows of before and of ``after``. ``keep`` stores both results under the name given.
    """
    moved = new["customers"].select("customer_id").distinct()
    loaded = new["orders"].select("order_id").union(new["order_items"].select("order_id")).union(new["order_payments"].select("order_id"))
    orders = keep("orders", loaded.union(after["orders"].join(moved, "customer_id", "left_semi").select("order_id")).distinct())
    buyers = moved.union(_among(ever["orders"], orders, "order_id").select("customer_id")).distinct()
    return orders, keep("persons", ever["customers"].join(buyers, "customer_id", "left_semi").select("customer_unique_id").distinct())


def replace_rows(stored: PartitionedTable, scratch: TableStore, name: str, fresh: DataFrame, key: str | None, keys: DataFrame | None) -> tuple[int, int]:
    """Make ``fresh`` the rows that ``stored`` has for ``keys``; returns rows removed and added.

    Without ``key`` the whole table is replaced. Months in which no row differs keep their files.
    """
    before = stored.partitions()
    if not before:
        first = stored.write(fresh)
        stored.publish(first)
        return 0, sum(p.rows for p in first)
    old = stored.read(before)
    if key is None:
        fresh = scratch.write(f"fresh_{name}", fresh)
    else:
        old = _among(old, keys, key)
    columns = [c for c in fresh.columns if c != MONTH]
    signed = old.select(*columns, MONTH, F.lit(-1).alias("_more")).union(fresh.select(*columns, MONTH, F.lit(1)))
    # Equal rows share a month, but for a person's row, which is in one month before and in one after.
    months = [F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last")]
    compared = scratch.write(f"compared_{name}", signed.groupBy(*columns).agg(F.sum("_more").alias("_more"), *months))
    removed, added = compared.agg(F.sum(F.greatest(-F.col("_more"), F.lit(0))), F.sum(F.greatest("_more", F.lit(0)))).first()
    if not removed and not added:
        return 0, 0
    if key is None:
        stored.publish(stored.write(fresh))
        return removed, added
    changed = compared.where("_more <> 0").select(key).distinct()
    # One row per month.
    found = _among(compared, changed, key).select(F.explode(F.array("_first", "_last"))).distinct().collect()
    months = {row[0] for row in found}
    rest = _among(stored.read([p for p in before if p.loaded_at in months]), changed, key, "left_anti")
    stored.publish([p for p in before if p.loaded_at not in months] + stored.write(rest.unionByName(_among(fresh, changed, key))))
    return removed, added


class StoredMarts:
    """Staging, marts and dashboard tables under one folder, updated load by load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # For which staging versions the marts were last brought up to date.
        self._done = TableStore(spark, f"{self.root}/state")

    def _table(self, name: str, schema: T.StructType) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{name}", schema, MONTH)

    def read(self, name: str) -> DataFrame:
        """The newest version of a mart or dashboard table."""
        kept = self._done.read(f"schema_{name}").schema
        return self._table(name, kept).read().drop(MONTH)

    def update(self, raw: dict[str, DataFrame]) -> list[tuple]:
        """Apply the loads of ``raw`` that are new; per table, its rows before and after, removed and added.

        The tables then equal a full rebuild. Each is switched to its new version in one
        step. After a stop the next update goes on from the staging version that
        the marts last reached, and changes what still differs.
        """
        staging = {t: staging_partitions(self.spark, self.root, raw[t], t) for t in STAGING_TABLES}
        reached = {r["name"]: r["version"] for r in self._done.read("versions").collect()} if self._done.exists("versions") else {}
        old = {t: (staging[t].partitions(reached[t]) if t in reached else None) or [] for t in STAGING_TABLES}
        new = dict(zip(STAGING_TABLES, run_all([lambda t=t: refresh_partitions(staging[t], raw[t], t) for t in STAGING_TABLES])))
        after = {t: staging[t].read(new[t]) for t in STAGING_TABLES}
        scratch = TableStore(self.spark, new_work_dir(self.spark, "mart_changes"))
        if reached:
            newest = {t: max((p.loaded_at for p in old[t]), default=None) for t in STAGING_TABLES}
            added = {t: staging[t].read([p for p in new[t] if newest[t] is None or p.loaded_at > newest[t]]) for t in STAGING_TABLES}
            # Most partitions are the same before and after; each is read once.
            ever = {t: staging[t].read(list({*old[t], *new[t]})) for t in ("customers", "orders")}
            orders, persons = touched_keys(ever, after, added, scratch.write)
            of_orders = after | {t: _among(after[t], orders, "order_id") for t in ("orders", "order_items", "order_payments")}
            of_orders["orders"] = scratch.write("orders_touched", of_orders["orders"])
            people = scratch.write("people", _among(after["customers"], persons, "customer_unique_id"))
            bought = scratch.write("bought", after["orders"].join(people.select("customer_id").distinct(), "customer_id", "left_semi"))
            paid = after["order_payments"].join(bought.select("order_id").distinct(), "order_id", "left_semi")
            of_persons = after | {"customers": people, "orders": bought, "order_payments": paid}
        else:
            orders = persons = None
            of_orders = of_persons = after
        report = {}

        def apply(name: str, rows: DataFrame, key: str | None = None, keys: DataFrame | None = None) -> DataFrame:
            if not self._done.exists(f"schema_{name}"):
                self._done.write(f"schema_{name}", self.spark.createDataFrame([], rows.schema))
            table = self._table(name, self._done.read(f"schema_{name}").schema)
            count = sum(p.rows for p in table.partitions() or [])
            removed, added = replace_rows(table, scratch, name, rows, key, keys)
            report[name] = (name, count, count - removed + added, removed, added)
            return table.read()

        # The first time, all rows go straight to the tables.
        keep = scratch.write if reached else apply
        jobs = [(name, rows, "order_id", orders) for name, rows in order_models(of_orders, keep).items()]
        jobs += [(name, rows, "customer_unique_id", persons) for name, rows in person_models(of_persons, keep).items()]
        if not reached:
            jobs = [(name, rows) for name, rows, *_ in jobs if name not in report]
        run_all([lambda job=job: apply(*job) for job in jobs], len(jobs))
        kpis = marts.mart_kpis(self.read("dim_customer_ltv"), self.read("fct_delivery_performance"))
        apply("mart_kpis", kpis.select("*", ntz_literal(UNDATED).alias(MONTH)))
        self._done.write("versions", self.spark.createDataFrame([(t, staging[t].version()) for t in STAGING_TABLES], "name string, version int"))
        return [report[name] for name in MODEL_TABLES]


def incremental_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the seven marts and dashboard tables from the state before each raw table's
    newest load to the present one, and report the rows removed and added per table."""
    stored = StoredMarts(spark, new_work_dir(spark, "incremental_marts"))
    raw = {t: read_raw(spark, tables_dir, t) for t in STAGING_TABLES}
    newest = {t: rows.agg(F.max(stg.LOAD_TIME)).first()[0] for t, rows in raw.items()}
    stored.update({t: rows if newest[t] is None else rows.where(F.col(stg.LOAD_TIME) < ntz_literal(newest[t])) for t, rows in raw.items()})
    return spark.createDataFrame(stored.update(raw), REPORT_SCHEMA)
