"""Staging refresh and model build over the raw tables.

Staging is refreshed incrementally from its stored state: the target's newest
load time is the mark, raw rows loaded strictly after it form the batch, the
batch is reduced to the rows a load-by-load replay would leave, and a keyed
upsert merges it. Each result is published as a new table version, so readers
never see a half-merged table and a failed run leaves the old one readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timestamps import ntz_literal
from ledgerlake.operators import consumption, marts
from ledgerlake.operators import staging as stg
from ledgerlake.operators.joins import BROADCAST_BYTES
from ledgerlake.plans.concurrent import run_all
from ledgerlake.plans.metadata import MetadataLogs, utc_now
from ledgerlake.session import new_work_dir
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.tables import read_raw

STAGING_TABLES = ["customers", "orders", "order_items", "order_payments"]
MODEL_TABLES = [
    "fct_sales",
    "fct_delivery_performance",
    "dim_customer_ltv",
    "mart_kpis",
    "view_sales_dashboard",
    "view_delivery_analysis",
    "view_customer_segments",
]

# Marks used by the demonstration jobs of the watermark and the upsert.
EXAMPLE_WATERMARK = dt.datetime(2023, 6, 1, 2, 10, 0)
EXAMPLE_UPSERT_MARK = dt.datetime(2023, 6, 1, 2, 25, 0)


def write_counted(store: TableStore, name: str, df: DataFrame) -> tuple[DataFrame, int]:
    """Publish ``df`` and return it read back with the row count observed
    during the write itself, so counting costs no second pass."""
    obs = Observation(f"rows_{name}")
    written = store.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return written, int(obs.get["rows"])


# ---------------------------------------------------------------- staging


def staged(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Full staging build of one commerce table (lazy)."""
    return stg.stage(read_raw(spark, tables_dir, table), stg.STAGING_SPECS[table])


def staged_set(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: staged(spark, tables_dir, t) for t in STAGING_TABLES}


def stored_staging(spark: SparkSession, tables_dir: str, purpose: str) -> dict[str, DataFrame]:
    """Build the four staging tables once into a fresh store and return them
    read back, so checks and reports that use a table several times read
    stored rows instead of re-deriving staging per use."""
    store = TableStore(spark, new_work_dir(spark, purpose))
    tables = run_all([lambda t=t: refresh_staging_table(store, read_raw(spark, tables_dir, t), t) for t in STAGING_TABLES])
    return dict(zip(STAGING_TABLES, tables))


def refresh_staging_table(store: TableStore, raw: DataFrame, table: str) -> DataFrame:
    """Bring ``stg_<table>`` in ``store`` up to date with ``raw``.

    First run (no table, or an empty one): full build. Later runs: rows
    loaded strictly after the target's newest load, reduced per key to the
    latest load, merged by keyed upsert. No new rows: nothing is written.
    """
    return refresh_staging_counted(store, raw, table)[0]


def refresh_staging_counted(store: TableStore, raw: DataFrame, table: str) -> tuple[DataFrame, int]:
    """``refresh_staging_table`` that also returns the staged row count,
    observed during the write (or read from the unchanged table)."""
    spec = stg.STAGING_SPECS[table]
    name = f"stg_{table}"
    if not store.exists(name):
        return write_counted(store, name, stg.stage(raw, spec))
    target = store.read(name)
    mark = target.agg(F.max(stg.LOAD_TIME)).first()[0]
    batch = stg.high_watermark(raw, mark)
    if batch.isEmpty():
        return target, target.count()
    if mark is None:
        merged = stg.stage(raw, spec)
    else:
        current = stg.batch_current(stg.typed_rows(batch, spec), spec.key)
        limit = int(store.spark.conf.get("spark.ledgerlake.upsertBroadcastBytes", str(BROADCAST_BYTES)))
        merged = stg.keyed_upsert(target, current.select(*spec.column_names), spec.key, limit)
    return write_counted(store, name, merged.select(*spec.column_names))


def _stage_and_store(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, f"stg_{table}"))
    return refresh_staging_table(store, read_raw(spark, tables_dir, table), table)


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers staging: one current version per customer id, values as loaded."""
    return _stage_and_store(spark, tables_dir, "customers")


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders staging with typed timestamps; rows with invalid timestamp text
    stage with NULL there and are also written to a quarantine table."""
    work = new_work_dir(spark, "stg_orders")
    store = TableStore(spark, work)
    raw = read_raw(spark, tables_dir, "orders")
    store.write("quarantine_orders", stg.quarantined_rows(raw, stg.STAGING_SPECS["orders"]))
    return refresh_staging_table(store, raw, "orders")


def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items staging keyed by (order_id, order_item_id), money as decimals."""
    return _stage_and_store(spark, tables_dir, "order_items")


def stg_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments staging keyed by (order_id, payment_sequential)."""
    return _stage_and_store(spark, tables_dir, "order_payments")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders staging with exactly one row per non-NULL order id."""
    return stg.latest_per_key(staged(spark, tables_dir, "orders"), ("order_id",))


def high_watermark(spark: SparkSession, tables_dir: str, mark=EXAMPLE_WATERMARK) -> DataFrame:
    """Raw orders a refresh must process after ``mark`` (all when None)."""
    return stg.high_watermark(read_raw(spark, tables_dir, "orders"), mark)


def keyed_upsert(spark: SparkSession, tables_dir: str, mark=EXAMPLE_UPSERT_MARK) -> DataFrame:
    """Merge the item loads after ``mark`` into the items staged up to it.

    The target is staged from loads at or before the mark; the batch is every
    later row, typed, exact repeats once (several loads of one key all stay).
    The merged table replaces the target atomically as a new version.
    """
    spec = stg.STAGING_SPECS["order_items"]
    raw = read_raw(spark, tables_dir, "order_items")
    mark_lit = ntz_literal(mark)
    store = TableStore(spark, new_work_dir(spark, "keyed_upsert"))
    target = store.write("stg_order_items", stg.stage(raw.filter(F.col(stg.LOAD_TIME) <= mark_lit), spec))
    batch = stg.typed_rows(stg.high_watermark(raw, mark), spec).distinct()
    merged = stg.keyed_upsert(target, batch.select(*spec.column_names), spec.key)
    return store.write("stg_order_items", merged)


def append_new_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payments widened by the payment CSV files waiting in landing: a
    column they add (such as a payment channel) is NULL for older rows, and
    columns a file lacks are NULL in its rows."""
    from ledgerlake.plans.ingest import landing_records_as_tables

    target = read_raw(spark, tables_dir, "order_payments").drop(
        "_metadata_ingested_at", "_metadata_source_file", "_metadata_file_hash"
    )
    batch = landing_records_as_tables(spark, tables_dir, "order_payments", extensions=(".csv",))
    widened = stg.append_new_columns(target, batch)
    extra = [c for c in widened.columns if c not in target.columns]
    return widened.select(*target.columns, *extra)


def conform_to_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders cast to the declared registry types, flagged when not conforming."""
    return stg.conform_to_registry(read_raw(spark, tables_dir, "orders"), stg.ORDERS_REGISTRY)


# ----------------------------------------------------------- catch-up


def catch_up_report(raw: DataFrame, table: str) -> DataFrame:
    """Per load L of ``table``: distinct rows loaded at L and rows staged after L.

    Set-based instead of a loop over loads: a staged row of load ``l`` and
    key ``k`` lives from ``l`` until the next load holding ``k``. Whole rows are
    shuffled once, to count exact repeats once; from then on each key and load is one
    row with its count, so a hot key cannot overload one task. Staged rows after L are
    then a running sum over the (few) load times.
    """
    spec = stg.STAGING_SPECS[table]
    key = list(spec.key)
    counts = stg.typed_rows(raw, spec).distinct().groupBy(*key, stg.LOAD_TIME).agg(F.count(F.lit(1)).alias("_rows"))
    following = F.lead(stg.LOAD_TIME).over(Window.partitionBy(*key).orderBy(stg.LOAD_TIME))
    counts = counts.withColumn("_next", F.when(~stg.null_key(spec.key) & F.col(stg.LOAD_TIME).isNotNull(), following))
    change = lambda at, added, ended: F.struct(F.col(at).alias("loaded_at"), added.alias("_added"), ended.alias("_ended"))
    starts = change(stg.LOAD_TIME, F.col("_rows"), F.lit(0).cast("long"))
    ends = change("_next", F.lit(0).cast("long"), F.col("_rows"))
    changes = counts.select(F.explode(F.when(F.col("_next").isNull(), F.array(starts)).otherwise(F.array(starts, ends))).alias("_change"))
    loads = changes.select("_change.*").groupBy("loaded_at").agg(F.sum("_added").alias("batch_rows"), F.sum("_ended").alias("_ended"))
    running = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.select(
        F.lit(table).alias("table_name"),
        "loaded_at",
        "batch_rows",
        F.sum(F.col("batch_rows") - F.col("_ended")).over(running).cast("long").alias("staged_rows"),
    )


def catch_up_store(
    spark: SparkSession, tables_dir: str, store: TableStore, loads_per_step: int | None = None
) -> None:
    """Bring the four staging tables in ``store`` up to date, resuming from
    each target's newest load. ``loads_per_step`` splits the pending loads
    into several upserts; the result is the same however they are split."""
    def catch_up(table: str) -> None:
        raw = read_raw(spark, tables_dir, table)
        if loads_per_step is None:
            refresh_staging_table(store, raw, table)
            return
        loads = [r[0] for r in raw.select(stg.LOAD_TIME).distinct().orderBy(stg.LOAD_TIME).collect()]
        for end in loads[loads_per_step - 1 :: loads_per_step] + loads[-1:]:
            refresh_staging_table(store, raw.filter(F.col(stg.LOAD_TIME) <= ntz_literal(end)), table)

    run_all([lambda t=t: catch_up(t) for t in STAGING_TABLES])


def staging_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring all four staging tables up to date and report, per table and
    load, the batch size and the staged size after applying that load."""
    store = TableStore(spark, new_work_dir(spark, "staging_catch_up"))
    catch_up_store(spark, tables_dir, store)
    reports = [catch_up_report(read_raw(spark, tables_dir, t), t) for t in STAGING_TABLES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def rows_only_in_one(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """How many different rows only ``left`` holds, and how many only ``right``; NULLs are equal.

    Both tables are shuffled once, for both counts.
    """
    marked = left.withColumn("_right", F.lit(False)).unionByName(right.withColumn("_right", F.lit(True)))
    found = marked.groupBy(*left.columns).agg(F.min("_right").alias("_low"), F.max("_right").alias("_high"))
    return tuple(found.agg(F.count_if(~F.col("_high")), F.count_if(F.col("_low"))).first())


def full_refresh_staging(spark: SparkSession, tables_dir: str, loads_per_step: int = 12) -> DataFrame:
    """Rebuild the staging tables from the whole raw history and compare them
    with tables kept incrementally (pending loads applied in steps)."""
    work = new_work_dir(spark, "full_refresh_staging")
    full_store = TableStore(spark, f"{work}/full")
    incr_store = TableStore(spark, f"{work}/incremental")
    catch_up_store(spark, tables_dir, incr_store, loads_per_step=loads_per_step)
    results = []
    for table in STAGING_TABLES:
        name = f"stg_{table}"
        full, full_rows = write_counted(full_store, name, staged(spark, tables_dir, table))
        incr = incr_store.read(name)
        results.append((table, full_rows, incr.count(), *rows_only_in_one(full, incr)))
    return spark.createDataFrame(
        results,
        "table_name string, full_rows bigint, incremental_rows bigint, "
        "rows_only_in_full bigint, rows_only_in_incremental bigint",
    )


# ---------------------------------------------------------------- models


def build_models(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven model tables, as lazy plans over the staging tables."""
    sales = marts.fct_sales(staging["order_items"], staging["orders"], staging["order_payments"])
    delivery = marts.fct_delivery_performance(staging["orders"])
    ltv = marts.dim_customer_ltv(staging["customers"], staging["orders"], staging["order_payments"])
    return {
        "fct_sales": sales,
        "fct_delivery_performance": delivery,
        "dim_customer_ltv": ltv,
        "mart_kpis": marts.mart_kpis(ltv, delivery),
        "view_sales_dashboard": consumption.view_sales_dashboard(sales, staging["customers"]),
        "view_delivery_analysis": consumption.view_delivery_analysis(delivery, staging["customers"]),
        "view_customer_segments": consumption.view_customer_segments(ltv),
    }


def write_models(store: TableStore, staging: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Publish the seven models in ``store``; returns each one's row count.

    They are published in dependency order and their dependents read the stored result, so no
    model is computed twice.
    """
    base = build_models(staging)
    names = ["fct_sales", "fct_delivery_performance", "dim_customer_ltv"]
    written = run_all([lambda n=n: write_counted(store, n, base[n]) for n in names])
    sales, delivery, ltv = (df for df, _ in written)
    dependents = {
        "mart_kpis": marts.mart_kpis(ltv, delivery),
        "view_sales_dashboard": consumption.view_sales_dashboard(sales, staging["customers"]),
        "view_delivery_analysis": consumption.view_delivery_analysis(delivery, staging["customers"]),
        "view_customer_segments": consumption.view_customer_segments(ltv),
    }
    written += run_all([lambda n=n, d=d: write_counted(store, n, d) for n, d in dependents.items()])
    return [(name, rows) for name, (_, rows) in zip([*names, *dependents], written)]


def refresh(
    spark: SparkSession,
    raw_of: Callable[[str], DataFrame],
    store: TableStore,
    logs: MetadataLogs | None = None,
) -> DataFrame:
    """Refresh staging in ``store`` from raw, rebuild every model from the
    stored staging tables, and return (table_name, row_count) per table.

    ``raw_of`` gives the raw rows of a commerce table (customers, orders, ...).

    Models read the published staging versions, so each is computed from
    stored data rather than re-deriving staging. The model run is audited as
    'run_models'; on failure the audit row says FAILED and the error is
    raised, leaving the previous versions readable.
    """
    start = utc_now()
    counts: list[tuple[str, int]] = []
    try:
        raws = {t: raw_of(t) for t in STAGING_TABLES}
        missing = [t for t, raw in raws.items() if raw is None]
        if missing:
            raise FileNotFoundError(f"no raw rows for {', '.join(missing)}")
        refreshed = run_all([lambda t=t: refresh_staging_counted(store, raws[t], t) for t in STAGING_TABLES])
        staging = {}
        for table, (df, rows) in zip(STAGING_TABLES, refreshed):
            staging[table] = df
            counts.append((f"stg_{table}", rows))
        counts += write_models(store, staging)
    except Exception as exc:
        if logs is not None:
            logs.audit("run_models", "FAILED", start, error=f"{type(exc).__name__}: {exc}")
        raise
    if logs is not None:
        logs.audit("run_models", "SUCCESS", start, rows=sum(c for _, c in counts))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh staging and rebuild all marts and consumption tables as stored
    tables in a fresh warehouse folder; one row per table written."""
    work = new_work_dir(spark, "refresh_warehouse")
    logs = MetadataLogs(spark, f"{work}/meta")
    logs.create_if_absent()
    return refresh(spark, lambda t: read_raw(spark, tables_dir, t), TableStore(spark, f"{work}/warehouse"), logs)


def _model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one model from a full staging build, store it, return it read back."""
    models = build_models(staged_set(spark, tables_dir))
    store = TableStore(spark, new_work_dir(spark, name))
    return store.write(name, models[name])


def fct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact: one row per order item and matching payment."""
    return _model(spark, tables_dir, "fct_sales")


def fct_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders with whole-day delivery time, delay and data-error flag."""
    return _model(spark, tables_dir, "fct_delivery_performance")


def dim_customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-person order count, lifetime value, order value range, mean, segment."""
    return _model(spark, tables_dir, "dim_customer_ltv")


def mart_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single headline KPI row."""
    return _model(spark, tables_dir, "mart_kpis")


def view_sales_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact with the customer's city and state."""
    return _model(spark, tables_dir, "view_sales_dashboard")


def view_delivery_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery performance with the customer's city and state."""
    return _model(spark, tables_dir, "view_delivery_analysis")


def view_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's orders, lifetime value, mean order value and segment."""
    return _model(spark, tables_dir, "view_customer_segments")


def revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and paid revenue per order status, highest revenue first."""
    return marts.revenue_by_status(staged(spark, tables_dir, "orders"), staged(spark, tables_dir, "order_payments"))
