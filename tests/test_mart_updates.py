"""Marts updated load by load: same tables as a full rebuild, untouched months left alone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import staging as stg
from ledgerlake.plans import mart_updates, mart_updates_sql, partitions
from ledgerlake.plans.warehouse import MODEL_TABLES, STAGING_TABLES, build_models, staged_set
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.tables import read_raw
from tests.compare import assert_same, duckdb_over, rows_of_spark


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_changes_equal_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(mart_updates.incremental_marts(spark, tables), duckdb_over(tables), mart_updates_sql.INCREMENTAL_MARTS_SQL)


def months(stored, name):
    table = stored._table(name, stored._done.read(f"schema_{name}").schema)
    return {p.loaded_at: {f: os.stat(f"{p.path}/{f}").st_mtime_ns for f in os.listdir(p.path)} for p in table.partitions()}


def test_updates_equal_a_rebuild_also_after_a_stop(spark, small, tmp_path, monkeypatch):
    stored = mart_updates.StoredMarts(spark, str(tmp_path))
    raw = {t: read_raw(spark, small, t) for t in STAGING_TABLES}
    early = {t: rows.where(F.col(stg.LOAD_TIME) < F.lit("2023-12-01").cast("timestamp_ntz")) for t, rows in raw.items()}
    stored.update(early)
    before = months(stored, "fct_sales")
    with monkeypatch.context() as stopped:
        stopped.setattr(mart_updates.marts, "mart_kpis", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            stored.update(raw)
    stored.update(raw)
    after = months(stored, "fct_sales")
    assert any(before[m] == after.get(m) for m in before) and before != after
    full = build_models(staged_set(spark, small))
    for name in MODEL_TABLES:
        assert sorted(map(str, rows_of_spark(stored.read(name)))) == sorted(map(str, rows_of_spark(full[name]))), name
    assert all(row[3:] == (0, 0) for row in stored.update(raw))


def test_empty_tables(spark, small, tmp_path):
    stored = mart_updates.StoredMarts(spark, str(tmp_path))
    empty = {t: read_raw(spark, small, t).limit(0) for t in STAGING_TABLES}
    for _ in range(2):
        rows = {row[0]: row[2] for row in stored.update(empty)}
        assert rows == {name: int(name == "mart_kpis") for name in MODEL_TABLES}


def test_tables_of_the_same_rows_are_made_from_stored_ones(spark, small, tmp_path):
    staging, keep = staged_set(spark, small), TableStore(spark, str(tmp_path)).write
    segments = mart_updates.person_models(staging, keep)["view_customer_segments"]
    sales = mart_updates.order_models(staging, keep)["fct_sales"]
    for made in (segments, sales):
        assert "Exchange" not in made._jdf.queryExecution().executedPlan().toString()
        assert made.count() > 0


def test_dashboards_are_made_from_stored_facts(spark, small, tmp_path):
    store, sources = TableStore(spark, str(tmp_path)), {}

    def keep(name, rows):
        sources[name] = {path.split("/")[-2].removesuffix(".parquet") if "/v0" not in path else path.split("/")[-3] for path in rows.inputFiles()}
        return store.write(name, rows)

    # Read back, so that each staging table is a source of its own.
    staging = {t: store.write(f"stg_{t}", rows) for t, rows in staged_set(spark, small).items()}
    mart_updates.order_models(staging, keep)
    assert sources["view_sales_dashboard"] == {"fct_sales", "stg_customers"}
    assert sources["view_delivery_analysis"] == {"fct_delivery_performance", "stg_customers"}


def test_refresh_finds_current_rows_without_the_history(spark, small, tmp_path, monkeypatch):
    raw = read_raw(spark, small, "orders")
    stored = partitions.staging_partitions(spark, str(tmp_path), raw, "orders")
    partitions.refresh_partitions(stored, raw.where(F.col(stg.LOAD_TIME) < F.lit("2023-12-01").cast("timestamp_ntz")), "orders")
    read, current = [], stg.batch_current
    monkeypatch.setattr(stg, "batch_current", lambda rows, key: read.extend(rows.inputFiles()) or current(rows, key))
    partitions.refresh_partitions(stored, raw, "orders")
    assert read and not set(read) & set(raw.inputFiles())
    assert sorted(map(str, rows_of_spark(stored.read()))) == sorted(map(str, rows_of_spark(stg.stage(raw, stg.STAGING_SPECS["orders"]))))


def test_replaced_rows_with_repeats_and_without_key(spark, tmp_path):
    at = lambda month: dt.datetime(2023, month, 1)
    table = lambda rows: spark.createDataFrame(rows, f"order_id string, price int, {mart_updates.MONTH} timestamp_ntz")
    first = table([("a", 1, at(1)), ("a", 1, at(1)), ("a", 2, at(2)), (None, 3, at(3)), (None, 3, at(3)), ("b", 4, at(4)), ("c", 5, at(5))])
    stored = PartitionedTable(spark, f"{tmp_path}/table", first.schema, mart_updates.MONTH)
    scratch = TableStore(spark, f"{tmp_path}/scratch")
    replace = lambda fresh, keys: mart_updates.replace_rows(stored, scratch, "sales", fresh, "order_id", keys)
    assert replace(first, None) == (0, 7)
    before = {p.loaded_at: p.path for p in stored.partitions()}
    # One of two equal rows goes, also where the key is NULL; b is touched but stays as it is.
    fresh = scratch.write("fresh", table([("a", 1, at(1)), ("a", 2, at(2)), (None, 3, at(3)), ("b", 4, at(4)), ("d", 6, at(6))]))
    keys = scratch.write("keys", spark.createDataFrame([("a",), (None,), ("b",), ("d",)], "order_id string"))
    assert replace(fresh, keys) == (2, 1)
    assert sorted(map(str, stored.read().collect())) == sorted(map(str, fresh.union(table([("c", 5, at(5))])).collect()))
    assert {p.loaded_at for p in stored.partitions() if before.get(p.loaded_at) == p.path} == {at(4), at(5)}
    assert replace(fresh, keys) == (0, 0)
