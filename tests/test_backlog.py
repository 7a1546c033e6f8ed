"""Held-back deliveries: their effect on the KPIs, and reruns."""

import datetime as dt
from ledgerlake.plans import ingest
from ledgerlake.sources.tables import read_table


def kpis(df):
    return {r.state: tuple(r)[1:] for r in df.collect()}


def test_column_names_are_found_once_for_all_tables(spark, monkeypatch):
    # Files made up for this test: a repeated and an empty column name, an empty value, a copy and a broken archive.
    files = {"a/orders.csv": b"order_id,,order_id\nx,1,\ny,2,z\n", "b/customers.csv": b"customer_id\nc\n", "c/orders.csv": b"order_id,,order_id\nx,1,\ny,2,z\n", "d/orders.zip": b"none", "e/orders.csv": b"order_id\nw\n"}
    at = dt.datetime(2024, 1, 1)
    landing = spark.createDataFrame([(path, at, len(text), text) for path, text in files.items()], "path string, modified_at timestamp_ntz, size_bytes bigint, content binary")
    union, read = ingest.ld.union_of_names, []
    monkeypatch.setattr(ingest.ld, "union_of_names", lambda names: read.append(names.inputFiles()) or union(names))
    lake = ingest.new_lake(spark, None, "names-test")
    outcomes = {r.path: (r.outcome, r.rows_loaded) for r in ingest.ingest(lake, landing, at).collect()}
    assert outcomes == {"a/orders.csv": ("loaded", 2), "b/customers.csv": ("loaded", 1), "c/orders.csv": ("skipped", 0), "d/orders.zip": ("failed", 0), "e/orders.csv": ("pending", 0)}
    # Both tables look their columns up in stored rows, not in the parsed files.
    assert [list(paths) for paths in read] == [[], []]
    orders = lake.read_raw("orders")
    assert orders.columns[:3] == ["order_id", "#2", "order_id#3"]
    assert sorted(tuple(r)[:3] for r in orders.collect()) == [("x", "1", None), ("y", "2", "z")]
