"""Streams equal their batch jobs whatever the batch sizes and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans import warehouse
from ledgerlake.plans.metadata import MetadataLogs
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.tables import read_raw, read_table
from ledgerlake.streaming import staging as ss


def split_into_files(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order."""
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:03d}")
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_repeated_staging_batch_changes_nothing(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))
    raw = read_raw(spark, odd, "orders")
    ss.merge_loads(store, "orders", raw)
    once = store.read("stg_orders")
    ss.merge_loads(store, "orders", raw)
    again = store.read("stg_orders")
    assert again.count() == once.count()
    assert again.exceptAll(once).isEmpty()
