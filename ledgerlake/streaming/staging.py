"""Orders staging kept current as raw order loads stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import staging as stg
from ledgerlake.session import new_work_dir
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming.common import run_until_caught_up, table_stream, trigger_kwargs


def merge_loads(store: TableStore, table: str, batch: DataFrame) -> None:
    """Merge one micro-batch of whole raw loads into ``stg_<table>``.

    The batch is reduced per key to its latest load, then upserted; the
    result is published as a new version, so readers never see a half-merged
    table, and re-applying the same batch after a crash changes nothing.
    """
    spec = stg.STAGING_SPECS[table]
    current = stg.batch_current(stg.typed_rows(batch, spec), spec.key).select(*spec.column_names)
    name = f"stg_{table}"
    if store.exists(name):
        merged = stg.keyed_upsert(store.read(name), current, spec.key)
        # Rows without a key replace nothing, so those of a repeated batch are
        # there already. Staging holds no exact repeats.
        merged = merged.filter(~stg.null_key(spec.key)).unionByName(merged.filter(stg.null_key(spec.key)).distinct())
    else:
        merged = current
    store.write(name, merged.select(*spec.column_names))


def start_staging_upsert(raw_loads: DataFrame, store: TableStore, table: str, checkpoint: str, processing_time: str | None = None):
    return (
        raw_loads.writeStream.foreachBatch(lambda batch, _id: merge_loads(store, table, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(processing_time))
        .start()
    )


def stream_staging_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders kept current from a stream of raw order loads."""
    work = new_work_dir(spark, "stream_staging_upsert")
    store = TableStore(spark, f"{work}/warehouse")
    run_until_caught_up(start_staging_upsert(table_stream(spark, tables_dir, "raw_orders"), store, "orders", f"{work}/checkpoint"))
    return store.read("stg_orders")
