"""Staging tables in partitions, refreshed where a new load touches them.

A refresh reads only the raw rows loaded since the last one. Their keys tell which stored
rows they replace, and only the partitions that hold such rows are written anew. The
work grows with the load and the partitions it corrects, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.timestamps import ntz_literal
from ledgerlake.operators import staging as stg
from ledgerlake.plans.concurrent import run_all
from ledgerlake.session import new_work_dir
from ledgerlake.sources.partitioned import Partition, PartitionedTable
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.tables import read_raw


def staging_partitions(spark: SparkSession, root: str, raw: DataFrame, table: str) -> PartitionedTable:
    """The partitioned staging table of ``table`` under ``root``; ``raw`` gives its column types."""
    spec = stg.STAGING_SPECS[table]
    schema = stg.typed_rows(raw, spec).select(*spec.column_names).schema
    return PartitionedTable(spark, f"{root}/stg_{table}", schema, stg.LOAD_TIME)


def refresh_partitions(stored: PartitionedTable, raw: DataFrame, table: str) -> list[Partition]:
    """Apply the loads of ``raw`` that ``stored`` lacks; returns its partitions.

    The result equals a full rebuild. A stop before the last step leaves the old version,
    and the next refresh starts over from it.
    """
    spec = stg.STAGING_SPECS[table]
    before = stored.partitions()
    if not before:
        after = stored.write(stg.stage(raw, spec))
        stored.publish(after)
        return after
    new = stg.typed_rows(stg.high_watermark(raw, max(p.loaded_at for p in before)), spec)
    # Finding each key's latest load reads the rows several times; stored apart, the history isn't read again for it.
    new = TableStore(stored.spark, new_work_dir(stored.spark, "new_loads")).write(table, new)
    added = stored.write(stg.batch_current(new, spec.key))
    if not added:
        return before
    keys = stored.read(added).select(*spec.key).dropna().distinct()
    hit = stored.read(before).join(keys, list(spec.key), "left_semi").select(stg.LOAD_TIME).distinct()
    touched = {row[0] for row in hit.collect()}
    rest = []
    if touched:
        old = stored.read([p for p in before if p.loaded_at in touched])
        # Keys with a NULL part match nothing, so these rows stay.
        rest = stored.write(old.join(keys, list(spec.key), "left_anti"))
    after = [p for p in before if p.loaded_at not in touched] + rest + added
    stored.publish(after)
    return after


def _changes(before: list[Partition], after: list[Partition]) -> list[tuple]:
    old, new = ({p.loaded_at: p for p in side} for side in (before, after))
    return [
        (
            at,
            old[at].rows if at in old else 0,
            new[at].rows if at in new else 0,
            at not in old or at not in new or old[at].path != new[at].path,
        )
        for at in sorted(old.keys() | new.keys())
    ]


def incremental_staging_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the four staging tables by their newest load and report, per table and
    load, the rows before and after and whether its partition was written anew."""
    root = new_work_dir(spark, "staging_partitions")

    def refresh(table: str) -> list[tuple]:
        raw = read_raw(spark, tables_dir, table)
        newest = raw.agg(F.max(stg.LOAD_TIME)).first()[0]
        if newest is None:
            return []
        stored = staging_partitions(spark, root, raw, table)
        before = refresh_partitions(stored, raw.filter(F.col(stg.LOAD_TIME) < ntz_literal(newest)), table)
        return [(table, *change) for change in _changes(before, refresh_partitions(stored, raw, table))]

    # One row per load, from the lists of partitions.
    rows = [row for found in run_all([lambda t=t: refresh(t) for t in stg.STAGING_SPECS]) for row in found]
    return spark.createDataFrame(
        rows, "table_name string, loaded_at timestamp_ntz, rows_before bigint, rows_after bigint, rewritten boolean"
    )
