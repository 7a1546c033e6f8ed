"""Typed staging tables kept current from raw loads.

A raw table holds every CSV row ever loaded, with its load time
(``_metadata_ingested_at``). Staging keeps, per key, the rows of the latest
load holding that key: replaying the loads in time order, each deleting the
target rows whose key it holds and inserting its own rows. Exact repeats count
once; rows with a NULL key part never match and are all kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import to_cents
from ledgerlake.operators.joins import anti_join_on_keys, split_repeated
from ledgerlake.functions.timestamps import ntz_literal, parse_timestamp_text, timestamp_text_is_invalid

LOAD_TIME = "_metadata_ingested_at"
STAGING_LINEAGE = ["_metadata_ingested_at", "_metadata_source_file"]


@dataclass(frozen=True)
class StagingSpec:
    """How one commerce table is typed and keyed in staging.

    ``build`` returns (name, expression) pairs; expressions are built on
    demand because they need a live Spark context.
    """

    table: str
    key: tuple[str, ...]
    build: Callable[[], tuple[tuple[str, Column], ...]]
    timestamp_sources: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[tuple[str, Column], ...]:
        return self.build()

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.build()] + STAGING_LINEAGE


def _c(name: str) -> Column:
    return F.col(name)


def _int(name: str) -> Column:
    # Loose CSV readers leave integers as doubles or text ('1.0'); going
    # through decimal accepts both. A number out of range gives NULL.
    return F.col(name).cast("string").try_cast("decimal(38,6)").try_cast("int")


STAGING_SPECS: dict[str, StagingSpec] = {
    "customers": StagingSpec(
        table="customers",
        key=("customer_id",),
        build=lambda: (
            ("customer_id", _c("customer_id").cast("string")),
            ("customer_unique_id", _c("customer_unique_id").cast("string")),
            ("customer_zip_code_prefix", _int("customer_zip_code_prefix")),
            ("customer_city", _c("customer_city").cast("string")),
            ("customer_state", _c("customer_state").cast("string")),
        ),
    ),
    "orders": StagingSpec(
        table="orders",
        key=("order_id",),
        build=lambda: (
            ("order_id", _c("order_id").cast("string")),
            ("customer_id", _c("customer_id").cast("string")),
            ("order_status", _c("order_status").cast("string")),
            ("purchase_at", parse_timestamp_text("order_purchase_timestamp")),
            ("approved_at", parse_timestamp_text("order_approved_at")),
            ("delivered_carrier_at", parse_timestamp_text("order_delivered_carrier_date")),
            ("delivered_customer_at", parse_timestamp_text("order_delivered_customer_date")),
            ("estimated_delivery_at", parse_timestamp_text("order_estimated_delivery_date")),
        ),
        timestamp_sources=(
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
    ),
    "order_items": StagingSpec(
        table="order_items",
        key=("order_id", "order_item_id"),
        build=lambda: (
            ("order_id", _c("order_id").cast("string")),
            ("order_item_id", _int("order_item_id")),
            ("product_id", _c("product_id").cast("string")),
            ("seller_id", _c("seller_id").cast("string")),
            ("shipping_limit_at", parse_timestamp_text("shipping_limit_date")),
            ("price", to_cents(F.col("price").cast("string").try_cast("double"))),
            ("freight_value", to_cents(F.col("freight_value").cast("string").try_cast("double"))),
        ),
        timestamp_sources=("shipping_limit_date",),
    ),
    "order_payments": StagingSpec(
        table="order_payments",
        key=("order_id", "payment_sequential"),
        build=lambda: (
            ("order_id", _c("order_id").cast("string")),
            ("payment_sequential", _int("payment_sequential")),
            ("payment_type", _c("payment_type").cast("string")),
            ("payment_installments", _int("payment_installments")),
            ("payment_value", to_cents(F.col("payment_value").cast("string").try_cast("double"))),
        ),
    ),
}


def typed_rows(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Project raw rows to the staging columns and types (one row per raw row)."""
    exprs = [expr.alias(name) for name, expr in spec.columns]
    exprs += [F.col(LOAD_TIME).cast("timestamp_ntz").alias(LOAD_TIME), F.col("_metadata_source_file")]
    return raw.select(*exprs)


def quarantined_rows(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Raw rows holding timestamp text that does not convert; they still stage
    (with NULL in that column) but are kept aside for inspection."""
    if not spec.timestamp_sources:
        return raw.limit(0)
    bad = reduce(lambda a, b: a | b, [timestamp_text_is_invalid(c) for c in spec.timestamp_sources])
    return raw.filter(bad)


def null_key(key: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])


def latest_load(typed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of the latest load per key; those without a full key or without a load time are left out.

    Rows are shuffled once, by key. Before that, each task drops the rows that it
    already knows a later load of. A key with very many rows is sorted in one task,
    which moves to disk what memory does not hold.
    """
    by_key = Window.partitionBy(*key).orderBy(F.col(LOAD_TIME).desc())
    keyed = typed.filter(~null_key(key) & F.col(LOAD_TIME).isNotNull())
    return keyed.withColumn("_rank", F.rank().over(by_key)).filter(F.col("_rank") == 1).drop("_rank")


def current_rows(typed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of the latest load per key; exact repeats once; NULL-key rows all kept.

    A row that alone has its key is current as it is. Only the others are shuffled and sorted; exact
    repeats among them already lie in the same task, so removing them takes no second shuffle.
    """
    single, others = split_repeated(typed.filter(~null_key(key) & F.col(LOAD_TIME).isNotNull()), list(key))
    return single.unionByName(latest_load(others, key).distinct()).unionByName(typed.filter(null_key(key)).distinct())


def stage_with_file(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Staged rows with the hash of the file each came from; the smallest, if several files hold the row."""
    origin = "_metadata_file_hash"
    typed = raw.select(*[expr.alias(name) for name, expr in spec.columns], F.col(LOAD_TIME).cast("timestamp_ntz").alias(LOAD_TIME), "_metadata_source_file", origin)
    once = lambda rows: rows.groupBy(*spec.column_names).agg(F.min(origin).alias(origin))
    return once(latest_load(typed, spec.key)).unionByName(once(typed.filter(null_key(spec.key))))


def stage(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Full staging build of one table from all of its raw rows."""
    return current_rows(typed_rows(raw, spec), spec.key).select(*spec.column_names)


def high_watermark(raw: DataFrame, mark) -> DataFrame:
    """Raw rows a refresh must process: all when ``mark`` is None, else rows
    loaded strictly after it. A literal mark reaches the Parquet scan as a
    pushed filter, so older row groups are skipped."""
    if mark is None:
        return raw
    return raw.filter(F.col(LOAD_TIME) > ntz_literal(mark))


def keyed_upsert(
    target: DataFrame, batch: DataFrame, key: tuple[str, ...], broadcast_bytes: int | None = None
) -> DataFrame:
    """Target rows whose key the batch does not hold, plus every batch row.

    NULL key parts never match, so such target rows stay (and skip the
    shuffle). With ``broadcast_bytes`` the batch's distinct keys are measured
    and, up to that size, broadcast: an incremental refresh then reads and
    rewrites the target without shuffling it. Larger batches shuffle both
    sides on the key.
    """
    kept = anti_join_on_keys(target, batch, list(key), broadcast_bytes)
    return kept.unionByName(batch.select(*target.columns))


def batch_current(batch_typed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Reduce a batch spanning several loads to the rows a load-by-load replay
    would leave, so one upsert of the batch equals applying each load in turn."""
    return current_rows(batch_typed, key)


def latest_per_key(staged: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Exactly one row per non-NULL key, from the latest load; among differing
    rows of that load the smallest by the remaining columns is kept, so the
    choice is deterministic."""
    others = [c for c in staged.columns if c not in key and c != LOAD_TIME]
    order = [F.col(LOAD_TIME).desc()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy(*key).orderBy(*order)
    return (
        staged.filter(~null_key(key))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Widen ``target`` with the batch's new columns (NULL in older rows);
    columns the batch lacks are NULL in its rows; nothing is dropped. Batch
    values of existing columns are cast to the target's type, text that does
    not convert giving NULL."""
    target_types = dict(target.dtypes)
    casted = []
    for name, dtype in batch.dtypes:
        if name in target_types:
            casted.append(F.col(f"`{name}`").cast("string").try_cast(target_types[name]).alias(name))
        else:
            casted.append(F.col(f"`{name}`").alias(name))
    return target.unionByName(batch.select(*casted), allowMissingColumns=True)


# Declared column types per table (text, integer, timestamp, float), in the
# declared column order; timestamps are read as staging reads them.
REGISTRY = {
    "customers": [
        ("customer_id", "text"),
        ("customer_unique_id", "text"),
        ("customer_zip_code_prefix", "integer"),
        ("customer_city", "text"),
        ("customer_state", "text"),
    ],
    "orders": [
        ("order_id", "text"),
        ("customer_id", "text"),
        ("order_status", "text"),
        ("order_purchase_timestamp", "timestamp"),
        ("order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "timestamp"),
        ("order_delivered_customer_date", "timestamp"),
        ("order_estimated_delivery_date", "timestamp"),
    ],
    "order_items": [
        ("order_id", "text"),
        ("order_item_id", "integer"),
        ("product_id", "text"),
        ("seller_id", "text"),
        ("shipping_limit_date", "timestamp"),
        ("price", "float"),
        ("freight_value", "float"),
    ],
}
ORDERS_REGISTRY = REGISTRY["orders"]


def _registry_cast(source: Column, kind: str) -> Column:
    if kind == "timestamp":
        return parse_timestamp_text(source)
    if kind == "integer":
        return source.cast("string").try_cast("decimal(38,6)").try_cast("int")
    if kind == "float":
        return source.cast("string").try_cast("double")
    return source.cast("string")


def conform_to_registry(raw: DataFrame, registry: list[tuple[str, str]]) -> DataFrame:
    """Cast every raw row to the registry's types and flag rows where any
    non-NULL value failed to convert (``conforms`` false). NULL stays NULL.
    An integer column also fails on a value with a fractional part."""
    exprs, failures = [], []
    for name, kind in registry:
        source = F.col(name)
        value = _registry_cast(source, kind)
        exprs.append(value.alias(name))
        bad = source.isNotNull() & value.isNull()
        if kind == "integer":
            exact = source.cast("string").try_cast("decimal(38,6)")
            bad = bad | (exact.isNotNull() & (exact != value.cast("decimal(38,6)")))
        failures.append(bad)
    conforms = ~reduce(lambda a, b: a | b, failures)
    return raw.select(*exprs, conforms.alias("conforms"))
