"""Staging and its reports: right rows, with whole rows shuffled once."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import staging as stg
from ledgerlake.operators.joins import split_repeated
from ledgerlake.plans.warehouse import catch_up_report, rows_only_in_one

COLUMNS = (
    "order_id string, payment_sequential bigint, payment_type string, payment_installments double, payment_value double, "
    "_metadata_ingested_at timestamp_ntz, _metadata_source_file string, _metadata_file_hash string"
)


def payments(spark):
    day = lambda n: None if n is None else dt.datetime(2023, 1, n)
    row = lambda order, value, load, file="a": (order, 1, "voucher", 1.0, value, day(load), "p.csv", file)
    rows = [row("x", 1.0, 1), row("x", 2.0, 2), row("x", 2.0, 2, "b"), row("x", 3.0, 2), row("y", 4.0, 1), row("y", 4.0, 1)]
    rows += [row(None, 5.0, 1), row(None, 5.0, 1), row(None, 6.0, 2), row("z", 7.0, None), row("x", 8.0, None)]
    return spark.createDataFrame(rows, COLUMNS)


def shuffles(df):
    """Shuffles in the plan as made before the query runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_latest_load_of_each_key(spark):
    spec = stg.STAGING_SPECS["order_payments"]
    expected = [(None, 5.0), (None, 6.0), ("x", 2.0), ("x", 3.0), ("y", 4.0)]
    pairs = lambda df: sorted(((r.order_id, float(r.payment_value)) for r in df.collect()), key=str)
    assert pairs(stg.stage(payments(spark), spec)) == sorted(expected, key=str)
    files = stg.stage_with_file(payments(spark), spec)
    assert pairs(files) == sorted(expected, key=str)
    assert {r._metadata_file_hash for r in files.collect()} == {"a"}


def test_staging_shuffles_rows_once(spark, small):
    raw = spark.read.parquet(f"{small}/raw_order_payments.parquet")
    # One shuffle for rows with a key, one for those without.
    assert shuffles(stg.stage(raw, stg.STAGING_SPECS["order_payments"])) == 2


def test_only_rows_of_repeated_keys_are_shuffled(spark):
    raw = payments(spark).union(payments(spark).where("order_id = 'z'").withColumn(stg.LOAD_TIME, F.lit(dt.datetime(2023, 1, 3)).cast("timestamp_ntz")))
    single, others = split_repeated(raw.dropna(subset=["order_id", stg.LOAD_TIME]), ["order_id"])
    assert ([r.order_id for r in single.collect()], {r.order_id for r in others.collect()}) == (["z"], {"x", "y"})
    none, every = split_repeated(raw.dropna(subset=["order_id"]), ["order_id"], most=1)
    assert (none.count(), every.count()) == (0, 9)
    assert shuffles(single) == 0


def test_catch_up_report(spark):
    report = catch_up_report(payments(spark), "order_payments")
    found = [(r.loaded_at and r.loaded_at.day, r.batch_rows, r.staged_rows) for r in report.orderBy("loaded_at").collect()]
    assert found == [(None, 2, 2), (1, 3, 5), (2, 3, 7)]
    whole_rows = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line and "payment_value" in line]
    assert len(whole_rows) == 1


def test_rows_only_in_one(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c"), (3, "c")], "a int, b string")
    right = spark.createDataFrame([(1, None), (4, "d")], "a int, b string")
    assert rows_only_in_one(left, right) == (2, 1)
    assert rows_only_in_one(left.limit(0), right.limit(0)) == (0, 0)
