"""Ingestion stopped after each of its writes, and odd but readable input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators import staging as stg
from ledgerlake.plans import ingest
from ledgerlake.sources import landing as ld


def state(lake, folder):
    """All that an ingestion leaves behind, without clock times."""
    logs = lake.logs
    return {
        "raw": sorted((t, *r) for t in ("customers", "orders") for r in lake.read_raw(t).select(f"{t[:-1]}_id", "_metadata_source_file").collect()),
        "silver": sorted(map(str, lake.spark.read.parquet(lake.silver_path("orders")).drop("_metadata_ingested_at").collect())),
        "ledger": sorted(tuple(r) for r in logs.read("processed_files").select("file_id", "file_hash", "row_count").collect()),
        "audit": sorted(tuple(r) for r in logs.read("audit_jobs").filter("job_name like 'ingest_%'").select("job_name", "status", "rows_processed").collect()),
        "bronze": sorted(name for _, _, names in os.walk(lake.bronze_root) for name in names if name.endswith(".csv")),
        "landing": sorted(name for _, _, names in os.walk(folder) for name in names if not name.endswith(".crc")),
    }


def test_integer_out_of_range_stages_as_null(spark):
    raw = spark.createDataFrame(
        [("c", "p", "99999999999", "x", "s", dt.datetime(2024, 1, 1), "f")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, _metadata_ingested_at timestamp_ntz, _metadata_source_file string",
    )
    assert stg.stage(raw, stg.STAGING_SPECS["customers"]).select(F.col("customer_zip_code_prefix")).first()[0] is None
