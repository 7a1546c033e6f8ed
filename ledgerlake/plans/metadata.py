"""Append-only bookkeeping tables: job audit, file ledger, event and run logs.

Each is a Parquet folder that only ever receives appended files. Current
state (latest status, run state) is derived from these logs by query.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.store import path_exists

AUDIT_SCHEMA = (
    "job_id bigint, job_name string, status string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, duration_seconds double, rows_processed bigint, "
    "error_message string, context string"
)
LEDGER_SCHEMA = (
    "file_id bigint, file_name string, file_hash string, processed_at timestamp_ntz, row_count bigint"
)
EVENT_LOG_SCHEMA = (
    "event_id bigint, run_id string, event_type string, idempotency_key string, "
    "partition_key string, payload string, created_at timestamp_ntz"
)
STATUS_LOG_SCHEMA = (
    "seq bigint, event_id bigint, consumer_group string, status string, processed_at timestamp_ntz"
)
RUN_LOG_SCHEMA = "seq bigint, run_id string, status string, metadata string, changed_at timestamp_ntz"

SCHEMAS = {
    "audit_jobs": AUDIT_SCHEMA,
    "processed_files": LEDGER_SCHEMA,
    "event_log": EVENT_LOG_SCHEMA,
    "event_status_log": STATUS_LOG_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class MetadataLogs:
    """The five bookkeeping logs under one folder; created empty if absent."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create_if_absent(self) -> None:
        from ledgerlake.plans.concurrent import run_all

        absent = [(n, s) for n, s in SCHEMAS.items() if not path_exists(self.spark, f"{self.path(n)}/_SUCCESS")]
        run_all(
            [
                lambda n=n, s=s: self.spark.createDataFrame([], s).write.mode("append").parquet(self.path(n))
                for n, s in absent
            ]
        )

    def read(self, name: str) -> DataFrame:
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        columns = [c.strip().split(" ")[0] for c in SCHEMAS[name].split(",")]
        df.select(*columns).write.mode("append").parquet(self.path(name))

    def seed(self, name: str, df: DataFrame) -> None:
        """Start a log from existing rows (for example an older ledger)."""
        self.append(name, df)

    def next_id(self, name: str, column: str) -> int:
        """One past the largest id so far (1 for an empty log)."""
        value = self.read(name).agg(F.max(column)).first()[0]
        return int(value or 0) + 1

    def next_internal_id(self) -> int:
        """The next event id for events that jobs raise themselves: below zero and
        falling, so that it never takes the id of an event still to be submitted."""
        lowest = self.read("event_log").agg(F.min("event_id")).first()[0]
        return min(lowest or 0, 0) - 1

    def audit_many(self, entries: list[tuple]) -> None:
        """Append several audit rows in one write. Each entry is (job_name,
        status, start, end, rows, error, context)."""
        if not entries:
            return
        first = self.next_id("audit_jobs", "job_id")
        rows = [
            (
                first + i,
                name,
                status,
                start,
                end,
                (end - start).total_seconds(),
                int(rows),
                error,
                json.dumps(context, sort_keys=True, separators=(",", ":")) if context else None,
            )
            for i, (name, status, start, end, rows, error, context) in enumerate(entries)
        ]
        self.append("audit_jobs", self.spark.createDataFrame(rows, AUDIT_SCHEMA))

    def audit(
        self,
        job_name: str,
        status: str,
        start: dt.datetime,
        end: dt.datetime | None = None,
        rows: int = 0,
        error: str | None = None,
        context: dict | None = None,
    ) -> None:
        """Append one audit row with true start and end times and duration."""
        self.audit_many([(job_name, status, start, end or utc_now(), rows, error, context)])
