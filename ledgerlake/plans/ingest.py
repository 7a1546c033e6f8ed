"""Ingestion of landing files into the raw layer, once per content hash.

Per run, with run time R and files in path order:

* listed files (``.csv`` / ``.zip``) are fingerprinted with SHA-256;
* a file is 'skipped' when its hash is in the ledger or an earlier file of
  the run has it, 'failed' when it cannot be read, else 'loaded'; the first
  failure stops the run and later files are 'pending';
* loaded records go to ``raw/<table>`` partitioned by file hash, replacing
  that hash's partition, so a retry after a crash adds nothing twice;
* the ledger is appended only after the raw write; the silver snapshot of
  each table is replaced by its last loaded file; loaded files are archived
  under ``bronze/<R date>/<hash>/<name>``; each loaded or failed file gets an
  audit row.

Outcomes are computed set-based over one row per file; only that per-file
listing ever reaches the Spark driver, never file contents or records.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.names import base_name, table_from_file_name
from ledgerlake.functions.timestamps import ntz_literal
from ledgerlake.plans.concurrent import run_all
from ledgerlake.plans.metadata import MetadataLogs, utc_now
from ledgerlake.session import materialize, new_work_dir
from ledgerlake.sources import landing as ld
from ledgerlake.sources.store import COMPRESSION, list_dir, mark, move_file, path_exists
from ledgerlake.sources.tables import RAW_TABLES, read_table

# Run time of the demonstration ingestion jobs: the day after the last
# delivery in the landing area.
EXAMPLE_RUN_TIME = dt.datetime(2024, 2, 6, 0, 0, 0)
# Lists of file names below this size are sent to the files, not the files to them.
BROADCAST_BYTES = 8 << 20
OUTCOME_COLUMNS = ["path", "table_name", "file_hash", "outcome", "rows_loaded"]
LINEAGE = ["_metadata_ingested_at", "_metadata_source_file", "_metadata_file_hash"]


@dataclass
class Lake:
    """Folders of one lake: raw, silver, bronze and the bookkeeping logs."""

    spark: SparkSession
    root: str

    @property
    def logs(self) -> MetadataLogs:
        return MetadataLogs(self.spark, f"{self.root}/meta")

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def silver_path(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def run_path(self, run_id: str) -> str:
        """Folder of one ingestion run: its parsed records and outcomes."""
        return f"{self.root}/runs/{run_id}"

    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze"

    def has_raw(self, table: str) -> bool:
        """Whether the raw table holds any file-hash partition (partition
        overwrites leave no ``_SUCCESS`` marker at the table root)."""
        return any(e.startswith("_metadata_file_hash=") for e in list_dir(self.spark, self.raw_path(table)))

    def read_raw(self, table: str) -> DataFrame:
        """Raw rows; columns added by later files are NULL in older ones."""
        return self.spark.read.option("mergeSchema", "true").parquet(self.raw_path(table))

    def write_raw(self, table: str, rows: DataFrame) -> None:
        """Replace the hash partitions ``rows`` hold; others stay untouched.

        Rows are rebalanced by file hash: AQE splits a file holding a large
        share of the rows over several tasks and packs small files together.
        """
        (
            rows.hint("rebalance", "_metadata_file_hash")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy("_metadata_file_hash")
            .parquet(self.raw_path(table))
        )

    def seed_from_tables(self, tables_dir: str, with_raw: bool = True) -> None:
        """Start the ledger (and, with ``with_raw``, the raw layer) from
        existing tables."""
        if with_raw:
            run_all(
                [
                    lambda t=t, n=n: self.write_raw(t, read_table(self.spark, tables_dir, n))
                    for t, n in RAW_TABLES.items()
                ]
            )
        logs = self.logs
        logs.create_if_absent()
        logs.seed("processed_files", read_table(self.spark, tables_dir, "processed_files"))


def new_lake(spark: SparkSession, tables_dir: str | None, purpose: str, with_raw: bool = True) -> Lake:
    """A lake in a fresh work folder, seeded from ``tables_dir`` when given
    (its ledger always, its raw tables with ``with_raw``)."""
    lake = Lake(spark, new_work_dir(spark, purpose))
    if tables_dir is not None:
        lake.seed_from_tables(tables_dir, with_raw)
    else:
        lake.logs.create_if_absent()
    return lake


# ------------------------------------------------------------ planning


def listed_files(landing: DataFrame) -> DataFrame:
    """Listed files with their hash and arrival time:
    (path, file_name, table_name, file_hash, modified_at)."""
    name = base_name("path")
    return landing.filter(ld.is_listed()).select(
        "path", name.alias("file_name"), table_from_file_name(name).alias("table_name"),
        F.sha2("content", 256).alias("file_hash"), "modified_at",
    )


def parse_listed(landing: DataFrame, extensions: tuple[str, ...] = ("",), header_only: bool = False) -> DataFrame:
    """Parsed records of the listed files, by default of all extensions. Files are
    filtered by name where they lie, so their bytes are never shuffled."""
    wanted = reduce(Column.__or__, [F.col("path").endswith(e) for e in extensions])
    return ld.parse_landing(landing.filter(ld.is_listed() & wanted), header_only)


def file_outcomes(
    listed: DataFrame,
    parsed: DataFrame,
    ledger: DataFrame,
    stop_on_failure: bool = True,
    arrival_order: bool = False,
) -> DataFrame:
    """Outcome per listed file: skipped, failed, loaded or pending.

    Of files sharing a hash the first loads: the smallest path, or with
    ``arrival_order`` the earliest (modified_at, path).
    """
    status = ld.file_read_status(parsed)
    known = ledger.select("file_hash").distinct().withColumn("_in_ledger", F.lit(True))
    rank = F.struct("modified_at", "path") if arrival_order else F.struct("path")
    first = listed.groupBy("file_hash").agg(F.min(rank)["path"].alias("_first_path"))
    files = (
        listed.join(status, "path", "left")
        .join(known, "file_hash", "left")
        .join(first, "file_hash", "inner")
    )
    skipped = F.coalesce(F.col("_in_ledger"), F.lit(False)) | (F.col("path") != F.col("_first_path"))
    readable = F.coalesce(F.col("readable"), F.lit(False))
    files = files.withColumn("_outcome", F.when(skipped, "skipped").when(~readable, "failed").otherwise("loaded"))
    files = files.withColumn("error", F.when(F.col("_outcome") == "failed", F.col("error")))
    if stop_on_failure:
        # One row per file, stored: finding the first failure would else hash and count all files once more.
        files = materialize(files)
        stop = files.filter(F.col("_outcome") == "failed").agg(F.min("path")).first()[0]
        if stop is not None:
            files = files.withColumn(
                "_outcome", F.when(F.col("path") > F.lit(stop), "pending").otherwise(F.col("_outcome"))
            )
    return files.select(
        "path",
        "file_name",
        "table_name",
        "file_hash",
        F.col("_outcome").alias("outcome"),
        F.when(F.col("_outcome") == "loaded", F.coalesce(F.col("records"), F.lit(0))).otherwise(0).cast("long").alias("rows_loaded"),
        "error",
    )


def loaded_records(
    parsed: DataFrame,
    outcomes: DataFrame,
    table: str,
    run_time: dt.datetime,
    ingested_at: DataFrame | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Records of the table's loaded files, columns by clean header name, with
    lineage: load time, base name of the file, content hash. ``columns``
    (the union of the files' clean names, when already known) saves a pass."""
    files = outcomes.filter((F.col("outcome") == "loaded") & (F.col("table_name") == table)).select(
        "path", "file_name", "file_hash"
    )
    mine = parsed.join(files.select("path"), "path", "left_semi")
    rows = ld.records_as_table(mine, columns).join(files, "path", "inner")
    load_time = ntz_literal(run_time)
    if ingested_at is not None:
        rows = rows.join(ingested_at, "file_hash", "left")
        load_time = F.coalesce(F.col("_ingested_at"), load_time)
    data_cols = [c for c in rows.columns if c not in ("path", "record_number", "file_name", "file_hash", "_ingested_at")]
    return rows.select(
        "path",
        "record_number",
        *[F.col(f"`{c}`") for c in data_cols],
        load_time.alias("_metadata_ingested_at"),
        F.col("file_name").alias("_metadata_source_file"),
        F.col("file_hash").alias("_metadata_file_hash"),
    )


def conform_to_raw(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Cast new records to an existing raw table's column types (text that
    does not convert gives NULL); new columns stay text, missing ones NULL."""
    data = rows.drop("path", "record_number")
    if existing is None:
        return data
    types = dict(existing.dtypes)
    cols = []
    for name in data.columns:
        if name in types and name not in LINEAGE:
            cols.append(F.col(f"`{name}`").cast("string").try_cast(types[name]).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return data.select(*cols)


# ------------------------------------------------------------ the run


def plan_ingest(
    lake: Lake,
    landing: DataFrame,
    run_time: dt.datetime,
    run_id: str,
    stop_on_failure: bool = True,
    arrival_order: bool = False,
) -> None:
    """Parse the listed files once and decide every file's outcome.

    Both are stored under the run's id, outcomes last. A run that has them is
    planned already; its landing files may be gone and are not read again.
    """
    if path_exists(lake.spark, f"{lake.run_path(run_id)}/outcomes/_SUCCESS"):
        return
    parsed_path = f"{lake.run_path(run_id)}/parsed"
    parse_listed(landing).write.mode("overwrite").parquet(parsed_path)
    parsed = lake.spark.read.parquet(parsed_path)
    ledger = lake.logs.read("processed_files")
    outcomes = file_outcomes(listed_files(landing), parsed, ledger, stop_on_failure, arrival_order)
    outcomes.withColumns({"run_time": ntz_literal(run_time), "planned_at": ntz_literal(utc_now())}).write.mode(
        "overwrite"
    ).parquet(f"{lake.run_path(run_id)}/outcomes")


def apply_ingest(lake: Lake, landing: DataFrame, run_id: str, landing_folder: str | None = None) -> None:
    """Carry out a planned run; stopped anywhere, it can be repeated in full.

    Raw first, by hash partition, which a repeat replaces; then the ledger, the
    archive and the audit, each only with what it lacks.
    """
    if run_id in list_dir(lake.spark, f"{lake.root}/runs_done"):
        return
    spark, logs = lake.spark, lake.logs
    parsed = spark.read.parquet(f"{lake.run_path(run_id)}/parsed")
    outcomes = spark.read.parquet(f"{lake.run_path(run_id)}/outcomes")
    loaded = outcomes.filter(F.col("outcome") == "loaded")
    run_time = outcomes.agg(F.min("run_time")).first()[0]

    def load_table(table: str, last: str, names: DataFrame) -> None:
        columns = ld.union_of_names(names.filter(F.col("table_name") == table))
        rows = loaded_records(parsed, outcomes, table, run_time, columns=columns)
        existing = lake.read_raw(table) if lake.has_raw(table) else None
        lake.write_raw(table, conform_to_raw(rows, existing))
        rows.filter(F.col("path") == last).drop("path", "record_number").write.mode("overwrite").parquet(
            lake.silver_path(table)
        )

    # One row per table.
    tables = loaded.groupBy("table_name").agg(F.max("path")).collect()
    if tables:
        # One row per file, stored before its names are unfolded: Spark would else clean the fields of every record, for each table.
        names = materialize(ld.column_names(parsed).join(loaded.select("path", "table_name"), "path"))
        run_all([lambda t=t, last=last: load_table(t, last, names) for t, last in tables])
        fresh = loaded.join(logs.read("processed_files").select("file_hash"), "file_hash", "left_anti")
        logs.append(
            "processed_files",
            numbered(fresh, "path", logs.next_id("processed_files", "file_id")).select(
                F.col("number").alias("file_id"), "file_name", "file_hash", F.col("run_time").alias("processed_at"),
                F.col("rows_loaded").alias("row_count"),
            ),
        )
        archive(lake, landing, loaded, run_time, landing_folder)
    audit_files(logs, outcomes, run_id)
    mark(spark, f"{lake.root}/runs_done/{run_id}")


def numbered(files: DataFrame, order: str, first: int) -> DataFrame:
    """``files`` with a ``number`` counting from ``first`` in the given order. Only
    narrow rows, one per file, pass through the single task that this takes."""
    return files.withColumn("number", F.row_number().over(Window.orderBy(order)) + F.lit(first - 1).cast("long"))


def audit_files(logs: MetadataLogs, outcomes: DataFrame, run_id: str) -> None:
    """One audit row per loaded or failed file of the run, unless it has one."""
    context = F.to_json(F.struct("file_hash", "path", F.lit(run_id).alias("run")))
    files = outcomes.filter(F.col("outcome").isin("loaded", "failed")).withColumn("context", context)
    files = files.join(logs.read("audit_jobs").select("context"), "context", "left_anti")
    end = utc_now()
    micros = lambda at: F.unix_micros(at.cast("timestamp"))
    logs.append(
        "audit_jobs",
        numbered(files, "path", logs.next_id("audit_jobs", "job_id")).select(
            F.col("number").alias("job_id"),
            F.concat(F.lit("ingest_"), "table_name").alias("job_name"),
            F.when(F.col("outcome") == "loaded", "SUCCESS").otherwise("FAILED").alias("status"),
            F.col("planned_at").alias("start_time"),
            ntz_literal(end).alias("end_time"),
            ((micros(ntz_literal(end)) - micros(F.col("planned_at"))) / 1e6).alias("duration_seconds"),
            F.col("rows_loaded").alias("rows_processed"),
            F.col("error").alias("error_message"),
            "context",
        ),
    )


def ingest(
    lake: Lake,
    landing: DataFrame,
    run_time: dt.datetime,
    landing_folder: str | None = None,
    stop_on_failure: bool = True,
    arrival_order: bool = False,
) -> DataFrame:
    """Run one ingestion over ``landing`` into ``lake``; returns one outcome
    row per listed file. ``landing_folder`` (the folder ``landing`` was read
    from) makes archiving a move; without it the bytes are archived as a
    table. Runs that were stopped half-way are finished first."""
    lake.logs.create_if_absent()
    done = set(list_dir(lake.spark, f"{lake.root}/runs_done"))
    for stopped in sorted(set(list_dir(lake.spark, f"{lake.root}/runs")) - done):
        if path_exists(lake.spark, f"{lake.run_path(stopped)}/outcomes/_SUCCESS"):
            apply_ingest(lake, landing, stopped, landing_folder)
            if landing_folder is not None:
                # The stopped run's files have moved to the archive.
                landing = ld.read_landing_folder(lake.spark, landing_folder)
    run_id = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    plan_ingest(lake, landing, run_time, run_id, stop_on_failure, arrival_order)
    apply_ingest(lake, landing, run_id, landing_folder)
    return lake.spark.read.parquet(f"{lake.run_path(run_id)}/outcomes").select(*OUTCOME_COLUMNS)


def archive_path(run_time: dt.datetime, file_hash: str, file_name: str) -> str:
    return f"bronze/{run_time:%Y-%m-%d}/{file_hash}/{file_name}"


def archive(lake: Lake, landing: DataFrame, loaded: DataFrame, run_time: dt.datetime, landing_folder: str | None) -> None:
    """Move loaded files to the dated archive (hash in the path, so two
    loaded files never collide). Files read from a folder are renamed there;
    landing given as a table is archived as a binary table. Files that are in
    the archive already are left alone."""
    spark = lake.spark
    target = F.concat(F.lit(f"bronze/{run_time:%Y-%m-%d}/"), "file_hash", F.lit("/"), "file_name")
    paths = loaded.select("path", target.alias("archive_path"))
    if landing_folder is not None:
        base = landing_folder.rstrip("/").rsplit("/", 1)[0]
        # Renames happen in the file system's name node or store, several at a time.
        run_all([lambda r=r: move_file(spark, f"{base}/{r.path}", f"{lake.root}/{r.archive_path}") for r in paths.toLocalIterator()], 16)
        return
    if list_dir(spark, lake.bronze_root):
        paths = paths.join(spark.read.parquet(lake.bronze_root).select("archive_path"), "archive_path", "left_anti")
    size = paths.agg(F.sum(F.octet_length("path") + F.octet_length("archive_path"))).first()[0] or 0
    (
        landing.join(F.broadcast(paths) if size < BROADCAST_BYTES else paths, "path", "inner")
        .select("archive_path", "path", "content", F.lit(run_time.date()).alias("archived_on"))
        .write.mode("append")
        .partitionBy("archived_on")
        .parquet(lake.bronze_root)
    )


# ------------------------------------------------- jobs over the tables


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "processed_files")


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files ingestion considers and the table each feeds."""
    return ld.landing_manifest(_landing(spark, tables_dir))


def file_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 fingerprint and size of every landing file."""
    return ld.file_fingerprint(_landing(spark, tables_dir))


def unseen_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files whose content is new, one per distinct content."""
    return ld.unseen_files(listed_files(_landing(spark, tables_dir)), _ledger(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and fields of every listed CSV file, null tokens as NULL."""
    return ld.records_long(parse_listed(_landing(spark, tables_dir), (".csv",)))


def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and fields of zipped files holding exactly one CSV."""
    return ld.records_long(parse_listed(_landing(spark, tables_dir), (".zip",)))


def unreadable_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipped landing files that cannot be read, with the reason."""
    parsed = parse_listed(_landing(spark, tables_dir), (".zip",), header_only=True)
    return parsed.filter(F.col("record_number") < 0).select("path", "error")


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean column names of each readable file's header."""
    return ld.headers(parse_listed(_landing(spark, tables_dir), header_only=True))


def add_lineage(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Lineage of each record of the new, readable landing files."""
    landing = _landing(spark, tables_dir)
    unseen = ld.unseen_files(listed_files(landing), _ledger(spark, tables_dir))
    # Unreadable files have no records above 0.
    records = parse_listed(landing).filter(F.col("record_number") > 0).select("path", "record_number")
    return records.join(unseen.select("path", "file_hash"), "path").select(
        "path",
        "record_number",
        ntz_literal(run_time).alias("_metadata_ingested_at"),
        base_name("path").alias("_metadata_source_file"),
        F.col("file_hash").alias("_metadata_file_hash"),
    )


def ingest_landing_files(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """One ingestion run of the landing area into a lake seeded from the
    given raw tables and ledger; one outcome row per listed file."""
    lake = new_lake(spark, tables_dir, "ingest", with_raw=False)
    return ingest(lake, _landing(spark, tables_dir), run_time)


def _ingested(spark: SparkSession, tables_dir: str, run_time: dt.datetime, with_raw: bool = False) -> tuple[Lake, DataFrame]:
    lake = new_lake(spark, tables_dir, "ingest", with_raw)
    outcomes = ingest(lake, _landing(spark, tables_dir), run_time).cache()
    return lake, outcomes


def silver_snapshot(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Per table: the file its silver copy now holds and that copy's rows."""
    lake, outcomes = _ingested(spark, tables_dir, run_time)
    loaded = outcomes.filter(F.col("outcome") == "loaded")
    last = loaded.groupBy("table_name").agg(F.max("path").alias("source_path"))
    counts = []
    for (table,) in last.select("table_name").collect():
        counts.append((table, spark.read.parquet(lake.silver_path(table)).count()))
    stored = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return last.join(stored, "table_name").select("table_name", "source_path", "row_count")


def raw_append(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Rows per (table, file hash) in the raw tables after an ingestion run."""
    lake, outcomes = _ingested(spark, tables_dir, run_time, with_raw=True)
    tables = sorted(set(RAW_TABLES) | {r[0] for r in outcomes.filter("outcome = 'loaded'").select("table_name").distinct().collect()})
    parts = [
        lake.read_raw(t).groupBy("_metadata_file_hash").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "_metadata_file_hash", "row_count"
        )
        for t in tables
        if lake.has_raw(t)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_ledger(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Ledger rows an ingestion run appended."""
    lake, _ = _ingested(spark, tables_dir, run_time)
    before = _ledger(spark, tables_dir).select("file_hash")
    return lake.logs.read("processed_files").join(before, "file_hash", "left_anti").select(
        "file_id", "file_name", "file_hash", "processed_at", "row_count"
    )


def bronze_archive(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Archive path of each file an ingestion run loaded."""
    _, outcomes = _ingested(spark, tables_dir, run_time)
    return outcomes.filter(F.col("outcome") == "loaded").select(
        "path",
        F.concat(
            F.lit(f"bronze/{run_time:%Y-%m-%d}/"), F.col("file_hash"), F.lit("/"), base_name("path")
        ).alias("archive_path"),
    )


def job_audit(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Audit rows of an ingestion run, one per loaded or failed file."""
    lake, _ = _ingested(spark, tables_dir, run_time)
    audit = lake.logs.read("audit_jobs").filter(F.col("job_name").startswith("ingest_"))
    return audit.select(
        F.get_json_object("context", "$.path").alias("path"),
        "job_name",
        "status",
        "rows_processed",
        F.col("error_message").isNotNull().alias("has_error"),
    )


# Columns each commerce table expects in a landing file's cleaned header.
EXPECTED_COLUMNS = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "orders": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
}


def check_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable file's clean header against its table's expected columns:
    extra names warn, missing names fail."""
    landing = _landing(spark, tables_dir)
    listed = listed_files(landing)
    header = ld.headers(parse_listed(landing, header_only=True))
    expected = spark.createDataFrame(
        [(t, cols) for t, cols in EXPECTED_COLUMNS.items()], "table_name string, expected array<string>"
    )
    per_file = header.groupBy("path").agg(F.collect_set("clean_name").alias("actual"))
    return (
        per_file.join(listed.select("path", "table_name"), "path")
        .join(expected, "table_name", "inner")
        .select(
            "path",
            "table_name",
            F.array_sort(F.array_except("actual", "expected")).alias("new_columns"),
            F.array_sort(F.array_except("expected", "actual")).alias("missing_columns"),
        )
        .withColumn("passed", F.size("missing_columns") == 0)
    )


def check_volume_anomaly(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Readable files whose record count strays from the mean of past loads of
    the same table (matched by exact table name) by more than ``threshold``."""
    landing = _landing(spark, tables_dir)
    listed = listed_files(landing)
    status = ld.file_read_status(parse_listed(landing)).filter("readable")
    history = (
        _ledger(spark, tables_dir)
        .select(table_from_file_name("file_name").alias("table_name"), "row_count")
        .groupBy("table_name")
        .agg(F.avg("row_count").alias("history_mean"))
    )
    dev = F.abs(F.col("current_rows") - F.col("history_mean")) / F.col("history_mean")
    return (
        status.join(listed.select("path", "table_name"), "path")
        .join(history, "table_name", "left")
        .select("path", "table_name", F.col("records").cast("long").alias("current_rows"), "history_mean")
        .withColumn("deviation", F.when(F.col("history_mean") != 0, dev))
        .withColumn("passed", F.col("deviation").isNull() | (F.col("deviation") <= threshold))
    )


def landing_records_as_tables(
    spark: SparkSession, tables_dir: str, table: str, extensions: tuple[str, ...] = (".csv", ".zip")
) -> DataFrame:
    """Records of every readable landing file of ``table`` whose name ends in
    one of ``extensions``, columns by clean name."""
    parsed = parse_listed(_landing(spark, tables_dir), extensions)
    return ld.records_as_table(parsed.filter(table_from_file_name(base_name("path")) == table)).drop("path", "record_number")


def rebuild_from_bronze(spark: SparkSession, tables_dir: str, run_time: dt.datetime = EXAMPLE_RUN_TIME) -> DataFrame:
    """Reload every readable archived file into fresh raw tables, ignoring the
    ledger's skip rule; load time is the ledger's for known hashes, else R."""
    landing = _landing(spark, tables_dir)
    listed = listed_files(landing)
    parsed = parse_listed(landing).cache()
    empty_ledger = spark.createDataFrame([], "file_hash string")
    outcomes = file_outcomes(listed, parsed, empty_ledger, stop_on_failure=False).cache()
    times = _ledger(spark, tables_dir).groupBy("file_hash").agg(F.min("processed_at").alias("_ingested_at"))
    lake = Lake(spark, new_work_dir(spark, "rebuild"))
    for (table,) in outcomes.filter("outcome = 'loaded'").select("table_name").distinct().collect():
        lake.write_raw(table, loaded_records(parsed, outcomes, table, run_time, times).drop("path", "record_number"))
    lake.logs.create_if_absent()
    unreadable = outcomes.filter("outcome = 'failed'").select("path", "error")
    unreadable.write.mode("overwrite").parquet(f"{lake.root}/unreadable_files")
    return (
        outcomes.filter("outcome = 'loaded'")
        .join(times, "file_hash", "left")
        .select(
            "table_name",
            "file_hash",
            "rows_loaded",
            F.coalesce(F.col("_ingested_at"), ntz_literal(run_time)).alias("ingested_at"),
        )
        .withColumnRenamed("rows_loaded", "row_count")
    )
