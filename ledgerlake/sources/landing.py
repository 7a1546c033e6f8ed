"""Landing files: listing, fingerprints, and parsing into records.

The landing area arrives as a DataFrame of (path, modified_at, size_bytes,
content), read from a folder with the ``binaryFile`` source or given as a
table. Parsing runs in ``mapInPandas`` so files are spread over tasks; each
file becomes one row per record holding its fields as an array, with the
header as record 0, which keeps the CSV dialect handling in one small helper.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.names import LOADABLE_EXTENSIONS, base_name, clean_column_name_expr, table_from_file_name
from ledgerlake.sources import csvtext
from ledgerlake.sources.csvtext import UnreadableFile, parse_file

# The parser runs in Python workers on the executors; shipping these two
# modules with the task (instead of by import) lets it run where the package
# is not installed.
cloudpickle.register_pickle_by_value(csvtext)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING_COLUMNS = ["path", "modified_at", "size_bytes", "content"]
PARSED_SCHEMA = "path string, record_number bigint, fields array<string>, error string"
# Columns the binaryFile source produces.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def as_landing(files: DataFrame, folder: str) -> DataFrame:
    """``binaryFile`` rows (batch or stream) as landing rows, with paths
    relative to ``folder``'s parent: a file ``<root>/landing/<day>/<name>``
    is listed as ``landing/<day>/<name>`` wherever the root lives."""
    folder = folder.rstrip("/")
    parent_len = len(folder) - len(folder.rsplit("/", 1)[-1])
    start = F.instr("path", folder + "/") + F.lit(parent_len)
    return files.select(
        F.col("path").substr(start, F.length("path")).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` (recursively) as landing rows."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return as_landing(files, folder)


def stream_landing_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``folder`` (recursively) as a stream of landing
    rows. The source remembers paths, so each file is seen once; deliveries
    go to their own subfolders, so a reused file name is a new path."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_landing(reader.load(folder), folder)


def is_listed(path: str = "path") -> Column:
    """Whether ingestion considers a file: its name ends in '.csv' or '.zip', case sensitive."""
    return reduce(Column.__or__, [F.col(path).endswith(extension) for extension in LOADABLE_EXTENSIONS])


def landing_manifest(landing: DataFrame) -> DataFrame:
    """Files ingestion considers and the table each feeds."""
    listed = landing.filter(is_listed()).select("path", base_name("path").alias("file_name"))
    return listed.select("path", "file_name", table_from_file_name("file_name").alias("table_name"))


def file_fingerprint(landing: DataFrame) -> DataFrame:
    """SHA-256 of each file's whole content, and its length in bytes."""
    return landing.select(
        "path", F.sha2(F.col("content"), 256).alias("file_hash"), F.length("content").cast("long").alias("size_bytes")
    )


def unseen_files(listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files (with hashes) whose content is not in the ledger, one per
    distinct content: the smallest path of each hash."""
    fresh = listed.join(ledger.select("file_hash").distinct(), "file_hash", "left_anti")
    first = fresh.groupBy("file_hash").agg(F.min("path").alias("path"))
    return fresh.join(first, ["file_hash", "path"], "inner").select("path", "table_name", "file_hash")


def _parse_batches(batches: Iterator[pd.DataFrame], header_only: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out_path, out_num, out_fields, out_err = [], [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                header, rows = parse_file(bytes(content) if content is not None else b"", path.endswith(".zip"), header_only)
            except UnreadableFile as exc:
                out_path.append(path)
                out_num.append(-1)
                out_fields.append(None)
                out_err.append(str(exc))
                continue
            out_path.append(path)
            out_num.append(0)
            out_fields.append(header)
            out_err.append(None)
            for i, row in enumerate(rows, start=1):
                out_path.append(path)
                out_num.append(i)
                out_fields.append(row)
                out_err.append(None)
        yield pd.DataFrame({"path": out_path, "record_number": out_num, "fields": out_fields, "error": out_err})


def parse_landing(landing: DataFrame, header_only: bool = False) -> DataFrame:
    """One row per record of each file: record 0 is the header, data records
    count from 1; an unreadable file yields one row with record -1 and its
    error. Only ``path`` and ``content`` cross into Python. ``header_only``
    stops after the header."""
    return landing.select("path", "content").mapInPandas(partial(_parse_batches, header_only=header_only), PARSED_SCHEMA)


def headers(parsed: DataFrame) -> DataFrame:
    """Header of each readable file: (path, position, raw_name, clean_name, is_valid).

    A file whose clean names are empty or repeat is flagged invalid on all rows.
    """
    cols = parsed.filter(F.col("record_number") == 0).select(
        "path", F.posexplode("fields").alias("pos", "raw_name")
    ).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_column_name_expr("raw_name").alias("clean_name"),
    )
    per_file = cols.groupBy("path").agg(
        (
            (F.count_distinct("clean_name") == F.count(F.lit(1)))
            & (F.count_if((F.col("clean_name") == "") | F.col("clean_name").isNull()) == 0)
        ).alias("is_valid")
    )
    return cols.join(per_file, "path", "inner")


def records_long(parsed: DataFrame) -> DataFrame:
    """Data records as (path, record_number, column_name, value), one row per
    record and header column."""
    names = parsed.filter(F.col("record_number") == 0).select("path", F.col("fields").alias("_header"))
    data = parsed.filter(F.col("record_number") > 0)
    return (
        data.join(names, "path", "inner")
        .select("path", "record_number", F.arrays_zip(F.col("_header").alias("n"), F.col("fields").alias("v")).alias("z"))
        .select("path", "record_number", F.explode("z").alias("f"))
        .select("path", "record_number", F.col("f.n").alias("column_name"), F.col("f.v").alias("value"))
    )


def file_read_status(parsed: DataFrame) -> DataFrame:
    """Per parsed file: readable flag, data record count, error text."""
    return parsed.groupBy("path").agg(
        (F.min("record_number") >= 0).alias("readable"),
        F.count_if(F.col("record_number") > 0).alias("records"),
        F.max("error").alias("error"),
    )


def column_names(parsed: DataFrame) -> DataFrame:
    """The raw-table columns (``names``) that each readable file's fields go to.

    A clean name that is empty, or that an earlier field of the file has, gets the field's
    position added, so that every field keeps a column of its own.
    """
    header = parsed.filter(F.col("record_number") == 0)
    clean = header.select("path", F.transform("fields", clean_column_name_expr).alias("names"))
    own = lambda name, k: F.when(
        (name == "") | name.contains("#") | (F.array_position("names", name) <= k), F.concat_ws("#", name, k + 1)
    ).otherwise(name)
    return clean.select("path", F.transform("names", own).alias("names"))


def records_as_table(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Data records as rows with one column per name that ``column_names`` gives.

    Each record's fields are paired with its file's names in a map, so files with
    reordered, extra or missing columns land in the right columns (missing ones
    NULL). ``columns`` fixes the output columns; by default the union of all
    names, in first-seen order.
    """
    names = column_names(parsed)
    if columns is None:
        columns = union_of_names(names)
    mapped = parsed.filter(F.col("record_number") > 0).join(names, "path").select(
        "path", "record_number", F.map_from_arrays("names", "fields").alias("_m")
    )
    return mapped.select("path", "record_number", *[F.col("_m").getItem(c).alias(c) for c in columns])


def union_of_names(names: DataFrame) -> list[str]:
    """Distinct column names of several files, in first-seen order."""
    seen = names.select("path", F.posexplode("names").alias("position", "name"))
    first = seen.groupBy("name").agg(F.min(F.struct("path", "position")).alias("first"))
    return [r[0] for r in first.orderBy("first").select("name").collect()]
