"""Web archives with one gzip member per record and an index of offsets.

Pages are first written as WARC records into monolithic archives, each one gzip
stream. The normaliser inflates such a stream once and writes every record as a
gzip member of its own, so that a reader can fetch any record by its offset and
length. A sidecar index holds these for all records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table

# Records in one monolithic archive at most, which keeps a single file small
# enough for one task to hold in compressed form.
ARCHIVE_RECORDS = 20_000

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16

INDEX_FIELDS = (
    "archive string, offset bigint, length bigint, record_id string, uri string, record_type string, "
    "payload_bytes bigint, payload_digest string, refers_to string"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: four letters per five hex digits."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    part = lambda k: F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*[part(k) for k in range(8)]), digits, letters)


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Records with payload length, digest, and the record that a repeat refers to.

    Of equal payloads of at least ``min_bytes``, the smallest ``record_id`` is
    stored; the others refer to it. Rows that repeat that id are stored as well.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    records = records.select(
        "record_id", "uri", payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"),
    )
    firsts = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return records.join(firsts.drop("copies"), "payload_digest", "left").select(
        *records.columns, F.when(~F.col("first").eqNullSafe(F.col("record_id")), F.col("first")).alias("refers_to")
    )


def write_monolithic(records: DataFrame, path: str, date: str) -> None:
    """Write marked records as WARC archives, each one gzip stream."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_name = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    size = F.col("payload_bytes").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n")
    )
    repeat = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(repeat, F.lit("")).otherwise(F.col("payload").cast("string")))
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(repeat, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_name("record_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(repeat, F.concat(line("WARC-Profile", F.lit(_REVISIT)), line("WARC-Refers-To", record_name("refers_to")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n"),
    )
    # The text writer adds the last line end of each record.
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS
    ).text(path)


def inflate(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Inflated pieces of a gzip file, each with the start and end of its member.

    The end is -1 until the member's last piece. Zero bytes between members are
    padding.
    """
    view, at = memoryview(content), 0
    while at < len(view):
        if view[at] == 0:
            at += 1
            continue
        start, member = at, zlib.decompressobj(31)
        while not member.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a gzip member")
            piece = member.decompress(view[at : at + _CHUNK])
            at = min(at + _CHUNK, len(view)) - len(member.unused_data)
            yield start, at if member.eof else -1, piece


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records, with their closing line ends, from inflated pieces."""
    held = bytearray()
    need = None
    for piece in pieces:
        held += piece
        while True:
            if need is None and (head := held.find(b"\r\n\r\n")) >= 0:
                need = head + 8 + int(warc_headers(bytes(held[:head]))["content-length"])
            if need is None or len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends inside a record")


def warc_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode("latin-1").lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in ``source`` with one gzip member per record.

    Spark's text writer joins rows with a separator. A member's last byte is the
    top byte of its inflated size, zero below 16 MiB, so the zero byte serves as
    separator there. After larger members it is padding, which gzip allows.
    """

    def rewrite(batches):
        for batch in batches:
            for content in batch.column(0):
                members, size = [], 0
                for record in split_records(piece for _, _, piece in inflate(content.as_buffer())):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    members.append(member[:-1] if member[-1] == 0 else member)
                    size += len(member)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])
                        members, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("content")
    members = archives.mapInArrow(rewrite, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(target)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of archives with a member per record, with its offset.

    Payloads of stored records are hashed anew and must match their header.
    """
    names = [part.split()[0] for part in INDEX_FIELDS.split(", ")]

    def scan(batches):
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, pieces = [], []
                for start, end, piece in inflate(content.as_buffer()):
                    pieces.append(piece)
                    if end >= 0:
                        rows.append((archive, start, end - start, *_describe(b"".join(pieces))))
                        pieces = []
                columns = zip(*rows) if rows else [[]] * len(names)
                kinds = [pa.int64() if n in ("offset", "length", "payload_bytes") else pa.string() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(scan, INDEX_FIELDS)


def _describe(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = warc_headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    size, digest = len(payload), fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        size = int(warc_headers(http)["content-length"])
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    name = lambda key: fields.get(key, "")[len("<urn:record:") : -1] or None
    return name("warc-record-id"), fields["warc-target-uri"], fields["warc-type"], size, digest, name("warc-refers-to")


def archive(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Store records (``record_id``, ``uri``, ``payload``) under ``folder``; return the index.

    ``folder/warc`` gets the archives and ``folder/index`` the sidecar index.
    NULL payloads are stored as empty ones and NULL ids as records without id.
    """
    spark = records.sparkSession
    write_monolithic(mark_revisits(records, min_bytes), f"{folder}/monolithic", date)
    normalise(spark, f"{folder}/monolithic", f"{folder}/warc")
    read_archives(spark, f"{folder}/warc").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then report each record as read back from the archives."""
    pages = read_table(spark, tables_dir, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    return archive(records, new_work_dir(spark, "warc")).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "archive", "offset", "length",
    )
