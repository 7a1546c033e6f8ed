"""CSV files of any size, read in pieces by many tasks.

Spark splits a large file into pieces at line ends. A line end may lie inside a
quoted field, so a later piece alone cannot tell whether it starts inside one. It is
therefore read both ways, and once all pieces are read, the end of each piece
decides which reading of the next one holds. Records that run over a border are
put together from their parts.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import materialize
from ledgerlake.sources.csvtext import UnreadableFile, field_value, split_records

# Ships this module with the tasks, as the package may not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a reading. ``inside`` tells the two readings of a piece apart. A record has its
# ``number`` in the piece, from 0, and its ``fields``, or a ``part`` of its text; number -1 is the
# record that an earlier piece began. The row without a number closes the reading: ``at``
# counts its records, ``open`` says whether it ends inside a quoted field.
READING = (
    "path string, piece bigint, inside boolean, number bigint, at bigint, fields array<string>, part string, "
    "open boolean, width int, error string"
)
ARROW_READING = [
    ("path", pa.string()), ("piece", pa.int64()), ("inside", pa.bool_()), ("number", pa.int64()), ("at", pa.int64()),
    ("fields", pa.list_(pa.string())), ("part", pa.string()), ("open", pa.bool_()), ("width", pa.int32()), ("error", pa.string()),
]

# What may follow inside a quoted field: its end, or quoted text up to the end of the line.
_FIELD_END = re.compile(r'(?:[^"]|"")*"(?=,|\Z)')
_STAYS_OPEN = re.compile(r'(?:[^"]|"")*\Z')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line, given without its end, ends inside a quoted field."""
    at = 0
    while True:
        quoted = inside or line.startswith('"', at)
        start = at if inside else at + 1
        end = _FIELD_END.match(line, start) if quoted else None
        if end:
            at = end.end()
        elif quoted and _STAYS_OPEN.match(line, start):
            return True
        elif inside:
            raise UnreadableFile("text follows the end of a quoted field that runs over lines")
        else:
            at = line.find(",", at)
        if at < 0 or at >= len(line):
            return False
        at, inside = at + 1, False


@dataclass
class _Reading:
    """One way to read a piece, line by line; ``rows`` holds what it found."""

    path: str
    piece: int
    inside: bool
    rows: list[tuple]
    open: bool = False
    parted: bool = False
    records: int = 0
    lines: int = 0
    width: int | None = None
    error: str | None = None
    held: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.open = self.parted = self.inside

    def add(self, line: bytes) -> None:
        if self.error:
            return
        self.lines += 1
        try:
            text = line.decode()
            body = text.removesuffix("\r")
            if not self.open:
                if not body:
                    return
                self.records += 1
            self.open = ends_inside(body, self.open)
        except UnicodeDecodeError as exc:
            self.error = f"not UTF-8: {exc}"
        except UnreadableFile as exc:
            self.error = str(exc)
        else:
            self.held.append(text if self.open else body)
            if self.open:
                return
            if self.parted:
                self.hand_over()
                self.parted = False
            else:
                is_header = self.piece == 0 and self.records == 1
                fields = record_fields("\n".join(self.held), is_header)
                self.width = len(fields) if is_header else self.width
                self._row(self.records - 1, self.lines, fields, None)
                self.held = []

    def hand_over(self) -> None:
        """Give away the text held of an unfinished record, so that none grows in memory."""
        if self.held:
            self._row(self.records - 1, self.lines, None, "\n".join(self.held))
            self.held, self.parted = [], True

    def close(self) -> None:
        self.hand_over()
        self._row(None, self.records, None, None, self.open, self.width, self.error)

    def _row(self, number, at, fields, part, *end) -> None:
        self.rows.append((self.path, self.piece, self.inside, number, at, fields, part, *(end or (None, None, None))))


def record_fields(text: str, is_header: bool) -> list[str | None]:
    """Fields of one record; null tokens are NULL except in the header."""
    return [value if is_header else field_value(value, quoted) for value, quoted in split_records(text)[0]]


def _read_pieces(batches):
    schema = pa.schema(ARROW_READING)
    rows: list[tuple] = []
    readings: list[_Reading] = []

    def taken() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], names=schema.names)
        rows.clear()
        return made

    for batch in batches:
        for path, piece, line in zip(*(column.to_pylist() for column in batch.columns)):
            if not readings or (readings[0].path, readings[0].piece) != (path, piece):
                for reading in readings:
                    reading.close()
                readings = [_Reading(path, piece, inside, rows) for inside in ([False, True] if piece else [False])]
            for reading in readings:
                reading.add(line)
        for reading in readings:
            # A file's header is held until it is whole, as its width is needed.
            if reading.piece or reading.width is not None:
                reading.hand_over()
        yield taken()
    for reading in readings:
        reading.close()
    yield taken()


def _choose(ends: pd.DataFrame) -> pd.DataFrame:
    """The readings of a file's pieces that follow from each other, or the file's error."""
    inside, first, width, error, chosen = False, 0, None, None, []
    path = ends["path"].iloc[0]
    for _, rows in ends.sort_values("piece").groupby("piece"):
        end = rows[rows["inside"] == inside].iloc[0]
        width = int(end["width"]) if end["piece"] == 0 and pd.notna(end["width"]) else width
        error = error or end["error"]
        chosen.append((path, end["piece"], inside, first, width, None))
        first, inside = first + end["at"], bool(end["open"])
        if error:
            break
    if not error and inside:
        error = "a quoted field is not closed"
    if not error and width is None:
        error = "no header" if first == 0 else "the first piece does not hold the whole header"
    if error:
        chosen = [(path, None, None, None, None, error)]
    return pd.DataFrame(chosen, columns=["path", "piece", "inside", "first", "width", "error"])


def _parse_joined(batches):
    for batch in batches:
        path, number, width, text = batch.columns
        fields = [record_fields(t, n == 0) for t, n in zip(text.to_pylist(), number.to_pylist())]
        yield pa.RecordBatch.from_arrays([path, number, width, pa.array(fields, pa.list_(pa.string()))], names=["path", "record_number", "width", "fields"])


def _below(folder: str, path: Column) -> Column:
    """``path`` from the last part of ``folder`` on."""
    folder = folder.rstrip("/")
    start = F.instr(path, folder + "/") + F.lit(len(folder) - len(folder.rsplit("/", 1)[-1]))
    return path.substr(start, F.length(path))


def parse_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all ``.csv`` files under ``folder``, as ``landing.parse_landing`` gives them.

    No task holds a whole file, only one record at a time. A file is
    unreadable, with one row for its error, if it is empty, is not UTF-8, or has a quoted
    field over several lines that does not end before a comma or line end. The header must
    end within the file's first piece. A carriage return at the very end of a file
    counts as part of a line end.
    """
    files = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    # Metadata paths are written as in an address; a plus sign there is just a plus sign.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.options(lineSep="\n", **files).text(folder).select(
        _below(folder, path).alias("path"), F.col("_metadata.file_block_start").alias("piece"), F.col("value").cast("binary").alias("line")
    )
    # Stored, as pieces may be cut elsewhere when the files are read again.
    read = materialize(lines.mapInArrow(_read_pieces, READING))
    chosen = read.where("number is null").select("path", "piece", "inside", "at", "open", "width", "error").groupBy("path").applyInPandas(
        _choose, "path string, piece bigint, inside boolean, first bigint, width int, error string"
    )
    chosen = materialize(chosen)
    found = read.where("number is not null").drop("width", "error").join(chosen.where("error is null"), ["path", "piece", "inside"])
    found = found.withColumn("record_number", F.col("first") + F.col("number"))
    parts = F.array_sort(F.collect_list(F.struct("piece", "at", "part")))
    joined = found.where("part is not null").groupBy("path", "record_number", "width").agg(F.array_join(parts["part"], "\n").alias("text"))
    joined = joined.mapInArrow(_parse_joined, "path string, record_number bigint, width int, fields array<string>")
    records = found.where("part is null").select("path", "record_number", "width", "fields").union(joined)
    missing = F.array_repeat(F.lit(None).cast("string"), F.greatest(F.col("width") - F.size("fields"), F.lit(0)))
    records = records.select("path", "record_number", F.concat(F.slice("fields", F.lit(1), F.col("width")), missing).alias("fields"), F.lit(None).cast("string").alias("error"))
    empty = spark.read.format("binaryFile").options(**files).load(folder).where("length = 0")
    errors = chosen.where("error is not null").select("path", "error").union(
        empty.select(_below(folder, F.col("path")), F.lit("zero-byte file"))
    )
    return records.union(errors.select("path", F.lit(-1).cast("bigint"), F.lit(None).cast("array<string>"), "error"))
