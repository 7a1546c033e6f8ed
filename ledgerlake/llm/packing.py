"""Pack token sequences of documents into fixed windows with little padding.

Documents are placed online by the sum-of-squares rule. A level array counts the
partially filled windows at each fill level, and a document goes to the level
that leaves the smallest sum of squared counts. This keeps all levels in supply,
so that later documents find a window they fill exactly.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .columns import without
from .tokenizing import WordPieceIds, token_ids

WINDOW = 2048
END_OF_TEXT = 1
# Partially filled windows that a partition holds at most.
MOST_OPEN = 8192

PIECE_FIELDS = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class LevelPacker:
    """Windows of one partition. Pieces are ``(row, start, ids)``."""

    def __init__(self, window: int, most_open: int = MOST_OPEN):
        self.window, self.most_open = window, most_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window + 1)]

    def _best_level(self, size: int) -> int:
        """Fill level to put ``size`` tokens on; 0 opens a window. Ties go to the fullest."""
        n, room = self.counts, self.window - size
        # Change in the sum of squares when a window moves from h to h + size.
        # Full windows leave the count, so the last entry only gains.
        change = 2 * (n[size : self.window + 1] - n[: room + 1]) + 2
        change[0] = 2 * n[size] + 1
        change[room] = 1 - 2 * n[room]
        change[1:][n[1 : room + 1] == 0] = np.iinfo(np.int64).max
        return room - int(np.argmin(change[::-1]))

    def add(self, row, ids: np.ndarray) -> list[list]:
        """Place one document; return the windows that this fills."""
        full = [[(row, at, ids[at : at + self.window])] for at in range(0, len(ids) - self.window + 1, self.window)]
        rest = len(ids) % self.window
        if rest:
            level = self._best_level(rest)
            pieces = []
            if level:
                pieces = self.open[level].pop()
                self.counts[level] -= 1
            pieces.append((row, len(ids) - rest, ids[len(ids) - rest :].copy()))
            if level + rest == self.window:
                full.append(pieces)
            else:
                self.open[level + rest].append(pieces)
                self.counts[level + rest] += 1
                if self.counts.sum() > self.most_open:
                    full += self._thin_out()
        return full

    def _thin_out(self) -> list[list]:
        """Cut the windows of the most common level anew into full ones.

        This level adds most to the sum of squares. Where documents of one size fit no
        other, its windows would pile up. What is left over stays open.
        """
        level = int(np.argmax(self.counts))
        pieces = [piece for window in self.open[level] for piece in window]
        full, rest = divmod(level * len(self.open[level]), self.window)
        self.open[level], self.counts[level] = [], 0
        out = _cut_anew(pieces, [self.window] * full + [rest] * (rest > 0))
        if rest:
            self.open[rest].append(out.pop())
            self.counts[rest] += 1
        return out

    def close(self) -> list[list]:
        """Cut the partially filled windows anew into full ones.

        What remains, less than one window for the whole partition, is cut to
        lengths that are powers of two, which need no padding.
        """
        rest = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        total = sum(len(ids) for _, _, ids in rest)
        sizes = [self.window] * (total // self.window)
        sizes += [1 << k for k in reversed(range(self.window.bit_length())) if total % self.window >> k & 1]
        return _cut_anew(rest, sizes)


def _cut_anew(rest: list[tuple], sizes: list[int]) -> list[list]:
    """Windows of the given sizes, filled with the pieces in turn."""
    out, at = [], 0
    for size in sizes:
        room, pieces = size, []
        while room:
            row, start, ids = rest[at]
            pieces.append((row, start, ids[:room]))
            if len(ids) > room:
                rest[at] = (row, start + room, ids[room:])
            else:
                at += 1
            room -= len(pieces[-1][2])
        out.append(pieces)
    return out


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, text: str = "text", keep=None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those of the
    sequence. ``ids`` holds the piece's ids as little-endian 32-bit integers. Each
    document's ids end with ``END_OF_TEXT``, so NULL and empty texts have one id.
    Each partition fills its own sequences, so no row is moved. ``keep`` names the
    input columns to return, all but the text by default.
    """
    fields = T.StructType.fromDDL(PIECE_FIELDS)
    free = without(docs, fields.names)
    kept = [c for c in (without(docs, [text]) if keep is None else keep) if c in free]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    schema = T.StructType(source.schema.fields[:-1] + fields.fields)
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        pieces, packer = WordPieceIds(vocabulary.value), LevelPacker(window)
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows):
            nonlocal sequence
            found, columns = [], [[] for _ in fields]
            for filled in windows:
                offset = 0
                for (kept_row, total), start, ids in filled:
                    found.append(kept_row)
                    values = start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            arrays = [pa.array([row[k] for row in found], types[k]) for k in range(len(kept))]
            arrays += [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()])]
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        types = None
        for batch in batches:
            types = [batch.schema.field(k).type for k in range(len(kept))]
            values = list(zip(*(c.to_pylist() for c in batch.columns[:-1]))) or [()] * batch.num_rows
            full, held = [], 0
            for row, ids in zip(values, token_ids(batch.column(len(kept)), pieces)):
                ids = np.append(ids, np.uint32(END_OF_TEXT))
                filled = packer.add((row, len(ids)), ids)
                full += filled
                held += window * len(filled)
                if held > 1 << 22:
                    yield rows(full)
                    full, held = [], 0
            if full:
                yield rows(full)
        if types is not None:
            yield rows(packer.close())

    return source.mapInArrow(run, schema)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens.

    ``tokenizer`` is a tokenizer file, by default the lower-case word model in
    the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_digests(pack(docs, read_tokenizer(tokenizer)))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's JSON text."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
