"""Remove text that repeats, byte for byte, with prefix-free parsing.

Every string of ``length`` bytes has a trigger: its window of ``_TRIGGER`` bytes with the
lowest rolling hash. Texts are cut into phrases where the trigger changes, so each such
string lies in one phrase, and equal strings have equal triggers at the same place. The
dictionary holds each distinct phrase with the place where it first occurs; later
occurrences repeat as a whole. Only phrases that differ but share a trigger and half of
the bytes around it are compared string by string. In repetitive text these are few: the
edges of copied passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir, shuffle_files_removed
from ..sources.tables import read_table
from .bittable import bit_table, in_table
from .columns import without
from .textarrays import BLOCK_BYTES, SpanHashes, TextBlock, mix, text_blocks

LENGTH = 100
# Bits of the table that stands for triggers found more than once.
FILTER_BITS = 1 << 26
_LOW = np.uint64(0xFFFFFFFF)


def _trigger_bytes(length: int) -> int:
    """Bytes of a trigger, so that a string holds a power of two of them."""
    return length + 1 - (1 << (2 * length // 3).bit_length() - 1)


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, TextBlock]]:
    """Blocks of whole texts, and long texts in pieces that overlap by a string, each with its offset."""
    for block in text_blocks(texts):
        if len(block) > 1 or len(block.data) <= 2 * BLOCK_BYTES:
            yield 0, block
            continue
        for at in range(0, len(block.data) - length + 1, BLOCK_BYTES):
            data = block.data[at : at + BLOCK_BYTES + length - 1]
            yield at, TextBlock(block.first, data, np.array([0, len(data)]))


@dataclass
class Phrases:
    """Phrases of a block: the strings of ``length`` that share a trigger, from ``start`` on.

    The first ``lefts`` strings hold half of the bytes around the trigger on its left,
    which ``left`` is the hash of, the others on its right.
    """

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    lefts: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray
    left: np.ndarray
    right: np.ndarray


def parse(block: TextBlock, length: int, wanted=None) -> Phrases:
    """The block's phrases whose trigger hashes are ``wanted``, all by default."""
    n = max(len(block.data) - length + 1, 0)
    hashes = SpanHashes(block.data)
    size = _trigger_bytes(length)
    at = np.arange(n + length - size if n else 0)
    rolling = hashes.of(at, at + size)
    # Of equal windows the first counts, as it does in every copy of the string.
    least = rolling & ~_LOW | at.astype(np.uint64)
    step = 1
    while step <= length - size:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))[:n]
    start = np.flatnonzero(at[:n] + length <= ends)
    trigger = (least[start] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(trigger) != 0) | (np.diff(start) != 1))[: len(start)])
    first, trigger, strings = start[new], trigger[new], np.diff(np.append(new, len(start)))
    if wanted is not None:
        kept = wanted(rolling[trigger])
        first, trigger, strings = first[kept], trigger[kept], strings[kept]
    half = (length - size + 1) // 2
    lefts = np.clip(trigger - half - first + 1, 0, strings)
    text = np.searchsorted(block.bounds, first, "right") - 1
    left = hashes.of(np.where(lefts > 0, trigger - half, first), trigger + size)
    right = hashes.of(trigger, np.where(lefts < strings, trigger + length - half + 1, trigger + size))
    phrase = hashes.of(first, first + strings + length - 1)
    return Phrases(text, first - block.bounds[text], strings, lefts, rolling[trigger], phrase, left, mix(right))


def _triggers(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for _, block in _pieces(batch.column(0), length):
                yield pa.RecordBatch.from_arrays([pa.array(parse(block, length).trigger.view(np.int64))], ["id"])

    return docs.select("text").mapInArrow(run, "id bigint")


def _phrases(docs: DataFrame, length: int, repeated) -> DataFrame:
    """Phrases whose trigger may be repeated, with the columns of ``docs`` but the text, which comes last."""
    new = "start int, strings int, lefts int, trigger bigint, phrase bigint, left bigint, right bigint"
    schema = T.StructType(docs.schema.fields[:-1] + T.StructType.fromDDL(new).fields)

    def run(batches):
        for batch in batches:
            for offset, block in _pieces(batch.column(batch.num_columns - 1), length):
                found = parse(block, length, lambda triggers: in_table(triggers, repeated.value))
                keys = batch.select(range(batch.num_columns - 1)).take(pa.array(found.text + block.first))
                small = [column.astype(np.int32) for column in (found.start + offset, found.strings, found.lefts)]
                hashes = [column.view(np.int64) for column in (found.trigger, found.phrase, found.left, found.right)]
                yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, small + hashes)], names=schema.names)

    return docs.mapInArrow(run, schema)


def _strings(listed: DataFrame, length: int) -> DataFrame:
    """Each string of the ``places`` listed with a text, with its hash."""
    schema = T.StructType(listed.schema.fields[:-2] + T.StructType.fromDDL("start int, half bigint, string bigint").fields)

    def run(batches):
        for batch in batches:
            places = batch.column(batch.num_columns - 1)
            rows = places.flatten()
            start, strings, half = (rows.field(k).to_numpy() for k in range(3))
            owner = np.repeat(np.arange(len(batch)), np.diff(places.offsets.to_numpy()))
            for block in text_blocks(batch.column(batch.num_columns - 2)):
                mine = slice(*np.searchsorted(owner, [block.first, block.first + len(block)]))
                count = strings[mine]
                which = np.repeat(np.arange(len(count)), count)
                at = start[mine][which] + np.arange(len(which)) - (np.cumsum(count) - count)[which]
                text = owner[mine][which]
                begin = at + block.bounds[text - block.first]
                hashes = SpanHashes(block.data).of(begin, begin + length)
                keys = batch.select(range(batch.num_columns - 2)).take(pa.array(text))
                made = [at.astype(np.int32), half[mine][which], hashes.view(np.int64)]
                yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, made)], names=schema.names)

    return listed.mapInArrow(run, schema)


def _later(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows with an earlier one of the same ``by``; these lie at the smallest (``key``, ``start``)."""
    place = F.struct("key", "print", "start")
    first = rows.groupBy(*by).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first.drop("n"), by).where(place != F.col("first")).drop("first")


def _split(rows: DataFrame, chosen: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose text may be among the ``chosen`` ones, and the others.

    Only the first have to be shuffled to meet what ``chosen`` says. The bit table has a fixed size,
    however many texts there are; one that is full lets more rows into the first part.
    """
    text_id = F.xxhash64("key", "print")
    table = rows.sparkSession.sparkContext.broadcast(bit_table(chosen.select(text_id.alias("id")), bits))

    @F.pandas_udf(T.BooleanType())
    def among(ids: pd.Series) -> pd.Series:
        return pd.Series(in_table(ids.to_numpy().view(np.uint64), table.value))

    return rows.where(among(text_id)), rows.where(~among(text_id))


def _cut(length: int):
    """The bytes of a text outside the repeated strings, and the spans taken out."""

    def cut(data: bytes, places: list[tuple[int, int]]) -> tuple[bytes, list[dict]]:
        change = np.zeros(len(data) + 1, np.int32)
        start, strings = np.array(places, np.int64).reshape(-1, 2).T
        np.add.at(change, start, 1)
        np.subtract.at(change, start + strings + length - 1, 1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        spans = [{"start": a, "length": b - a} for a, b in edge.reshape(-1, 2).tolist()]
        return np.frombuffer(data, np.uint8)[~gone].tobytes(), spans

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id", keep=None, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with the bytes ``kept`` of each text and the spans ``removed``.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a text
    of smaller key, or further ahead in the same text. Strings are judged on the texts as
    given, never across texts. ``kept`` is binary, since a cut can fall inside a
    character. ``removed`` lists the longest runs as start and length in bytes.

    NULL texts count as empty and keep nothing. Rows that repeat both key and text count as
    one text; different texts of one key are told apart by their hash. Columns named
    like a new one are replaced. ``keep`` names the input columns to return, all by
    default.
    """
    names = ["kept", "removed"]
    keep = [c for c in (docs.columns if keep is None else keep) if c in without(docs, names)]
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(*[F.col(f"`{c}`").alias(f"__{n}") for n, c in enumerate(keep)], F.col(f"`{key}`").alias("key"), F.hash(body).alias("print"), body.alias("text"))
    texts = rows.select("key", "print", "text").where(F.octet_length("text") >= length)
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-text")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with shuffle_files_removed(spark):
            table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    repeated = _triggers(texts, length).groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    repeated = spark.sparkContext.broadcast(bit_table(repeated, filter_bits))
    phrases = stored(_phrases(texts, length, repeated), "phrases")
    # Of a phrase with several places only the first has to be compared further.
    place = F.struct("key", "print", "start", "strings", "lefts", "left", "right")
    first = phrases.groupBy("trigger", "phrase").agg(F.min(place).alias("at")).select("at.*")
    halves = F.array(
        F.struct(F.col("left").alias("half"), "start", F.col("lefts").alias("strings")),
        F.struct(F.col("right").alias("half"), (F.col("start") + F.col("lefts")).alias("start"), (F.col("strings") - F.col("lefts")).alias("strings")),
    )
    halves = stored(first.select("key", "print", F.explode(halves).alias("part")).select("key", "print", "part.*").where("strings > 0"), "halves")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    listed = halves.join(shared, "half", "left_semi").groupBy("key", "print").agg(F.collect_list(F.struct("start", "strings", "half")).alias("places"))
    listed = stored(listed, "listed")
    texts, _ = _split(texts, listed, filter_bits)
    same_text = lambda a, b: a["key"].eqNullSafe(b["key"]) & (a["print"] == b["print"])
    once = texts.join(listed, same_text(texts, listed)).select(texts["key"], texts["print"], texts["text"], "places")
    strings = stored(_strings(once, length), "strings")
    marks = _later(phrases.select("key", "print", "start", "strings", "trigger", "phrase"), ["trigger", "phrase"]).select("key", "print", "start", "strings").union(
        _later(strings, ["half", "string"]).select("key", "print", "start", F.lit(1))
    )
    marks = stored(marks.groupBy("key", "print").agg(F.collect_list(F.struct("start", "strings")).alias("places")), "marks")
    cut, whole = _split(rows, marks, filter_bits)
    marked = cut.join(marks, same_text(cut, marks), "left").select(*rows.columns[:-3], "places", "text")
    whole = whole.select(*rows.columns[:-3], F.lit(None).cast(marks.schema["places"].dataType).alias("places"), "text")
    return _apply(marked.union(whole), length).toDF(*keep, *names)


def _apply(marked: DataFrame, length: int) -> DataFrame:
    """``marked`` with its last columns, places and text, replaced by what is kept and removed."""
    width = len(marked.columns) - 2
    new = T.StructType.fromDDL("kept binary, removed array<struct<start:bigint,length:bigint>>").fields
    schema = T.StructType(marked.schema.fields[:width] + new)
    cut = _cut(length)

    def run(batches):
        for batch in batches:
            kept, removed = [], []
            texts, places = batch.column(width + 1).cast(pa.binary()), batch.column(width)
            for data, at in zip(texts, places):
                data = data.as_py()
                spans = []
                if at.is_valid:
                    rows = at.values
                    data, spans = cut(data, np.stack([rows.field(0), rows.field(1)], axis=1))
                kept.append(data)
                removed.append(spans)
            made = [pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *made], names=schema.names)

    return marked.mapInArrow(run, schema)


def deduplicate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without strings of 100 bytes that occur earlier."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeats(docs.select("doc_id", "text"), keep=["doc_id"]).select(
        "doc_id",
        (F.octet_length("kept") + F.expr("aggregate(removed, 0L, (n, span) -> n + span.length)")).alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, span) -> n + span.length)").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
