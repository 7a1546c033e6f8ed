"""Mine phrases whose words keep company more often than chance, with SETM.

An occurrence relation lists where each frequent phrase of one length occurs: sorted
places in each text. Merging places that follow each other gives the phrases that are
one word longer. They are grouped and counted, and a semi-join with the frequent groups
leaves the relation for the next length. Relations are stored, so a lost executor
repeats one step only.

The semi-join uses a bit table of fixed size. It may let some rare phrases through, which
the next count drops, and never loses a frequent one. So its size bounds what is sent to
the tasks, however many phrases are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir, shuffle_files_removed
from ..sources.tables import read_table
from .bittable import bit_table, in_table
from .textarrays import LOWER, SpanHashes, TextBlock, byte_class, mix, text_blocks, word_spans

_BREAK = byte_class((0x0A, 0x0D)) | np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
_WORD = ~(_BREAK | byte_class((0x20, 0x20), (0x09, 0x09)))
_NO_LANGUAGE = "und"
# Bits of the table that stands for the frequent phrases of one length.
FILTER_BITS = 1 << 25
# Texts of a relation handled at once.
_TEXTS = 1000


def word_places(block: TextBlock, language: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids and places of a block's words, where each text's begin, and their bytes.

    Places of neighbours in one piece follow each other; a break leaves a gap. The same
    word has another id in another ``language``, a hash for each text.
    """
    lowered = TextBlock(block.first, LOWER[block.data], block.bounds)
    start, end, cuts = word_spans(lowered, _WORD)
    text = np.repeat(np.arange(len(block)), np.diff(cuts))
    ids = mix(SpanHashes(lowered.data).of(start, end) + language[block.first + text])
    breaks = np.concatenate([[0], np.cumsum(_BREAK[lowered.data])])[start]
    gap = np.append(0, np.diff(breaks) > 0).cumsum()[: len(start)]
    return ids, np.arange(len(start)) + gap, cuts, start, end, lowered.data


def joined(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase is followed by the next one, and the id of both together."""
    at = np.flatnonzero(np.diff(places) == 1)
    return at, mix(ids[at] * np.uint64(3) + mix(ids[at + 1]))


def _language_hashes(column: pa.Array) -> np.ndarray:
    names = column.dictionary_encode()
    # Mixed once more, or the word "en" in Spanish would get the id of "es" in English.
    found = [mix(SpanHashes(block.data).of(block.bounds[:-1], block.bounds[1:])) for block in text_blocks(names.dictionary)]
    return np.concatenate(found)[names.indices.to_numpy()] if found else np.zeros(0, np.uint64)


def _words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word id per batch; a row without id has the batch's words of a language."""

    def run(batches):
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            hashes, codes = _language_hashes(batch.column(0)), languages.indices.to_numpy()
            for block in text_blocks(batch.column(1)):
                ids, _, cuts, *_ = word_places(block, hashes)
                code = codes[block.first : block.first + len(block)]
                found, first, count = np.unique(ids, return_index=True, return_counts=True)
                owner = code[np.searchsorted(cuts, first, "right") - 1]
                totals = np.bincount(code, np.diff(cuts), len(languages.dictionary)).astype(np.int64)
                ids = pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(len(totals), pa.int64())])
                names = languages.dictionary.take(pa.array(np.append(owner, np.arange(len(totals)))))
                yield pa.RecordBatch.from_arrays([names, ids, pa.array(np.append(count, totals))], ["lang", "id", "n"])

    return docs.mapInArrow(run, "lang string, id bigint, n bigint")


def _lists(values: list[np.ndarray], sizes: list[np.ndarray], kind) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values).astype(kind)))


_RELATION = "lang string, places array<int>, ids array<bigint>"


def _word_relation(docs: DataFrame, frequent) -> DataFrame:
    """Places of frequent words in each text; ``names`` has those that are new in a block."""

    def run(batches):
        for batch in batches:
            hashes = _language_hashes(batch.column(0))
            for block in text_blocks(batch.column(1)):
                ids, places, cuts, start, end, data = word_places(block, hashes)
                kept = np.flatnonzero(in_table(ids, frequent.value))
                sizes = np.diff(np.searchsorted(kept, cuts))
                found, first = np.unique(ids[kept], return_index=True)
                words = [data[a:b].tobytes().decode() for a, b in zip(start[kept[first]], end[kept[first]])]
                names = pa.StructArray.from_arrays([pa.array(found.view(np.int64)), pa.array(words, pa.string())], ["id", "word"])
                names = pa.ListArray.from_arrays(np.append(0, np.full(len(block), len(found))).astype(np.int32), names)
                columns = [_lists([places[kept]], [sizes], np.int32), _lists([ids[kept].view(np.int64)], [sizes], np.int64), names]
                lang = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([lang, *columns], ["lang", "places", "ids", "names"])

    return docs.mapInArrow(run, f"{_RELATION}, names array<struct<id:bigint,word:string>>")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few texts, so that the arrays made from them stay small."""
    for batch in batches:
        for first in range(0, len(batch), _TEXTS):
            yield batch.slice(first, _TEXTS)


def _relation_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and places of all texts of a batch, and where each text's begin.

    Texts are set apart, so that no phrase runs from one into the next.
    """
    places, ids = batch.column(1), batch.column(2)
    cuts = places.offsets.to_numpy().astype(np.int64)
    cuts, first = cuts - cuts[0], int(cuts[0])
    owner = np.repeat(np.arange(len(batch), dtype=np.int64), np.diff(cuts))
    at = places.values.to_numpy()[first : first + cuts[-1]] + (owner << 32)
    return ids.values.to_numpy()[first : first + cuts[-1]].view(np.uint64), at, cuts


def _pair_slots(relation: DataFrame, least: int) -> DataFrame:
    """Ids that stand for the two-word phrases found ``least`` times or more.

    Most pairs of words are rare. So they are first counted by 32 bits of their ids, which
    take a fraction of the room of whole rows. Pairs that share these bits are counted
    together, so none is missed.
    """

    def run(batches):
        for batch in _slices(batches):
            ids, places, _ = _relation_arrays(batch)
            slot, count = np.unique((joined(ids, places)[1] >> np.uint64(20)).astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot.view(np.int32)), pa.array(count.astype(np.int32))], ["slot", "n"])

    counts = relation.select("lang", "places", "ids").mapInArrow(run, "slot int, n int")
    found = counts.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return found.select(F.shiftleft(F.col("slot").cast("bigint"), 20).alias("id"))


def _longer(relation: DataFrame, possible=None) -> DataFrame:
    """Phrases one word longer than those of the relation, counted per batch."""

    def run(batches):
        for batch in _slices(batches):
            ids, places, cuts = _relation_arrays(batch)
            at, longer = joined(ids, places)
            if possible is not None:
                kept = in_table(longer, possible.value)
                at, longer = at[kept], longer[kept]
            found, first, count = np.unique(longer, return_index=True, return_counts=True)
            begin = at[first]
            lang = batch.column(0).take(pa.array(np.searchsorted(cuts, begin, "right") - 1))
            columns = [found, ids[begin], ids[begin + 1]]
            columns = [pa.array(column.view(np.int64)) for column in columns]
            yield pa.RecordBatch.from_arrays([lang, *columns, pa.array(count)], ["lang", "id", "head", "tail", "n"])

    return relation.select("lang", "places", "ids").mapInArrow(run, "lang string, id bigint, head bigint, tail bigint, n bigint")


def _longer_relation(relation: DataFrame, frequent) -> DataFrame:
    """The relation of the longer phrases that may be frequent."""

    def run(batches):
        for batch in _slices(batches):
            ids, places, cuts = _relation_arrays(batch)
            at, longer = joined(ids, places)
            kept = in_table(longer, frequent.value)
            at, longer = at[kept], longer[kept]
            sizes = np.diff(np.searchsorted(at, cuts))
            columns = [_lists([places[at] & 0xFFFFFFFF], [sizes], np.int32), _lists([longer.view(np.int64)], [sizes], np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["lang", "places", "ids"])

    return relation.select("lang", "places", "ids").mapInArrow(run, _RELATION)


def frequent_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, text: str = "text", lang: str = "lang", filter_bits: int = FILTER_BITS
) -> tuple[list[DataFrame], DataFrame]:
    """Phrases found ``least`` times or more, a table for each length from 1, and words per language.

    Phrase tables have ``lang``, ``id``, ``phrase``, its occurrences ``n`` and, from two
    words on, the ids ``head`` and ``tail`` of the phrase without its last or first word.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with shuffle_files_removed(spark):
            table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(_NO_LANGUAGE)).alias("lang"), F.col(f"`{text}`").cast("string").alias("text"))
    counted = stored(_words(docs).groupBy("lang", "id").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("id").isNull()), "counts1")
    totals = counted.where("id is null").select("lang", F.col("n").alias("words"))
    frequent = counted.where(F.col("id").isNotNull() & (F.col("n") >= least))
    send = lambda table: spark.sparkContext.broadcast(bit_table(table, filter_bits))
    relation = stored(_word_relation(docs, send(frequent)), "relation1")
    names = relation.select(F.explode("names").alias("name")).select("name.*").distinct()
    tables = [stored(frequent.join(names, "id").select("lang", "id", F.col("word").alias("phrase"), "n"), "phrases1")]
    possible = send(_pair_slots(relation, least))
    for words in range(2, longest + 1):
        counts = _longer(relation, possible if words == 2 else None).groupBy("lang", "id", "head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        shorter = tables[-1].select(F.col("id").alias("head"), F.col("phrase").alias("__head"))
        last = tables[-1].select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("__last"))
        phrase = F.concat_ws(" ", "__head", "__last").alias("phrase")
        named = counts.join(shorter, "head").join(last, "tail").select("lang", "id", phrase, "n", "head", "tail")
        tables.append(stored(named, f"phrases{words}"))
        if words < longest:
            relation = stored(_longer_relation(relation, send(tables[-1])), f"relation{words}")
    return tables, totals


def mine_collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, limit: int = 2000, text: str = "text", lang: str = "lang", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Each language's ``limit`` strongest phrases of two words or more, ranked.

    A phrase of ``a`` occurrences is cut in two where that lowers its score most:
    1000 a n / (l r) rounded down, with ``l`` and ``r`` the occurrences of both parts and
    ``n`` the language's words. Phrases that never occur outside a longer one are left out.
    Equal scores rank by ``a``, then by the phrase's bytes.

    Phrases lie between punctuation marks and line breaks, without regard to the case of
    A to Z. Rows without a language count as ``und``; NULL and empty texts have no words.
    Repeated rows count each time. Other columns are ignored.
    """
    tables, totals = frequent_phrases(docs, least, longest, text, lang, filter_bits)
    counts = reduce(DataFrame.unionByName, [table.select("lang", "phrase", "n") for table in tables])
    whole = [
        table.join(parts, ["id", "n"], "left_anti")
        for table, parts in zip(tables[1:], [t.select(F.col("head").alias("id"), "n").union(t.select("tail", "n")) for t in tables[2:]])
    ] + tables[-1:]
    rows = reduce(DataFrame.unionByName, [t.select("lang", "phrase", F.col("n").alias("a"), F.lit(k + 2).alias("size")) for k, t in enumerate(whole)])
    cuts = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - size)")})
    part = lambda column, n: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(n))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = "cast({} as decimal(38, 0))".format
    score = F.expr(f"{exact(1000)} * {exact('a')} * {exact('words')} div ({exact('l')} * {exact('r')})")
    lowest = scored.groupBy("lang", "phrase", "a", "words").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    strongest = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "best.l", "best.r", F.col("words").alias("n"), "best.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of the documents in each language."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
