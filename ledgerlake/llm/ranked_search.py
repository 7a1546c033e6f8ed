"""Exact ranked search of documents for many query texts, without random access (NRA).

Each task ranks its own documents. A query reads the postings of its terms in order of
falling impact, all lists in step. What it has read of a document bounds the score from
below; the next unread impact of each list bounds it from above. Reading stops when no
other document can reach the best ones and all scores among them are exact. The best
documents of all tasks are then ranked together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .textarrays import LOWER, SpanHashes, TextBlock, byte_class, text_blocks, word_spans

# Bytes of query text that one pass over the documents answers.
PASS_BYTES = 8 << 20
_FIRST_READ = 64
_TERM = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def term_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased terms, and where each text's terms begin."""
    lowered = TextBlock(block.first, LOWER[block.data], block.bounds)
    start, end, cuts = word_spans(lowered, _TERM)
    return SpanHashes(lowered.data).of(start, end), cuts


@dataclass
class Postings:
    """Terms of ``vocabulary`` in a batch of texts: one entry per text and term."""

    n_terms: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray


def find_postings(texts: pa.Array, vocabulary: np.ndarray) -> Postings:
    sizes, pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    width = max(len(vocabulary), 1)
    for block in text_blocks(texts):
        hashes, cuts = term_hashes(block)
        sizes.append(np.diff(cuts))
        if len(vocabulary):
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == hashes)
            doc = block.first + np.searchsorted(cuts, known, "right") - 1
            found, times = np.unique(doc * width + at[known], return_counts=True)
            pairs.append(found)
            counts.append(times)
    pairs = np.concatenate(pairs)
    return Postings(np.concatenate(sizes), pairs // width, pairs % width, np.concatenate(counts))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``limit`` documents of highest score above 0, with their exact scores.

    Each list has the documents of one term and their impacts, highest first. Among
    equal scores those of smaller ``order`` win.
    """
    depth = _FIRST_READ
    longest = max((len(docs) for docs, _ in lists), default=0)
    while True:
        lower = np.zeros(len(order), np.int64)
        closed = np.zeros(len(order), np.int64)
        unread = 0
        for docs, impacts in lists:
            bound = int(impacts[depth]) if depth < len(impacts) else 0
            lower[docs[:depth]] += impacts[:depth]
            closed[docs[:depth]] += bound
            unread += bound
        upper = lower + unread - closed
        least = np.partition(lower, -limit)[-limit] if len(lower) > limit else 0
        rivals = np.flatnonzero(upper >= max(least, 1))
        if depth >= longest or (upper[rivals] == lower[rivals]).all():
            best = rivals[np.lexsort((order[rivals], -lower[rivals]))][:limit]
            return best, lower[best]
        depth *= 4


@dataclass
class Queries:
    """Distinct terms of each query, as places in the sorted ``vocabulary``."""

    ids: pa.Array
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def read_queries(rows: pa.Table) -> Queries:
    """Rows of one id form one query with the terms of all their texts."""
    ids = rows["id"].combine_chunks()
    number = pd.factorize(ids.to_pandas(), use_na_sentinel=False)[0]
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in text_blocks(rows["text"]):
        found, cuts = term_hashes(block)
        hashes.append(found)
        owner.append(number[block.first + np.repeat(np.arange(len(block)), np.diff(cuts))])
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.concatenate(owner) * max(len(vocabulary), 1) + term)
    of, term = pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1)
    first = np.unique(number, return_index=True)[1]
    cuts = np.searchsorted(of, np.arange(len(first) + 1))
    return Queries(ids.take(pa.array(first)), [term[a:b] for a, b in zip(cuts[:-1], cuts[1:])], vocabulary)


def _term_statistics(docs: DataFrame, vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and documents that hold each query term."""

    def count(batches):
        for batch in batches:
            found = find_postings(batch.column(0), vocabulary.value)
            term, times = np.unique(found.term, return_counts=True)
            totals = [(found.n_terms > 0).sum(), found.n_terms.sum()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append([-2, -1], term), pa.int64()), pa.array(np.append(totals, times), pa.int64())], ["term", "n"]
            )

    # One row per term of the queries in this pass.
    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary.value) + 2, np.int64)
    counts[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def rank_documents(
    docs: DataFrame, queries: DataFrame, limit: int = 10, text: str = "text", key: str = "doc_id", pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """The ``limit`` best rows of ``docs`` for each query: ``item_id``, ``rank``, the key, ``score``.

    ``queries`` has ``item_id`` and ``text``. A document scores by how often it holds the
    query's distinct terms: rare terms weigh more, repeats saturate, and long documents
    need more repeats. Scores are integers; equal ones rank by key. Documents without
    any term of the query are left out, so a query can have fewer rows, or none.

    NULL and empty texts have no terms. Each row is a document of its own, also where
    keys or texts repeat. Query rows of one id, NULL included, form one query. Other
    columns of either table are ignored. Queries are read ``pass_bytes`` at a time, and
    each such part takes two passes over the documents.
    """
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    queries = queries.select(F.col("item_id").alias("id"), F.col("text").cast("string").alias("text"))
    size = queries.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    parts = int(size // pass_bytes) + 1
    out = None
    for part in range(parts):
        ranked = _rank_part(docs, queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part), limit)
        out = ranked if out is None else out.union(ranked)
    return out.withColumnsRenamed({"id": "item_id", "key": key})


def _rank_part(docs: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    asked = read_queries(queries.toArrow())
    vocabulary = context.broadcast(asked.vocabulary)
    n_docs, n_terms, holding = _term_statistics(docs, vocabulary)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    shared = context.broadcast((asked.ids, asked.terms, weights))
    schema = T.StructType([queries.schema["id"], docs.schema["key"], *T.StructType.fromDDL("score bigint").fields])

    def search(batches):
        ids, terms, weights = shared.value
        for batch in batches:
            found = find_postings(batch.column(1), vocabulary.value)
            length = 10 + 90 * found.n_terms * n_docs // max(n_terms, 1)
            impact = weights[found.term] * (1_000_000_000 * found.count // (1000 * found.count + 8 * length[found.doc]))
            falling = np.lexsort((-impact, found.term))
            doc, impact = found.doc[falling], impact[falling]
            cuts = np.searchsorted(found.term[falling], np.arange(len(weights) + 1))
            order = np.empty(len(batch), np.int64)
            order[pc.sort_indices(batch.column(0)).to_numpy()] = np.arange(len(batch))
            query, best, scores = [], [], []
            for k, mine in enumerate(terms):
                lists = [(doc[cuts[t] : cuts[t + 1]], impact[cuts[t] : cuts[t + 1]]) for t in mine if weights[t] > 0]
                rows, score = best_documents(lists, order, limit)
                query.append(np.full(len(rows), k))
                best.append(rows)
                scores.append(score)
            if query:
                columns = [ids.take(pa.array(np.concatenate(query))), batch.column(0).take(pa.array(np.concatenate(best)))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], names=schema.names)

    best_first = Window.partitionBy("id").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    found = docs.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best_first))
    return found.where(F.col("rank") <= limit).select("id", "rank", "key", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
