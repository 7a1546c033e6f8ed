"""Find benchmark passages in training documents with suffix arrays.

Each task sorts the suffixes of its share of the training words into a suffix
array. Every suffix of a benchmark item is looked up there by binary search,
which gives all places where the item's words recur verbatim. Hits on
neighbouring suffixes join to the longest matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .columns import add_columns, without
from .textarrays import LOWER, SpanHashes, TextBlock, byte_class, text_blocks, word_spans

WINDOW = 10
# Bytes of benchmark text that one pass over the documents searches for. The arrays
# sent to each executor take about ten times as much.
PASS_BYTES = 8 << 20

_ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words, and where each text's words begin."""
    lowered = TextBlock(block.first, LOWER[block.data], block.bounds)
    start, end, cuts = word_spans(lowered, _ALPHANUMERIC)
    return SpanHashes(lowered.data).of(start, end), cuts


@dataclass
class Queries:
    """Distinct benchmark windows as rows of ``window`` word ranks, 0 past a short item's end.

    Window ``k`` occurs in the items ``owners[bounds[k]:bounds[k + 1]]``.
    """

    vocabulary: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    pairs: np.ndarray
    window: int

    def items_of(self, windows: np.ndarray) -> np.ndarray:
        """The items that have any of these windows."""
        return np.unique(np.concatenate([self.owners[self.bounds[k] : self.bounds[k + 1]] for k in windows]))


def item_windows(texts: pa.Array, window: int) -> Queries:
    """The distinct windows of all items; an item with fewer words is one window."""
    hashes, items, lengths = [np.zeros((0, window), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in text_blocks(texts):
        words, cuts = _words(block)
        size = np.minimum(np.diff(cuts), window)
        count = np.where(size > 0, np.diff(cuts) - size + 1, 0)
        item = np.repeat(np.arange(len(count)), count)
        first = cuts[item] + np.arange(len(item)) - (np.cumsum(count) - count)[item]
        hashes.append(np.pad(words, (0, window))[first[:, None] + np.arange(window)])
        items.append(block.first + item)
        lengths.append(size[item])
    table, item, length = np.concatenate(hashes), np.concatenate(items), np.concatenate(lengths)
    real = np.arange(window) < length[:, None]
    vocabulary = np.unique(table[real])
    ranks = np.where(real, np.searchsorted(vocabulary, table) + 1, 0)
    keys, one, same = np.unique(_as_keys(ranks), return_index=True, return_inverse=True)
    ranks, lengths = ranks[one], length[one]
    owned = np.unique(np.stack([same, item], axis=1), axis=0)
    # Bit table of the first two words of any window; single words have no second.
    pairs = np.full(1 << 20, bool((lengths == 1).any()))
    longer = lengths > 1
    pairs[_pair_slot(ranks[longer, 0], ranks[longer, 1])] = True
    return Queries(vocabulary, keys, lengths, owned[:, 1], np.searchsorted(owned[:, 0], np.arange(len(keys) + 1)), pairs, window)


def _pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) * np.uint64(0x9E3779B1) + second.astype(np.uint64) * np.uint64(0x85EBCA77)) >> np.uint64(7) & np.uint64((1 << 20) - 1)


def _as_keys(ranks: np.ndarray) -> np.ndarray:
    """Rows of ranks as byte strings that sort like the rows."""
    wide = np.ascontiguousarray(ranks.astype(">u4"))
    return wide.view(f"S{4 * ranks.shape[1]}").ravel() if len(ranks) else np.zeros(0, f"S{4 * ranks.shape[1]}")


class _Vocabulary:
    """Ranks of word hashes, 0 for words that no item has."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.bits = np.zeros(1 << 22, bool)
        self.bits[words & np.uint64((1 << 22) - 1)] = True

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.bits[hashes & np.uint64((1 << 22) - 1)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
            out[maybe] = np.where(self.words[at] == hashes[maybe], at + 1, 0)
        return out


def find_items(block: TextBlock, queries: Queries, vocabulary: _Vocabulary):
    """Places where windows recur: word cuts of the texts, and per hit its word, length and window."""
    words, cuts = _words(block)
    window = queries.window
    ranks = np.zeros(len(words) + window, np.int64)
    ranks[: len(words)] = vocabulary.ranks(words)
    # Only suffixes that begin like some item's suffix are worth sorting.
    begins = np.flatnonzero((ranks[: len(words)] > 0) & queries.pairs[_pair_slot(ranks[: len(words)], ranks[1 : len(words) + 1])])
    table = ranks[begins[:, None] + np.arange(window)]
    ends = cuts[1:][np.searchsorted(cuts, begins, "right") - 1]
    # A suffix ends with its text, or at the first word that no item has.
    table[np.maximum.accumulate((table == 0) | (begins[:, None] + np.arange(window) >= ends[:, None]), axis=1)] = 0
    keys = _as_keys(table)
    order = np.argsort(keys, kind="stable")
    suffixes, places = keys[order], begins[order]
    low = np.searchsorted(suffixes, queries.keys, "left")
    high = np.searchsorted(suffixes, queries.keys, "right")
    # A shorter item matches every suffix that it begins: those up to its key
    # with the last word's rank raised by one.
    for k in np.flatnonzero(queries.lengths < window):
        size = 4 * int(queries.lengths[k])
        head = queries.keys[k].ljust(size, b"\0")
        after = (int.from_bytes(head, "big") + 1).to_bytes(size, "big")
        high[k] = np.searchsorted(suffixes, np.array(after, suffixes.dtype), "left")
    found = high - low
    query = np.repeat(np.arange(len(found)), found)
    total = np.cumsum(found)
    at = places[np.repeat(low - (total - found), found) + np.arange(len(query))]
    return cuts, at, queries.lengths[query], query


def _item_blocks(items: DataFrame, pass_bytes: int) -> list[DataFrame]:
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = int(size // pass_bytes) + 1
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [items if parts == 1 else items.where(bucket == k) for k in range(parts)]


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", keep=None, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, the ``matches`` found, and their ``items``.

    ``items`` has ``item_id`` and ``text``. ``matches`` lists the longest runs of
    document words that lie in windows of items, as start and length in words;
    ``items`` the ids found, as sorted distinct strings. NULL and empty texts have
    no words and match nothing, and items without an id are left out. Items are
    searched ``pass_bytes`` at a time, so a benchmark of any size fits the tasks' memory. A
    window that many items share is searched once.
    """
    keep = list(docs.columns if keep is None else keep)
    fields = "n_words bigint, matches array<struct<start:bigint,length:bigint>>, items array<string>"
    names = ["n_words", "matches", "items"]
    out = None
    blocks = _item_blocks(items.select("item_id", "text"), pass_bytes)
    for part in blocks:
        # At most `pass_bytes` of text, as counted above.
        rows = part.where("text is not null and item_id is not null").toPandas()
        ids = rows["item_id"].astype(str).tolist()
        windows = item_windows(pa.array(rows["text"], pa.string()), window)
        shared = docs.sparkSession.sparkContext.broadcast(vars(windows))

        def search(texts: pa.Array, shared=shared, ids=ids):
            queries = Queries(**shared.value)
            vocabulary = _Vocabulary(queries.vocabulary)
            n_words, matches, found = [], [], []
            # Texts with the same windows, such as a common instruction, share one list of items.
            names: dict[bytes, list[str]] = {}
            for block in text_blocks(texts):
                cuts, at, length, which = find_items(block, queries, vocabulary)
                n_words += np.diff(cuts).tolist()
                matches += [[] for _ in range(len(block))]
                found += [[] for _ in range(len(block))]
                order = np.argsort(at, kind="stable")
                at, length, which = at[order], length[order], which[order]
                hits = np.searchsorted(at, cuts)
                for doc in np.flatnonzero(np.diff(hits)).tolist():
                    mine = slice(hits[doc], hits[doc + 1])
                    runs = join_runs(at[mine] - cuts[doc], length[mine])
                    matches[block.first + doc] = [{"start": a, "length": b - a} for a, b in runs]
                    present = np.unique(which[mine])
                    key = present.tobytes()
                    if key not in names:
                        names[key] = sorted({ids[k] for k in queries.items_of(present).tolist()})
                    found[block.first + doc] = names[key]
            match = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            return pa.array(n_words, pa.int64()), pa.array(matches, pa.list_(match)), pa.array(found, pa.list_(pa.string()))

        if out is None:
            out = add_columns(docs, text, search, fields, keep if len(blocks) == 1 else list({*keep, text}))
        else:
            earlier = {"matches": "__matches", "items": "__items"}
            out = add_columns(out.withColumnsRenamed(earlier), text, search, fields)
            out = out.withColumn("matches", F.concat("__matches", "matches"))
            out = out.withColumn("items", F.array_sort(F.array_union("__items", "items"))).drop("__matches", "__items")
        if len(blocks) > 1:
            out = materialize(out)
    if len(blocks) > 1:
        out = out.withColumn("matches", _joined_matches("matches"))
    return out.select(*[f"`{c}`" for c in keep if c in without(docs, names)], *names)


def join_runs(start: np.ndarray, length: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, as (start, end)."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + length)[order])
    new = np.append(True, start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
    return list(zip(start[new].tolist(), end[last].tolist()))


def _joined_matches(column: str):
    """Matches of several passes joined where they overlap or touch."""
    step = (
        "(done, m) -> if(size(done) > 0 and m.start <= element_at(done, -1).start + element_at(done, -1).length,"
        " concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'length',"
        " greatest(element_at(done, -1).length, m.start + m.length - element_at(done, -1).start)))), concat(done, array(m)))"
    )
    empty = "cast(array() as array<struct<start:bigint,length:bigint>>)"
    return F.expr(f"aggregate(array_sort({column}), {empty}, {step})")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(docs, items, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        F.expr("aggregate(matches, 0L, (n, m) -> n + m.length)").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
