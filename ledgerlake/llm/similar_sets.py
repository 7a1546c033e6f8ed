"""Exact similarity join of documents on the Jaccard similarity of word shingles.

Candidates come from PartEnum signatures. Sets are grouped by size into bands. In
a band, similar sets differ in at most ``k`` shingles, so when the shingles' domain
is cut into enough partitions, some partition differs in at most one. Each
partition is cut into three parts; any two of them form a signature, and two of the
three are equal in both sets. There are more partitions than that takes, so similar
sets agree on several. Each set can then do without its most common signatures, those
of passages that many documents share, and a pair of similar sets still has one in
common. Each link is then checked on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, shuffle_files_removed
from ..sources.tables import read_table
from .columns import add_columns
from .textarrays import (
    LOWER,
    SPACED_WORD,
    SpanHashes,
    TextBlock,
    mix,
    shingles,
    text_blocks,
    word_spans,
)

# Groups up to this size are compared pair by pair in the second round. In the first, a
# large set of copies shares so many small groups that these would hold all of its
# pairs. Each round leaves fewer sets, so in the next ones larger groups count as small.
_SMALL_GROUP = 16
_SMALL_GROWTH = 4
# Counts of shingles by bucket, kept with each set.
_BUCKETS = 64
# One spare partition for so many that the method needs.
_PER_SPARE = 4
# A signature's lowest bits come from its shingles, the others name its partition. No
# text of Spark's greatest length has enough shingles for these to run out.
_CONTENT_BITS = 36
_SUBSETS = ((0, 1), (0, 2), (1, 2))


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each band, and the most shingles that linked sets differ in.

    A set can only be similar to sets of its own band and of the next ones to it.
    """
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] * 100 // percent, lows[-1]) + 1)
    lows.append(max(lows[-1] * 100 // percent, lows[-1]) + 1)
    highs = np.array(lows[1:]) - 1
    return np.array(lows[:-1]), 2 * highs * (100 - percent) // (100 + percent)


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin.

    A text with fewer words than a shingle has one, of all its words.
    """
    lowered = TextBlock(block.first, LOWER[block.data], block.bounds)
    start, end, cuts = word_spans(lowered, SPACED_WORD)
    hashes = SpanHashes(lowered.data).of(start, end)
    text = np.repeat(np.arange(len(block)), np.diff(cuts))
    every = shingles(hashes, words)
    whole = text[: len(every)] == text[len(hashes) - len(every) :]
    every, owner = every[whole], text[: len(every)][whole]
    few = np.flatnonzero((np.diff(cuts) > 0) & (np.diff(cuts) < words))
    if len(few):
        short = [shingles(hashes[cuts[k] : cuts[k + 1]], cuts[k + 1] - cuts[k])[0] + np.uint64(1) for k in few]
        every, owner = np.append(every, np.array(short, np.uint64)), np.append(owner, few)
        order = np.argsort(owner, kind="stable")
        every, owner = every[order], owner[order]
    keyed = every ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed)
    fresh = np.ones(len(keyed), bool)
    fresh[order[1:]] = keyed[order[1:]] != keyed[order[:-1]]
    every, owner = every[fresh], owner[fresh]
    return every, np.searchsorted(owner, np.arange(len(block) + 1))


def signatures(sets: np.ndarray, cuts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """PartEnum signatures, the set that each belongs to, and each set's allowance.

    The highest bits of a signature name its partition. Linked sets agree on more
    partitions than the allowance of either, so each may do without that many.
    """
    sizes = np.diff(cuts)
    lows, differ = size_bands(percent, int(sizes.max(initial=1)))
    band = np.searchsorted(lows, sizes, "right") - 1
    out, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    member = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(sets)
    for step in (0, 1):
        target = band + step
        k = differ[target]
        base = k // 2 + 1
        spare = (base + 1) // _PER_SPARE
        # The next band has as many spare partitions or more.
        allowance = spare if step == 0 else allowance
        parts = np.where((k > 0) & (sizes > 0), base + spare, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        used = parts[member] > 0
        item, owner = spread[used], member[used]
        part = (item >> np.uint64(32)) % parts[owner].astype(np.uint64)
        cell = 3 * (first[owner] + part.astype(np.int64)) + (item % np.uint64(3)).astype(np.int64)
        sums = np.zeros(3 * first[-1], np.uint64)
        np.add.at(sums, cell, mix(item + np.uint64(7)))
        sums = sums.reshape(-1, 3)
        of_part = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(first[-1]) - first[of_part]
        place = (part + (target[of_part] << 32)).astype(np.uint64)
        # Both bands of a set must differ in the name, hence the last bit.
        name = (2 * part + target[of_part] % 2).astype(np.uint64) << np.uint64(_CONTENT_BITS)
        for n, (a, b) in enumerate(_SUBSETS):
            content = mix(sums[:, a] + sums[:, b] + mix(3 * place + np.uint64(n + 1)))
            out.append(name | content >> np.uint64(64 - _CONTENT_BITS))
            owners.append(of_part)
    return np.concatenate(out), np.concatenate(owners), allowance


def _set_columns(words: int, percent: int, also: str = ""):
    """Set size and fingerprint of each text, and if asked its signatures or shingles."""

    def make(texts: pa.Array):
        n, prints, lists, buckets, spares = [], [], [], [np.zeros(0, np.int16)], []
        for block in text_blocks(texts):
            sets, cuts = shingle_sets(block, words)
            sizes = np.diff(cuts)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets * np.uint64(5)))])
            n.append(sizes)
            prints.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + sizes.astype(np.uint64)).view(np.int64))
            if also == "shingles":
                lists.append((sets, sizes))
                bucket = (sets >> np.uint64(20)) % np.uint64(_BUCKETS) + np.repeat(np.arange(len(block)), sizes).astype(np.uint64) * np.uint64(_BUCKETS)
                counts = np.bincount(bucket.astype(np.int64), minlength=_BUCKETS * len(block))
                # A count cut off at the same height never shows a larger difference.
                buckets.append(np.minimum(counts, 32767).astype(np.int16))
            elif also:
                found, owner, spare = signatures(sets, cuts, percent)
                spares.append(spare)
                lists.append((found[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(block))))
        if not n:
            last = {"shingles": [pa.list_(pa.int64()), pa.list_(pa.int16())], "signatures": [pa.list_(pa.int64()), pa.int64()]}
            return [pa.array([], kind) for kind in [pa.int64(), pa.int64(), *last.get(also, [])]]
        if not also:
            return np.concatenate(n), np.concatenate(prints)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([size for _, size in lists]))])
        values = np.concatenate([value for value, _ in lists]).view(np.int64)
        out = [np.concatenate(n), np.concatenate(prints), pa.ListArray.from_arrays(offsets.astype(np.int32), values)]
        if also == "shingles":
            flat = np.concatenate(buckets)
            out.append(pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, _BUCKETS, dtype=np.int32), flat))
        else:
            out.append(np.concatenate(spares))
        return out

    return make


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Spark multiplies size estimates over joins and a checkpoint keeps them, so in
    a loop they would grow beyond all bounds. A table's size is that of its files.
    """
    path = new_work_dir(rows.sparkSession, "rows") + "/table"
    with shuffle_files_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the links (``a``, ``b``).

    In each round every component joins its smallest neighbour, and links inside a
    component go. No component is ever gathered in one place.
    """
    left = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("component", F.col("node"))
    while not left.isEmpty():
        parents = stored(left.groupBy("a").agg(F.min("b").alias("parent")))
        moved = lambda df, column: (
            df.join(parents.withColumnRenamed("a", column), column, "left")
            .withColumn(column, F.coalesce("parent", column))
            .drop("parent")
        )
        labels = stored(moved(labels, "component"))
        left = moved(moved(left, "a"), "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        left = stored(left.where("a != b").distinct())
    return labels


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with ``linked``: whether they are similar enough.

    Sets differ by at least as many shingles as their bucket counts do. This rules
    out most chance pairs without moving the sets themselves.
    """
    counts = lambda c: sets.select(F.col("print").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("buckets").alias(f"buckets_{c}"))
    apart = F.expr("aggregate(zip_with(buckets_a, buckets_b, (x, y) -> abs(x - y)), 0, (n, d) -> n + d)")
    sized = stored(
        pairs.join(counts("b"), "b").join(counts("a"), "a").select(
            "a", "b", ((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).alias("near")
        )
    )
    shared = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b") - shared
    near = sized.where("near").join(_side(sets, "b"), "b").join(_side(sets, "a"), "a")
    return near.select("a", "b", (100 * shared >= percent * total).alias("linked")).union(
        sized.where("not near").select("a", "b", F.lit(False))
    )


def _side(sets: DataFrame, name: str) -> DataFrame:
    """The sets, to be joined on the column ``name``."""
    return sets.select(F.col("print").alias(name), F.col("shingles").alias(f"set_{name}"))


def _mixed(groups: DataFrame) -> DataFrame:
    """Groups that still hold sets of different components."""
    by_key = "over (partition by key)"
    spread = groups.selectExpr("*", f"min(component) {by_key} as __low", f"max(component) {by_key} as __high")
    return spread.where("__low != __high").drop("__low", "__high")


def _link_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of all links between sets that share a group (``key``, ``print``).

    Large groups of copies hold too many pairs to compare each one. So the sets of a
    large group are compared with its centre only, the set that most groups held at
    the start. Those not linked to it can still be similar to others of the group, but
    only if they differ from the centre in the same shingles (``_shared_changes``).
    These form the groups of the next round, which no longer hold the centre.
    """
    labels = groups.select(F.col("print").alias("node"), F.col("print").alias("component")).limit(0)

    def place(rows: DataFrame) -> DataFrame:
        placed = rows.join(labels.withColumnRenamed("node", "print"), "print", "left")
        return placed.withColumn("component", F.coalesce("component", "print"))

    weights = groups.groupBy("print").agg(F.count("*").alias("weight"))
    groups = groups.join(weights, "print").selectExpr("*", "0 as apart", "0 as reach")
    small_group = 2
    while True:
        live = _mixed(place(groups)).withColumn("rank", F.struct("weight", "print"))
        live = stored(
            live.selectExpr(
                "*", "(max(rank) over (partition by key)).print as centre", f"count(*) over (partition by key) <= {small_group} as small"
            ).drop("rank")
        )
        if live.isEmpty():
            return labels
        if small_group > 2:
            # Few sets are left after the first round, and each comparison moves all given ones.
            sets = stored(sets.join(live.select("print").distinct(), "print", "left_semi"))
        rows = live.where("small").select("key", "print", "component", "apart", "reach")
        other = rows.select("key", *[F.col(c).alias(f"other_{c}") for c in rows.columns[1:]])
        # Sets can't differ by less than their distances from a third one do.
        pairs = rows.join(other, "key").where(
            "print < other_print and component != other_component and abs(apart - other_apart) <= least(reach, other_reach)"
        )
        family = live.where("not small and print != centre").select("centre", "print", "weight").distinct()
        pairs = pairs.select(F.col("print").alias("a"), F.col("other_print").alias("b")).union(family.select("centre", "print"))
        compared = stored(_compared(pairs.distinct(), sets, percent))
        labels = components(compared.where("linked").select("a", "b").union(labels.select("node", "component")))
        family = _mixed(place(family.withColumnRenamed("centre", "key"))).withColumnRenamed("key", "centre")
        family = family.join(compared.withColumnsRenamed({"a": "centre", "b": "print"}), ["centre", "print"])
        groups = _shared_changes(family.drop("component"), sets, percent)
        small_group = max(_SMALL_GROUP, small_group * _SMALL_GROWTH)


def _shared_changes(family: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups of sets that differ from their ``centre`` in the same shingle.

    Any two similar sets of a centre, one of them not ``linked`` to it, share a group.
    Take such sets x and y. The shingles in which they differ are those in which just
    one of them differs from the centre. If x and y had no such change in common, they
    would differ by at least as much as x and the centre, which is too much. The same
    sum shows how many changes they have in common: more than about half of those of a
    linked set, and all but ``reach`` of an unlinked one's, where ``reach`` is the most
    that a set can differ from a similar one. So if each set lists its changes from the
    rarest on, it can leave out as many at the end as it must share, less one.

    Sets ``far`` from the centre lack most of its shingles, which says little about them.
    They list only shingles of their ``own`` that the centre lacks. A similar set lacks at
    most ``miss`` of these, so ``miss`` and one more are enough. It has more than twice
    its own ``miss`` of such shingles itself, so all sets with as many list them too.
    """
    less, more = 100 - percent, 100 + percent
    rows = family.join(_side(sets, "print"), "print").join(_side(sets, "centre"), "centre")
    rows = rows.withColumns(
        {"own": F.array_except("set_print", "set_centre"), "n": F.size("set_print"), "n_centre": F.size("set_centre")}
    )
    rows = rows.selectExpr(
        "*", "2 * size(own) + n_centre - n as apart", f"cast({less} * n div {percent} as int) as reach", f"cast({less} * n div 100 as int) as miss"
    ).selectExpr(
        "centre", "print", "weight", "apart", "reach", "miss", "size(own) as n_own", "size(own) > miss + 2 * reach as far",
        f"if(linked, apart - ({more} * apart + {less} * (n_centre - n)) div {2 * more}, least(apart, reach + 1)) as listed",
        "own", "if(size(own) > miss + 2 * reach, array(), array_except(set_centre, set_print)) as lacking",
    )
    rows = rows.selectExpr(
        "centre", "print", "weight", "apart", "reach", "miss", "n_own", "far", "listed",
        "posexplode(concat(own, lacking)) as (at, shingle)",
    )
    rows = rows.withColumns({"key": F.xxhash64("centre", "shingle"), "is_own": F.expr("at < n_own")}).drop("at", "shingle")
    rows = rows.selectExpr("*", "count(*) over (partition by key) as sets").where("sets > 1")
    # Changes that no other set has come first in the list; they are gone by now.
    by_set = "over (partition by centre, print"
    order = f"{by_set} order by sets, key)"
    rows = rows.selectExpr(
        "*",
        f"apart - count(*) {by_set}) + row_number() {order} as place",
        f"n_own - count_if(is_own) {by_set}) + count_if(is_own) {order} as own_place",
    )
    return rows.where("not far and place <= listed or is_own and n_own > 2 * miss and own_place <= miss + 1").select("key", "print", "weight", "apart", "reach")


def _without_common(shared: DataFrame) -> DataFrame:
    """Signatures (``key``, ``print``) left when each set drops its most common partitions.

    A partition is as common as the signature of it that most sets have (``sets``).
    Each set drops as many as it has ``spare`` ones, and all signatures above the
    most common one left. Of two linked sets, take the one with the lower limit: it
    keeps a partition that both agree on, and the other set keeps its signature too.
    """
    slot = F.shiftrightunsigned("key", _CONTENT_BITS)
    rows = shared.repartition("print").select("*", slot.alias("slot"), (slot % 2).alias("band"), F.struct("sets", "key").alias("rank"))
    rows = rows.selectExpr("*", "max(rank) over (partition by print, band, slot) as top")
    rows = rows.selectExpr("*", "dense_rank() over (partition by print, band order by top desc) as place")
    rows = rows.selectExpr("*", "max(if(place = spare + 1, top, null)) over (partition by print, band) as highest")
    rows = rows.where("rank <= highest").selectExpr("key", "print", "min(print) over (partition by key) as low", "max(print) over (partition by key) as high")
    return rows.where("low != high").select("key", "print")


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row's key, its set size ``n_shingles`` and its ``component_id``.

    Rows link when ``100 * intersection >= percent * union`` of their shingle sets;
    ``component_id`` is the smallest key reachable over links. Rows with equal sets
    always link, and count as one set in the search. Texts that are NULL or have no
    words link with nothing.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similar-sets")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    fields = "n_shingles bigint, print bigint"
    add_columns(docs, "text", _set_columns(words, percent), fields, ["key"]).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    # Signatures that different sets share. Their full list is several times the
    # size of the text, so it goes straight to the shuffle and is never stored.
    by_signature = "over (partition by key)"
    signed = add_columns(docs, "text", _set_columns(words, percent, "signatures"), f"{fields}, signatures array<bigint>, spare bigint", [])
    common = signed.select("print", "spare", F.explode("signatures").alias("key")).selectExpr(
        "key", "print", "spare", f"min(print) {by_signature} as low", f"max(print) {by_signature} as high"
    ).where("low != high").select("key", "print", "spare").distinct().selectExpr("*", f"count(*) {by_signature} as sets")
    shared = stored(_without_common(common))

    candidates = stored(shared.select("print").distinct())
    ids = prints.join(candidates, "print", "left_semi").groupBy("print").agg(F.min("key").alias("key"))
    chosen = docs.join(ids.select(F.col("key").alias("id")), F.col("key").eqNullSafe(F.col("id")), "left_semi")
    sets = stored(add_columns(chosen, "text", _set_columns(words, percent, "shingles"), f"{fields}, shingles array<bigint>, buckets array<smallint>", []).join(
        candidates, "print", "left_semi"
    ).dropDuplicates(["print"]))

    labels = _link_groups(shared, sets, percent)
    grouped = prints.where("n_shingles > 0").groupBy("print").agg(F.min("key").alias("least"))
    grouped = grouped.join(labels.withColumnRenamed("node", "print"), "print", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = grouped.join(least, "component").select("print", "component_id")
    return (
        prints.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("print")).alias("print"))
        .join(found, "print", "left")
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return link_similar(read_table(spark, tables_dir, "documents"), words=4, percent=85)
