"""Spread documents over shards by weighted hash draws down a tree.

The tree has regions, racks in them and shards in these. At each level every
child draws a number from the document's id and its own name, scaled by the
weight below it, and the highest draw wins. When a weight changes, only
documents won or lost by the changed subtree move; all other draws stay as they
were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

# (region, rack, shard, weight); names are unique within their parent.
Leaf = tuple[str, str, int, float]


# Shards that a store begins with; later ones are added one by one.
BUILT = 16


def even_tree(shards: int, built: int = BUILT, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Leaf]:
    """Shards 0 to ``shards - 1`` of equal weight.

    The first ``built`` fill rack after rack. Each later one is a region of its own, so it
    takes documents from all others and none move between these, whatever the
    number of shards. A shard added to an old region would raise that region's weight
    and draw documents to its other shards as well.
    """
    rack = [k // shards_per_rack for k in range(min(shards, built))]
    first = [(f"region-{r // racks_per_region}", f"rack-{r}", k, 1.0) for k, r in enumerate(rack)]
    return first + [(f"region-new-{k}", "rack-0", k, 1.0) for k in range(built, shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """ln(u) / weight for a uniform u of the key and name; the highest draw wins.

    Weighted like this, each child wins in proportion to its weight.
    """
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.log(u) / F.lit(float(weight))


def _winner(key: Column, children: dict[str, float], results: dict[str, Column]) -> Column:
    """The result that belongs to the child with the highest draw."""
    if len(children) == 1:
        return next(iter(results.values()))
    names = sorted(children)
    draws = F.array(*[F.struct(_draw(key, n, children[n]).alias("draw"), F.lit(k).alias("child")) for k, n in enumerate(names)])
    best = F.array_max(draws)["child"]
    out = F.when(best == 0, results[names[0]])
    for k, name in enumerate(names[1:], 1):
        out = out.when(best == k, results[name])
    return out


def tree_shard(key: Column, tree: Sequence[Leaf]) -> Column:
    """Shard of each key: draws among regions, then racks, then shards.

    Leaves of weight 0 get nothing. Keys that are NULL count as one key.
    """
    leaves = [leaf for leaf in tree if leaf[3] > 0]
    if not leaves:
        raise ValueError("the tree has no shard with a weight above 0")
    key = F.coalesce(key.cast("string"), F.lit(""))

    def descend(part: list[Leaf], level: int, path: str) -> Column:
        if level == 3:
            return F.lit(part[0][2])
        groups: dict[str, list[Leaf]] = {}
        for leaf in part:
            groups.setdefault(f"{path}/{leaf[level]}", []).append(leaf)
        weights = {name: sum(leaf[3] for leaf in group) for name, group in groups.items()}
        return _winner(key, weights, {name: descend(group, level + 1, name) for name, group in groups.items()})

    return descend(leaves, 0, "").cast("int")


def number_rows(rows: DataFrame, group: str, into: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in ``into``.

    Rows are numbered inside the partition they lie in, and each partition's
    numbers begin after those of the partitions before it. So a group of any size
    is numbered by many tasks. The rows are stored first, as both passes must
    see the same partitions.
    """
    stored = materialize(rows.withColumn("__at", F.monotonically_increasing_id()))
    stored = stored.withColumn("__part", F.shiftright("__at", 33))
    counts = stored.groupBy(group, "__part").agg(F.count("*").alias("__rows"))
    before = "coalesce(sum(__rows) over (partition by `{0}` order by __part rows between unbounded preceding and 1 preceding), 0)"
    firsts = counts.select(group, "__part", F.expr(before.format(group)).alias("__first"))
    inside = f"row_number() over (partition by `{group}`, __part order by __at) - 1"
    return (
        stored.withColumn("__inside", F.expr(inside))
        .join(firsts, [group, "__part"])
        .withColumn(into, (F.col("__first") + F.col("__inside")).cast("bigint"))
        .select(*[c for c in rows.columns if c.lower() != into.lower()], into)
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = BUILT, built: int = BUILT) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added.

    The store began with ``built`` shards, or with ``shards`` if these are fewer; keep
    ``built`` as it is when shards are added. ``grown_shard`` is then the ``shard`` of the next
    count, and only documents that the added shard takes move. The document id and the
    number of shards decide alone. NULL ids count as one id, repeated rows go to one
    shard, NULL texts have size 1, and a text's length plays no part.
    """
    built = min(built, shards)
    tree, grown = even_tree(shards, built), even_tree(shards + 1, built)
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        tree_shard(F.col("doc_id"), tree).alias("shard"),
        tree_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return number_rows(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
