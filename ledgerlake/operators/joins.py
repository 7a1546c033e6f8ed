"""Join helpers that keep NULL keys out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import materialize

# Keys that take up to this many bytes as text are broadcast.
BROADCAST_BYTES = 64 << 20
# So many hashes of repeated keys are broadcast at most; they take about 60 bytes each in memory.
BROADCAST_HASHES = 8_000_000


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``), with NULL-key rows routed
    around the join.

    A NULL key never matches, yet a shuffle join would send every NULL-key
    row to the same partition; orphan rows with no customer can be a large
    share of a table. They are appended with NULL right-side columns instead.
    """
    extra = [(c, t) for c, t in right.dtypes if c != key]
    matched = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.filter(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(t).alias(c) for c, t in extra]
    )
    return matched.unionByName(unmatched)


def anti_join_on_keys(
    left: DataFrame, right: DataFrame, keys: list[str], broadcast_bytes: int | None = None
) -> DataFrame:
    """``left`` rows whose keys have no equal row in ``right``.

    A row with a NULL key part can never match, so it is passed through
    without taking part in the shuffle. With ``broadcast_bytes``, the
    distinct keys of ``right`` are measured first and, up to that size, broadcast:
    ``left`` is then filtered where it lies, without being shuffled. Above
    the bound the join shuffles both sides as usual.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    probe = right.select(*keys).filter(~null_key).distinct()
    if broadcast_bytes is not None:
        probe = _broadcast_if_small(probe, broadcast_bytes)
    kept = left.filter(~null_key).join(probe, keys, "left_anti").select(*left.columns)
    return kept.unionByName(left.filter(null_key))


def rows_of_big_matching_small(big: DataFrame, small: DataFrame, keys: list[str], broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The ``keys`` of ``big`` that also occur in ``small``.

    ``small``'s distinct keys are measured; up to ``broadcast_bytes`` they
    are broadcast and ``big`` is filtered where it lies. Otherwise both are
    shuffled on the keys.
    """
    side = _broadcast_if_small(small.select(*keys).dropna().distinct(), broadcast_bytes)
    return big.select(*keys).dropna().join(side, keys, "left_semi").distinct()


def rows_with_key_among(tables: list[DataFrame], wanted: DataFrame, keys: list[str], broadcast_bytes: int = BROADCAST_BYTES) -> list[DataFrame]:
    """The rows of each table whose ``keys`` occur in ``wanted``.

    ``wanted``'s distinct keys are measured; up to ``broadcast_bytes`` they are broadcast and
    the tables are filtered where they lie.
    """
    side = _broadcast_if_small(wanted.select(*keys).dropna().distinct(), broadcast_bytes)
    return [rows.join(side, keys, "left_semi") for rows in tables]


def split_repeated(rows: DataFrame, keys: list[str], most: int = BROADCAST_HASHES) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key no other row has, and all others.

    Only short hashes of the keys are shuffled to tell them apart, so rows of the first part
    can stay where they lie. Where two keys share a hash, their rows count as
    others. With more than ``most`` repeated hashes, all rows do. No key part may be NULL.
    """
    short = F.hash(*keys)
    repeated = materialize(rows.groupBy(short.alias("_hash")).count().where("count > 1").select("_hash"))
    if repeated.count() > most:
        return rows.where(F.lit(False)), rows
    single, others = (rows.join(F.broadcast(repeated), short == F.col("_hash"), how) for how in ("left_anti", "left_semi"))
    return single, others


def _broadcast_if_small(keys: DataFrame, most_bytes: int) -> DataFrame:
    """``keys``, stored, and marked for broadcast if their text and 16 bytes a row fit ``most_bytes``."""
    stored = materialize(keys)
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in keys.columns), F.lit(16))
    size = stored.agg(F.sum(row.cast("bigint"))).first()[0] or 0
    return F.broadcast(stored) if size <= most_bytes else stored
