"""A bit table of fixed size that tells tasks which ids may belong to a large set.

It lets some ids through that are not in the set, and never holds back one that is. Its
size does not depend on the set, so it can be sent to all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK_BITS = 1 << 15


def bit_table(rows: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits, a multiple of 32,768, with one set for each ``id`` of ``rows``."""
    slot = F.shiftrightunsigned("id", 20) % bits + 1
    chunks = rows.groupBy(F.bitmap_bucket_number(slot).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("set"))
    table = np.zeros((bits // _CHUNK_BITS, _CHUNK_BITS // 8), np.uint8)
    # `bits` / 8 bytes at most, whatever the number of rows.
    for chunk, found in chunks.collect():
        table[chunk - 1] = np.frombuffer(found, np.uint8)
    return table.ravel()


def in_table(ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each id may be in the set."""
    slot = (ids >> np.uint64(20)) % np.uint64(8 * len(table))
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
