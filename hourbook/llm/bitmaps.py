"""A bitmap of fixed size that says which keys a table may hold.

It never misses a key that is there, and may take others for present. So it can drop rows before a
shuffle that a join would drop after it, and its size does not grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
_BUCKET_BYTES = 4096


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Mark every non-null integer of ``column``, folded to ``BITS`` places. Integers should be hashes."""
    place = F.pmod(F.col(column).cast("long"), F.lit(BITS)) + 1
    rows = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    out = np.zeros(BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * _BUCKET_BYTES
        out[start : start + _BUCKET_BYTES] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be in the table that the bitmap was made of."""
    place = keys.astype(np.int64) % BITS
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
