"""A set of 64-bit codes as a bitmap of fixed size, for tasks to sift rows by before a shuffle.

A code has two places in the bitmap. Codes that are not in the set pass by
chance at times, so what passes still has to meet the set itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # digits of a place; the bitmap takes 16 MB
ROW = 2 ** 15  # bits of one row that Spark aggregates


def bitmap_of(codes: DataFrame) -> np.ndarray:
    """The bitmap of the codes in column ``code``."""
    low, high = (F.shiftrightunsigned("code", n).bitwiseAND(2 ** BITS - 1) + 1 for n in (0, BITS))
    places = codes.select(F.explode(F.array(low, high)).alias("place"))
    rows = (places.groupBy(F.bitmap_bucket_number("place").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bitmap = np.zeros(2 ** BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["row"] - 1) * ROW // 8
        bitmap[start:start + ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code (unsigned) may be in the set; those in it always are."""
    def bit(places: np.ndarray) -> np.ndarray:
        return bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1

    mask = np.uint64(2 ** BITS - 1)
    return bit(codes & mask) & bit(codes >> np.uint64(BITS) & mask) == 1
