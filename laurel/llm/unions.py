"""Comparisons in groups of bounded size, and their links as stars instead of pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048  # rows of either side that are compared at once


def union_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each position over the links a-b."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (before == root).all():
            break
    return root


def star_links(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Rows (``node``, ``root``) that connect what the links a-b connect, at most one per id."""
    root = union_roots(len(ids), a, b)
    linked = np.unique(np.r_[a, b]).astype(np.int64)
    return pd.DataFrame({"node": ids[linked], "root": ids[root[linked]]})


def in_blocks(left: DataFrame, right: DataFrame, key: str,
              row_id: str) -> tuple[DataFrame, DataFrame]:
    """Deal two sides of a comparison into groups of bounded size.

    Every left row meets every right row of the same ``key`` in exactly one
    group (``key``, ``_l``, ``_r``). Keys with many rows are cut into blocks
    of about ``BLOCK_ROWS``, and the other side is repeated for each.
    """
    counts = (left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_nl"))
              .join(right.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_nr")), key))

    def dealt(side: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        # Renamed, so that two sides cut from the same table stay distinct columns.
        fresh = side.select([F.col(c).alias(c) for c in side.columns])
        return (fresh.join(counts, key)
                .withColumn(own, F.pmod(F.xxhash64(row_id), F.col(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other).cast("int") - 1)))
                .drop("_nl", "_nr"))

    return dealt(left, "_l", "_nl", "_r", "_nr"), dealt(right, "_r", "_nr", "_l", "_nl")
