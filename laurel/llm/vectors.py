"""Shared helpers for tables of embedding vectors.

A vector takes part in comparisons when it has an id, is not null or zero,
holds no null or non-finite component, and has the most common length of its
table. An id that repeats counts once, with the smallest of its vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row (``vec_id`` long, ``vector`` array of double) per id that can be compared."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    common = (sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1))
    return sound.join(F.broadcast(common), F.size("vector") == F.col("n"), "left_semi")


def unit_rows(column: object) -> np.ndarray:
    """Stack a column of vectors into a matrix of unit rows."""
    x = np.stack(column).astype(np.float64)
    # Scaled first, so that neither tiny nor huge components lose the length.
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))
