"""Top-k per group with a rank column.

``row_number()`` filtered by ``<= k`` lets Spark insert a partial
``WindowGroupLimit`` before the shuffle: every task keeps at most k rows per
group, so a group holding a third of the data still ships only k rows per
task to the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                    k: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; add ``rank`` 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global first ``k`` rows by ``order`` (planned as a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)
