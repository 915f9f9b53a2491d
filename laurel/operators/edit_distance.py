"""Pairs of distinct strings at edit distance exactly one.

Uses deletion neighbourhoods instead of comparing all pairs: two strings of
equal length differ by one replacement exactly when deleting the same
position from both gives the same text, and a string is one insertion away
from a longer one exactly when it equals a one-character deletion of it.
Both tests are equality joins on generated keys, so only true pairs meet.
Lengths and positions count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DELETIONS = ("transform(sequence(1, length(s)), "
              "i -> named_struct('pos', i, 'key', concat(substr(s, 1, i - 1), substr(s, i + 1))))")


def one_edit_pairs(strings: DataFrame, col: str) -> DataFrame:
    """``a``, ``b`` (a < b) for every pair of distinct values at edit distance 1."""
    s = strings.select(F.col(col).alias("s")).where(F.col("s").isNotNull()).distinct()
    deletions = (s.where(F.length("s") > 0)
                 .select("s", F.explode(F.expr(_DELETIONS)).alias("d"))
                 .select("s", F.col("d.pos").alias("pos"), F.col("d.key").alias("key")))
    x, y = deletions.alias("x"), deletions.alias("y")
    replaced = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.pos") == F.col("y.pos"))
                       & (F.col("x.s") < F.col("y.s")))
                .select(F.col("x.s").alias("a"), F.col("y.s").alias("b")))
    inserted = (s.alias("short").join(deletions.alias("long"), F.col("short.s") == F.col("long.key"))
                .select(F.least("short.s", "long.s").alias("a"),
                        F.greatest("short.s", "long.s").alias("b")))
    return replaced.unionByName(inserted).distinct()
