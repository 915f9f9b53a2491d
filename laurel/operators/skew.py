"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of the big side becomes a third of the work on one core. Here the
keys holding more than ``share`` of the big side's rows are found first
(a grouped count, pre-aggregated per task); there are fewer than
``1 / share`` of them, a proven size, so they are broadcast. Their rows get
a salt that cuts each hot key into pieces of at most ``share`` of the rows,
the matching row of the small side is repeated once per piece, and one
shuffle join on key and salt does the rest. Rows without a key match
nothing and are spread by salt too.

When Spark's own size estimate of the small side is within the broadcast
threshold, the whole small side is broadcast instead: nothing shuffles, so
no key can gather in one task, and the count of the keys is saved.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laurel.session import stored, work_dir

DEFAULT_SHARE = 0.001


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``df`` is within the broadcast threshold.

    The estimate is the optimizer's statistic for the plan (an upper bound
    for filters and projections of a scan). Sessions that do not expose it
    are treated as too large.
    """
    try:
        session = df.sparkSession._jsparkSession
        threshold = int(session.sessionState().conf().autoBroadcastJoinThreshold())
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except AttributeError:
        return False
    return 0 < threshold and size <= threshold


def hot_keys(big: DataFrame, key: str | Sequence[str], share: float = DEFAULT_SHARE) -> DataFrame:
    """Keys of ``big`` with more than ``share`` of its rows (fewer than 1/share of them).

    ``_pieces`` is the number of salted pieces that leaves each with at most
    ``share`` of the rows.
    """
    return hot_counts(big.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("_rows")), key, share)


def hot_counts(counts: DataFrame, key: str | Sequence[str], share: float = DEFAULT_SHARE) -> DataFrame:
    """``hot_keys`` from counts that are known already: one row per key with its number of ``_rows``."""
    # The total comes from the same counts, so Spark reuses their shuffle.
    total = counts.select(F.sum("_rows")).scalar()
    return (counts.where(F.col("_rows") > total * share)
            .select(*_keys(key), F.ceil(F.col("_rows") / (total * share)).cast("int").alias("_pieces")))


def skew_join(big: DataFrame, small: DataFrame, key: str | Sequence[str], how: str = "inner",
              share: float = DEFAULT_SHARE, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` cut into salted pieces.

    ``small`` must hold at most one row per key (a dimension keyed by its
    id). ``how`` is one of inner, left, left_semi, left_anti. ``hot`` may
    pass hot keys found earlier (e.g. once for an iterative job).
    """
    cols = _keys(key)
    if fits_broadcast(small):
        return big.join(F.broadcast(small), cols, how)
    hot = F.broadcast(hot if hot is not None else hot_keys(big, cols, share))
    spread = [F.col(f"`{f.name}`") for f in big.schema.fields
              if f.name not in cols and isinstance(f.dataType, (T.AtomicType, T.ArrayType))]
    no_key = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in cols))
    pieces = F.when(no_key, F.lit(round(1 / share))).otherwise(F.coalesce("_pieces", F.lit(1)))
    left = (big.join(hot, cols, "left")
            .withColumn("_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *spread), pieces).cast("int"))
            .drop("_pieces"))
    right = (small.join(hot, cols, "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)))
             .drop("_pieces"))
    return left.join(right, [*cols, "_salt"], how).drop("_salt")


class DealtRows:
    """Rows written once in the places where ``key`` needs them, for many joins with changing values.

    ``skew_join`` shuffles the big side again in each round of an iterative job.
    Here only the values travel: the rows lie in buckets by key, those of hot
    keys by key and salt.
    """

    def __init__(self, rows: DataFrame, key: str, name: str) -> None:
        spark = rows.sparkSession
        self.key = key
        self.hot = F.broadcast(stored(hot_keys(rows, key), "hot_keys"))
        salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_pieces", F.lit(1))).cast("int")
        salted = rows.join(self.hot, key, "left").withColumn("_salt", salt).drop("_pieces")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = work_dir(spark, name, fresh=True)
        self.table = f"{name}_{folder.rsplit('/', 1)[1]}"
        (salted.repartition(buckets, key, "_salt").write.bucketBy(buckets, key, "_salt").sortBy(key, "_salt")
         .option("path", f"{folder}/table").saveAsTable(self.table))
        self.rows = spark.table(self.table)

    def join(self, values: DataFrame) -> DataFrame:
        """The rows with the columns of ``values``, which has at most one row per key."""
        spread = (values.join(self.hot, self.key, "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))).drop("_pieces"))
        return self.rows.join(spread, [self.key, "_salt"]).drop("_salt")

    def forget(self) -> None:
        """Take the table's name out of the session's catalog; its files stay."""
        self.rows.sparkSession.sql(f"DROP TABLE {self.table}")
