"""Consecutive numbering 1, 2, 3, ... by a total order, without one task.

An unpartitioned ``row_number()`` window moves every row to a single task.
Instead the rows are range-partitioned by the order, numbered within their
partition, and shifted by the row counts of all earlier partitions. Only
one row per partition (its count) is ever gathered, so the numbering scales
with the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.session import reliable_checkpoint


def number_rows(df: DataFrame, order: Sequence[str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ascending).

    ``order`` must be a total order (unique across rows). The numbered
    frame is checkpointed, so a recomputed task can never renumber rows.
    """
    order = list(order)
    # monotonically_increasing_id is (partition index << 33) + position in the
    # partition, so after a range shuffle and a local sort it yields each
    # row's position inside its partition without another shuffle.
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges keep their order.
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33) + 1))
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it stays tiny whatever the data size.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))
