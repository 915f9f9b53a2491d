"""Tables that grow batch by batch, each batch a partition of every table.

Spark writes the partitions (``partitionBy`` with dynamic overwrite), so a batch
that is repeated after a stop replaces its own rows and nothing else. A small
table, ``_batches``, says who wrote which batch: one row when a batch begins, one
when all its tables are written. Readers leave out batches without the second
row, so they see a batch in all tables or in none.

A batch is known by its origin, such as a stream and its epoch. An origin that
comes again gets the number it had. A store has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laurel.sources.store import exists

_LOG = "_batches"
_LOG_SCHEMA = "batch long, origin string, finished boolean, snapshot boolean"


def _log(spark: SparkSession, root: str) -> list[Row]:
    path = f"{root}/{_LOG}"
    return spark.read.schema(_LOG_SCHEMA).parquet(path).collect() if exists(spark, path) else []


def _note(spark: SparkSession, root: str, *row) -> None:
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{_LOG}")


def stream_epoch(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """Origin of a streamed batch: the id that Spark keeps in the stream's checkpoint, and the epoch."""
    stream = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
    return f"{stream}-{epoch}"


def begin(spark: SparkSession, root: str, origin: str | int) -> int | None:
    """The number to write the batch of ``origin`` under, or None when it is finished already."""
    log = _log(spark, root)
    own = [row for row in log if row["origin"] == str(origin)]
    if any(row["finished"] for row in own):
        return None
    if own:
        return own[0]["batch"]
    number = max((row["batch"] for row in log), default=0) + 1
    _note(spark, root, number, str(origin), False, False)
    return number


def write(tables: dict[str, DataFrame], root: str, batch: int) -> None:
    """Write a batch's rows of every table, in place of those of an interrupted try."""
    for name, df in tables.items():
        (df.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/{name}"))


def finish(spark: SparkSession, root: str, batch: int, origin: str | int, snapshot: bool = False) -> None:
    """Show a written batch to readers; a ``snapshot`` makes all earlier ones needless."""
    _note(spark, root, batch, str(origin), True, snapshot)


def last_snapshot(spark: SparkSession, root: str) -> int:
    """The newest finished batch that holds a whole snapshot (0 when none)."""
    return max((row["batch"] for row in _log(spark, root) if row["snapshot"]), default=0)


def read(spark: SparkSession, root: str, table: str, schema: T.StructType, with_batch: bool = False) -> DataFrame:
    """Rows of the finished batches of one table, from the last snapshot on (none when nothing is finished)."""
    return read_all(spark, root, {table: schema}, with_batch)[table]


def read_all(spark: SparkSession, root: str, schemas: dict[str, T.StructType],
             with_batch: bool = False) -> dict[str, DataFrame]:
    """``read`` for several tables, which all show the same batches."""
    log = _log(spark, root)
    finished = {row["batch"] for row in log if row["finished"]}
    first = max((row["batch"] for row in log if row["snapshot"]), default=0)
    open_batches = sorted({row["batch"] for row in log} - finished)
    tables = {}
    for table, schema in schemas.items():
        columns = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        if finished:
            rows = spark.read.schema(columns).parquet(f"{root}/{table}").where(F.col("batch").between(first, max(finished)))
            rows = rows.where(~F.col("batch").isin(open_batches)) if open_batches else rows
        else:
            # The filter tells the optimizer that there are no rows, so joins with them fall away.
            rows = spark.createDataFrame([], columns).where(F.lit(False))
        tables[table] = rows if with_batch else rows.drop("batch")
    return tables
