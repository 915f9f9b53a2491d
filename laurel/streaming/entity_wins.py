"""Per-entity nomination and win counts kept up to date from a stream of links.

Links stream in as files. Each micro-batch is handled as a batch job:

1. the batch's links meet the stored nominations (for the outcome) and
   entities (for existence). When the batch's ids fit the broadcast
   threshold they filter the stored tables where they lie, so a small batch
   costs a scan of those tables' key columns, never a shuffle of them;
2. the batch's counts per entity are added to the entity's current counts;
3. the new totals of the touched entities become a batch of their own in a
   table that grows batch by batch (``laurel.sources.batches``); every
   few batches the batch holds the totals of all entities and is marked as a
   snapshot, so reads of the current totals start there.

The running counts therefore live in the shared folder, and Spark's stream
checkpoint records which files each epoch read. A restart re-runs at most
the last epoch; if that epoch was finished, it writes nothing, so no link
is ever counted twice. A stream with a new checkpoint adds every link it reads
to the stored counts. The current counts are the newest row per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laurel.functions.sentinels import is_true
from laurel.operators.keep_first import keep_first
from laurel.operators.skew import fits_broadcast
from laurel.sources import batches
from laurel.sources.schema import STORED
from laurel.sources.tables import Catalogue

COUNTS = T.StructType([T.StructField("entity_id", T.StringType()),
                       T.StructField("nominations", T.LongType()),
                       T.StructField("wins", T.LongType())])


def _restrict(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of a stored table whose key is among ``keys`` (broadcast when they fit)."""
    keys = keys.select(key).distinct()
    return table.join(F.broadcast(keys) if fits_broadcast(keys) else keys, key, "left_semi")


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest counts, one row per entity."""
    df = (batches.read(spark, root, "counts", COUNTS, with_batch=True)
          .withColumn("newest", -F.col("batch")))
    return keep_first(df, ["entity_id"], ["newest"], ["nominations", "wins"]).select(*COUNTS.fieldNames())


def add_batch(spark: SparkSession, links: DataFrame, cat: Catalogue, root: str, origin: str | int,
              snapshot_every: int = 50) -> bool:
    """Add the batch of links known as ``origin`` (a number, or a stream and its epoch) to the running counts.

    Every ``snapshot_every`` batches the batch carries the totals of every
    entity and is marked as a snapshot, so reading the current counts never
    goes back further than the last snapshot. Returns False without writing
    when that batch is counted already.
    """
    number = batches.begin(spark, root, origin)
    if number is None:
        return False
    links = links.select("entity_id", "nomination_id").persist()
    try:
        outcomes = _restrict(cat.nomination.select("nomination_id", is_true("won").alias("won")),
                             links, "nomination_id")
        existing = _restrict(cat.entity.select("entity_id"), links, "entity_id")
        counted = links.join(outcomes, "nomination_id").join(existing, "entity_id", "left_semi")
        added = counted.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_add"),
                                                 F.count_if("won").alias("w_add"))
        snapshot = snapshot_every > 0 and number % snapshot_every == 0
        current = current_counts(spark, root)
        before = current if snapshot else _restrict(current, added, "entity_id")
        totals = (added.join(before, "entity_id", "full")
                  .select("entity_id",
                          (F.coalesce("nominations", F.lit(0)) + F.coalesce("n_add", F.lit(0)))
                          .alias("nominations"),
                          (F.coalesce("wins", F.lit(0)) + F.coalesce("w_add", F.lit(0))).alias("wins")))
        batches.write({"counts": totals}, root, number)
        batches.finish(spark, root, number, origin, snapshot)
    finally:
        links.unpersist()
    return True


def stream_entity_wins(spark: SparkSession, links_source: str, cat: Catalogue, root: str,
                       checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Start the running count; returns the streaming query handle."""
    links = (spark.readStream.schema(STORED["nomination_entity"])
             .option("maxFilesPerTrigger", files_per_batch).parquet(links_source))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        add_batch(session, batch, cat, root, batches.stream_epoch(session, checkpoint, epoch_id))

    writer = (links.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint).queryName("entity_wins"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, links_source: str, cat: Catalogue, root: str,
               checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Count every link file present in ``links_source``, then return the current counts."""
    query = stream_entity_wins(spark, links_source, cat, root, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_counts(spark, root)
