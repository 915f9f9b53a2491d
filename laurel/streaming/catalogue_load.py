"""Maintain the catalogue continuously from sheet rows arriving as a stream.

The sheet is read as a file stream with the declared sheet schema; every
micro-batch is merged into the stored catalogue by
``laurel.plans.incremental.merge_batch``. Spark's checkpoint records which
files each epoch read; the store records which epochs of which stream are
merged, so a restart re-runs at most the last epoch and that re-run either
finds it merged and writes nothing or replaces its own unfinished rows. A
stream with a new checkpoint adds to what the store holds. Files must arrive in sheet
order (each new file's rows after every earlier row), as an export
appends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.plans.incremental import merge_batch, table_counts
from laurel.sources import batches
from laurel.sources.schema import SHEET


def stream_catalogue_load(spark: SparkSession, source: str, root: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True):
    """Start the stream; with ``available_now`` it stops once every file is merged.

    Returns the streaming query handle.
    """
    rows = (spark.readStream.schema(SHEET).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        merge_batch(session, root, batch, batches.stream_epoch(session, checkpoint, epoch_id))

    writer = (rows.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint)
              .queryName("catalogue_load"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, source: str, root: str, checkpoint: str,
               files_per_batch: int = 1) -> DataFrame:
    """Merge every file present in ``source``, then return the row count per table."""
    query = stream_catalogue_load(spark, source, root, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table_counts(spark, root)
