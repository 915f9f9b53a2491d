"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source has a weight. The mix as a whole takes ``total`` times the words
of the corpus; a source's target is its share of that by weight, but at most
``repeats`` times the words it has, and what it cannot supply goes to the
other sources by weight. Targets become integer numbers of equal blocks of
words: first per source, then per shard of a source, each time by highest
quotients. Within a shard the documents stand in a seeded order, and the
shard's blocks are laid end to end from a seeded place, wrapping around when
the quota exceeds the shard. A document's share of those blocks is plain
arithmetic on its running word offset, so no row per block is ever made.

Sizes are summed per source and shard before anything is shuffled, and the
running offsets are per shard, so a source with a third of all documents is
spread over ``SHARDS`` tasks. Everything is DataFrame expressions.

Defined cases: null text has size 0 and is never taken from; a null source is
a source of its own, last in order; repeated rows are each a document; an
empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 256
BLOCK_WORDS = 8


def word_count(text: str | Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = (5, 2, 1), total: float = 1.5,
                   repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code-point order, null last. The
    sources filled to their limit are those that would exceed it even when
    every source with a lower limit per weight is full, so one pass in that
    order finds where sharing the excess again and again would end.
    """
    ranked = sources.withColumn("_i", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.select("source", "source_size", (F.col("source_size") * repeats).alias("_limit"),
                             F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                          (F.col("_i") % len(weights) + 1).cast("int")).alias("_w"))
    order = Window.orderBy(F.col("_limit") / F.col("_w"))
    everything = Window.partitionBy()
    placed = (weighted
              .withColumn("_sum", F.sum("source_size").over(everything) * total)
              .withColumn("_rest", F.sum("_w").over(everything) - F.sum("_w").over(order))
              .withColumn("_full", F.sum("_limit").over(order) + F.col("_limit") / F.col("_w") * F.col("_rest")
                          <= F.col("_sum")))
    left = F.col("_sum") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    return placed.select("source", "source_size",
                         F.when(F.col("_full"), F.col("_limit"))
                         .otherwise(left * F.col("_w") / F.sum(F.when(~F.col("_full"), F.col("_w"))).over(everything))
                         .alias("target"))


def highest_quotients(cells: DataFrame, group: Sequence[str], votes: str, seats: str, name: str) -> DataFrame:
    """Add ``name`` = seats of each cell by Sainte-Laguë within its ``group``.

    ``votes`` are the cell's claim, ``seats`` the group's number of seats. A
    cell's k-th seat has the quotient votes / (2k - 1), and the group's
    ``seats`` highest quotients win. Rounding each fair share gives nearly
    all of them; only the seats around that share are listed and ranked.
    """
    whole = Window.partitionBy(*group)
    shared = (cells.withColumn("_cell", F.row_number().over(whole.orderBy(F.xxhash64(*cells.columns), *cells.columns)))
              .withColumn("_part", F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(whole)), F.lit(0.0)))
              .withColumn("_fair", F.floor(F.col("_part") * F.col(seats) + 0.5))
              .withColumn("_off", F.abs(F.sum("_fair").over(whole) - F.col(seats)) + F.count(F.lit(1)).over(whole))
              .withColumn("_reach", F.ceil(F.col("_part") * F.col("_off")) + 1)
              .withColumn("_sure", F.greatest(F.col("_fair") - F.col("_reach"), F.lit(0))))
    open_seats = F.col(seats) - F.sum("_sure").over(whole)
    listed = (shared.withColumn("_open", open_seats)
              .withColumn("_k", F.explode(F.sequence(F.col("_sure") + 1, F.col("_fair") + F.col("_reach"))))
              .withColumn("_rank", F.row_number().over(
                  whole.orderBy((F.col(votes) / (2 * F.col("_k") - 1)).desc(), "_cell", "_k"))))
    won = F.count_if((F.col("_rank") <= F.col("_open")) & (F.col(votes) > 0))
    return (listed.groupBy(*cells.columns, "_cell", "_sure").agg(won.alias("_won"))
            .withColumn(name, (F.col("_sure") + F.col("_won")).cast("long"))
            .drop("_cell", "_sure", "_won"))


def source_blocks(sources: DataFrame, weights: Sequence[int], total: float, repeats: float,
                  block_words: int) -> DataFrame:
    """Add ``target`` and ``_blocks``, the target as a number of blocks, to one row per source."""
    targets = source_targets(sources, weights, total, repeats)
    return highest_quotients(
        targets.withColumn("_all", F.round(F.sum("target").over(Window.partitionBy()) / block_words)),
        [], "target", "_all", "_blocks").drop("_all")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), total: float = 1.5, repeats: int = 2,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """Return every row of ``docs`` with ``source_size``, ``target`` and ``taken``.

    ``docs`` holds ``doc_id``, ``source`` and ``size`` (in words) beside any
    other columns. ``taken`` is the number of the document's words that the
    mix takes, repeats counted, at most ``repeats`` times its size.
    """
    rows = docs.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SHARDS)).cast("int"))
    # One row per source and shard: never more than SHARDS per source.
    shards = stored(rows.groupBy("source", "_shard").agg(F.sum("size").alias("_words")), "mixing")
    blocks = source_blocks(shards.groupBy("source").agg(F.sum("_words").alias("source_size")),
                           weights, total, repeats, block_words)
    quotas = highest_quotients(
        shards.withColumnRenamed("source", "_source")
        .join(blocks, F.col("_source").eqNullSafe(F.col("source"))).drop("_source"),
        ["source"], "_words", "_blocks", "_quota")
    quotas = stored(quotas.select(
        F.col("source").alias("_source"), F.col("_shard").alias("_s"), "source_size", "target", "_words",
        F.least(F.col("_quota") * block_words, F.col("_words") * repeats).alias("_take"),
        F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), F.greatest("_words", F.lit(1))).alias("_from")), "mixing")
    order = Window.partitionBy("source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = (rows.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_s")))
              .withColumn("_laps", F.coalesce(F.try_divide("_take", "_words").cast("long"), F.lit(0)))
              .withColumn("_rest", F.col("_take") - F.col("_laps") * F.col("_words")))

    def covered(start: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("_end"), start + F.col("_rest"))
                          - F.greatest(F.col("_end") - F.col("size"), start))

    return placed.select(
        *[F.col(f"`{c}`") for c in docs.columns], "source_size", "target",
        (F.col("_laps") * F.col("size") + covered(F.col("_from")) + covered(F.col("_from") - F.col("_words")))
        .cast("long").alias("taken"))


def repeat_as_mixed(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), total: float = 1.5, repeats: int = 2,
                    block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: whole documents, repeated or left out so that each source meets its target.

    Keeps the columns of ``docs``. Every document of a source is expected as
    often as the source's blocks go into its words. The part of that after
    whole copies is settled by a systematic draw through the source from short
    to long documents: neighbours have nearly the same length, so what one
    lacks the next makes up for, whatever the lengths.
    """
    plain = docs.select([F.col(f"`{c}`").alias(f"in_{c}") for c in docs.columns])
    # Cells in order of length, each split so that no task gets all documents of one length.
    # The key of a source is never null, so texts stay where they are between the window and the join.
    source_key = F.concat(F.when(F.col("in_source").isNull(), "-").otherwise("+"), F.coalesce("in_source", F.lit("")))
    rows = (plain.select("*", source_key.alias("_key"), word_count("in_text").alias("size"))
            .withColumn("_length", F.when(F.col("size") > 0, F.floor(F.log2("size") * 8)).otherwise(-1).cast("int"))
            .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "in_doc_id"), F.lit(SHARDS)).cast("int")))
    cell = ["_key", "_length", "_shard"]
    cells = stored(rows.groupBy(F.col("in_source").alias("source"), *cell).agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_docs")), "mixing")
    blocks = source_blocks(cells.groupBy("source").agg(F.sum("_words").alias("source_size")),
                           weights, total, repeats, block_words)
    share = F.least(F.coalesce(F.try_divide(F.col("_blocks") * block_words, "source_size"), F.lit(0.0)), F.lit(float(repeats)))
    earlier = Window.partitionBy("_source").orderBy("_length", "_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        cells.withColumnRenamed("source", "_source")
        .withColumn("_start", F.coalesce(F.sum("_docs").over(earlier), F.lit(0)))
        .join(blocks.select("source", share.alias("_share")), F.col("_source").eqNullSafe(F.col("source")))
        .select(*cell, "_start", "_share",
                (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**20)) / 2**20).alias("_from")), "mixing")
    order = Window.partitionBy(*cell).orderBy("size", F.xxhash64(F.lit(seed + 1), "in_doc_id"), "in_doc_id")
    upto = lambda place: F.floor(place * F.col("_share") + F.col("_from"))
    place = F.col("_start") + F.col("_place")
    return (rows.withColumn("_place", F.row_number().over(order))
            .join(starts, cell)
            .withColumn("_times", (upto(place) - upto(place - 1)).cast("int"))
            .where((F.col("size") > 0) & (F.col("_times") > 0))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select([F.col(f"`in_{c}`").alias(c) for c in docs.columns]))
