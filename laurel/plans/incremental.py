"""Incremental merge of sheet batches into a stored catalogue (insert-or-ignore).

Batches arrive in sheet order: every row of a batch comes after every row
already merged. Under that order each first-wins rule of the full load
decides the same way incrementally:

* a key already stored keeps its row (its first row came earlier);
* a new key takes its first row in the batch;
* new surrogate ids continue after the largest stored id, numbered by
  first appearance in the batch;
* a nominee without id takes the earliest registered entity of its name,
  and every stored registration is earlier than the batch, so a stored
  entity of that name wins, else the batch's own closed form decides.

So merging the sheet batch by batch ends with tables equal, row for row,
to one full load of the whole sheet. Besides the eight catalogue tables the
store keeps three state tables: the first row of every ceremony (kept or
not), the key of every category edition, and every entity's registration
position. Each merge reads only the stored rows its batch can touch
(semi joins on the batch's keys) and appends only new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laurel.operators.keep_first import keep_first
from laurel.operators.numbering import number_rows
from laurel.operators.skew import fits_broadcast, hot_counts, skew_join
from laurel.plans.load import (CE_KEY, NOMINATION_COLUMNS, category_keys, explode_nominees,
                               first_nomination_rows, load_works, nomination_id, _generated_id)
from laurel.sources import batches
from laurel.sources.schema import LOADED, LOADED_TABLES

STATE = {
    "_ceremony_first": T.StructType([
        T.StructField("ceremony", T.IntegerType()), T.StructField("sheet_row", T.LongType()),
        T.StructField("year", T.StringType())]),
    "_ce_keys": T.StructType([
        T.StructField("category", T.StringType()), T.StructField("class", T.StringType()),
        T.StructField("canonical_category", T.StringType()), T.StructField("ceremony", T.IntegerType()),
        T.StructField("category_edition_id", T.LongType())]),
    "_entity_reg": T.StructType([
        T.StructField("entity_id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("sheet_row", T.LongType()), T.StructField("position", T.IntegerType())]),
}


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The committed catalogue tables of an incremental store."""
    return batches.read_all(spark, root, {name: LOADED[name] for name in LOADED_TABLES})


def _new_keys(batch: DataFrame, stored: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (insert-or-ignore).

    When the batch's keys fit the broadcast threshold they filter the stored
    keys where they lie (a scan, no shuffle of the stored side); otherwise a
    plain anti join decides.
    """
    cols = [on] if isinstance(on, str) else list(on)
    keys = batch.select(*cols).distinct()
    if fits_broadcast(keys):
        stored = stored.select(*cols).join(F.broadcast(keys), cols, "left_semi")
    return batch.join(stored.select(*cols), cols, "left_anti")


def _held(df: DataFrame, cached: list[DataFrame]) -> DataFrame:
    """``df``, computed now and kept for all its uses; joins are planned by its exact size."""
    df = df.persist()
    cached.append(df)
    df.count()
    return df


def _max_id(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def merge_batch(spark: SparkSession, root: str, rows: DataFrame, origin: str | int) -> bool:
    """Merge the batch of sheet rows known as ``origin`` (a number, or a stream and its epoch).

    Returns False without writing anything when that batch is merged
    already, so re-running or restarting a merge changes nothing.
    """
    batch = batches.begin(spark, root, origin)
    if batch is None:
        return False
    rows = rows.persist()
    cached: list[DataFrame] = []
    try:
        new = _new_rows(rows, batches.read_all(spark, root, {**LOADED, **STATE}), cached)
        batches.write(new, root, batch)
        batches.finish(spark, root, batch, origin)
    finally:
        for df in cached:
            df.unpersist()
        rows.unpersist()
    return True


def _new_rows(rows: DataFrame, st: dict[str, DataFrame],
              cached: list[DataFrame] | None = None) -> dict[str, DataFrame]:
    """New rows of every table for one batch.

    Frames that several outputs read (first rows of ceremonies, category
    edition keys, nominee positions, new registrations and the resolution of
    nominees) are persisted and listed in ``cached`` for the caller to release
    after writing.
    """
    cached = cached if cached is not None else []
    # First, since it reads the rows in one pass: several passes at once would each fetch rows not kept yet.
    labels = category_keys(rows)
    # Editions: first row per new ceremony; a year already kept blocks a later ceremony.
    firsts = keep_first(rows, ["ceremony"], ["sheet_row"], ["year"])
    new_firsts = _held(_new_keys(firsts, st["_ceremony_first"], "ceremony"), cached)
    new_edition = (keep_first(new_firsts, ["year"], ["sheet_row"], ["ceremony"])
                   .join(st["edition"].select("year"), "year", "left_anti")
                   .select(F.col("ceremony").alias("edition_id"), "year"))
    all_edition = st["edition"].unionByName(new_edition)

    # Categories: new (canonical, class) pairs numbered after the stored ones.
    stored_pairs = st["category"].select(F.col("canonical").alias("canonical_category"), "class")
    pairs = (labels.groupBy("canonical_category", "class").agg(F.min("sheet_row").alias("first_row"))
             .join(stored_pairs, ["canonical_category", "class"], "left_anti"))
    offset = _max_id(st["category"], "category_id")
    new_category = (number_rows(pairs, ["first_row"], "n")
                    .select((F.col("n") + offset).alias("category_id"),
                            F.col("canonical_category").alias("canonical"), "class"))
    all_category = st["category"].unionByName(new_category)

    # Category editions: new 4-column keys numbered after the stored ones.
    tuples = (labels.select(*CE_KEY, F.col("sheet_row").alias("first_row"))
              .join(st["_ce_keys"].select(*CE_KEY), CE_KEY, "left_anti"))
    offset_ce = _max_id(st["category_edition"], "category_edition_id")
    cats = all_category.select("category_id", F.col("canonical").alias("canonical_category"), "class")
    # Kept without the category ids: writing the category table would drop what is kept of a plan that reads it.
    new_keys = _held(number_rows(tuples, ["first_row"], "n")
                     .select(*CE_KEY, (F.col("n") + offset_ce).alias("category_edition_id")), cached)
    new_ce = (new_keys.join(cats, ["canonical_category", "class"], "left")
              .select("category_edition_id", F.col("category").alias("label"), "category_id",
                      F.col("ceremony").alias("edition_id")))
    all_keys = st["_ce_keys"].unionByName(new_keys)

    # Works: first title per new film id.
    new_work = _new_keys(load_works(rows), st["work"], "work_id")

    # Entities: register new ids; resolve id-less nominees against stored, then batch, entities.
    positions = explode_nominees(rows).persist()
    cached.append(positions)
    real = positions.where(F.col("raw_id").isNotNull())
    new_reg = _held(_new_keys(keep_first(real, ["raw_id"], ["sheet_row", "position"], ["name"]),
                              st["_entity_reg"].select(F.col("entity_id").alias("raw_id")), "raw_id"), cached)
    noid = positions.where(F.col("raw_id").isNull()).withColumn("gen_id", _generated_id())
    noid_names = noid.where(F.col("name").isNotNull()).select("name").distinct()
    stored_reg = st["_entity_reg"].where(F.col("name").isNotNull())
    names_filter = F.broadcast(noid_names) if fits_broadcast(noid_names) else noid_names
    candidates = (stored_reg.join(names_filter, "name", "left_semi")
                  .select("name", "sheet_row", "position", F.col("entity_id").alias("cid"), F.lit(False).alias("idless"))
                  .unionByName(new_reg.where(F.col("name").isNotNull())
                               .select("name", "sheet_row", "position", F.col("raw_id").alias("cid"),
                                       F.lit(False).alias("idless")))
                  .unionByName(noid.where(F.col("name").isNotNull())
                               .select("name", "sheet_row", "position", F.col("gen_id").alias("cid"),
                                       F.lit(True).alias("idless"))))
    # Only names of nominees without id are looked up below.
    best = _held(candidates.groupBy("name")
                 .agg(F.min(F.struct("sheet_row", "position", "cid")).alias("b"), F.bool_or("idless").alias("idless"))
                 .where("idless").select("name", F.col("b.cid").alias("best_id")), cached)
    noid_resolved = (skew_join(noid, best, "name", "left")
                     .withColumn("entity_id", F.coalesce("best_id", "gen_id")).persist())
    cached.append(noid_resolved)
    generated = noid_resolved.where(F.col("entity_id") == F.col("gen_id"))
    new_entity_reg = (new_reg.select(F.col("raw_id").alias("entity_id"), "name", "sheet_row", "position")
                      .unionByName(generated.select("entity_id", "name", "sheet_row", "position")))
    new_entity = new_entity_reg.select("entity_id", "name")

    # Nominations: first row per new nomination id, with its category edition.
    new_nomination = _new_keys(first_nomination_rows(rows), st["nomination"], "nomination_id")
    new_nomination = (skew_join(new_nomination, all_keys, CE_KEY, "left", hot=hot_counts(labels, CE_KEY))
                      .select(*NOMINATION_COLUMNS))

    # Links: every position's resolved entity with its row's nomination id.
    resolved = (real.select(F.col("raw_id").alias("entity_id"), "nomination_id")
                .unionByName(noid_resolved.select("entity_id", "nomination_id")))
    new_links = _new_keys(resolved.distinct(), st["nomination_entity"], ["entity_id", "nomination_id"])

    # Rejects of the batch's rows.
    s = rows.withColumn("nomination_id", nomination_id())
    first_in_batch = s.groupBy("nomination_id").agg(F.min("sheet_row").alias("first_row"))
    batch_ids = s.select("nomination_id").distinct()
    stored_ids = st["nomination"].select("nomination_id")
    if fits_broadcast(batch_ids):
        stored_ids = stored_ids.join(F.broadcast(batch_ids), "nomination_id", "left_semi")
    stored_ids = stored_ids.select("nomination_id", F.lit(True).alias("stored"))
    duplicate = (s.join(first_in_batch, "nomination_id").join(stored_ids, "nomination_id", "left")
                 .where(F.col("stored").isNotNull() | (F.col("sheet_row") != F.col("first_row")))
                 .select("sheet_row", F.lit("duplicate_nomination").alias("reason")))
    kept = all_edition.select(F.col("edition_id").alias("ceremony"), F.col("year").alias("kept_year"))
    year = (skew_join(rows.select("sheet_row", "ceremony", "year"), kept, "ceremony", "left")
            .where(F.col("kept_year").isNull() | (F.col("year") != F.col("kept_year")))
            .select("sheet_row", F.lit("year_conflict").alias("reason")))
    both = rows.where(F.col("nominees").isNotNull() & F.col("nominee_ids").isNotNull())
    n_ids, n_names = F.size(F.split("nominee_ids", ",", -1)), F.size(F.split("nominees", ",", -1))
    extra = both.where(n_ids > n_names).select("sheet_row", F.lit("extra_ids").alias("reason"))
    missing = both.where(n_ids < n_names).select("sheet_row", F.lit("missing_ids").alias("reason"))
    new_rejects = duplicate.unionByName(year).unionByName(extra).unionByName(missing)

    return {
        "edition": new_edition, "category": new_category, "category_edition": new_ce,
        "work": new_work, "entity": new_entity, "nomination": new_nomination,
        "nomination_entity": new_links, "rejects": new_rejects,
        "_ceremony_first": new_firsts.select("ceremony", "sheet_row", "year"),
        "_ce_keys": new_keys.select(*STATE["_ce_keys"].fieldNames()),
        "_entity_reg": new_entity_reg,
    }


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalogue table of the store with its committed row count."""
    tables = read_tables(spark, root)
    rows = [(name, tables[name].count()) for name in LOADED_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def incremental_catalogue_merge(spark: SparkSession, sheet: DataFrame, root: str) -> DataFrame:
    """Load the first half of the sheet (by sheet order), then merge the rest.

    The split point is the exact middle row, found by numbering the rows.
    Merging the second half again afterwards is a no-op, as is a restart.
    """
    placed = number_rows(sheet.select("sheet_row"), ["sheet_row"], "place")
    middle = placed.where(F.col("place") == (placed.count() + 1) // 2).first()
    if middle is None:
        return table_counts(spark, root)
    cut = middle["sheet_row"]
    merge_batch(spark, root, sheet.where(F.col("sheet_row") <= cut), 1)
    merge_batch(spark, root, sheet.where(F.col("sheet_row") > cut), 2)
    return table_counts(spark, root)
