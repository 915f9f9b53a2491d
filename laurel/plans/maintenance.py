"""Jobs that mend the stored catalogue: corrections from a newer sheet and merged duplicates.

Both write new versions of the tables they change and publish them together
(see ``laurel.sources.store``); the tables they read stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.functions.sentinels import MISSING, TRUE_TEXT, is_present
from laurel.functions.text import normalise_blanks_lower
from laurel.operators.components import connected_components
from laurel.operators.skew import skew_join
from laurel.operators.numbering import number_rows
from laurel.plans.load import (CE_KEY, category_keys, explode_nominees, first_nomination_rows, load_editions,
                               load_nomination_links, load_works, resolve_entities)
from laurel.plans.quality import decode_sentinels
from laurel.session import stored
from laurel.sources import store
from laurel.sources.tables import Catalogue

# Decoded field -> column of the stored nomination table.
CORRECTED = {"work_id": "film_id", "display_name": "name", "won": "won", "note": "note", "detail": "detail",
             "citation": "citation", "multi_work": "multi_film"}
FLAGS = ("won", "multi_work")


def sheet_corrections(sheet: DataFrame, cat: Catalogue) -> DataFrame:
    """Values in which stored nominations differ from the sheet: id, field, old and new value as text."""
    def change(field: str) -> Column:
        old, new = F.col(f"old.{field}"), F.col(f"new.{field}")
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(field).alias("field"), old.cast("string").alias("old_value"),
                                                     new.cast("string").alias("new_value")))

    both = decode_sentinels(cat).alias("old").join(first_nomination_rows(sheet).alias("new"), "nomination_id")
    return both.select("nomination_id", F.inline(F.array_compact(F.array(*map(change, CORRECTED)))))


def _stored_text(field: str, value: Column) -> Column:
    """A decoded value (flags as 'true' or 'false') in the text form of the stored table."""
    return F.when(value == "true", TRUE_TEXT).otherwise(MISSING) if field in FLAGS else F.coalesce(value, F.lit(MISSING))


def corrected_nominations(nominations: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored nomination table with the corrected values in place, in its own text form."""
    changes = corrections.groupBy("nomination_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "new_value"))).alias("changes"))
    columns = {}
    for field, column in CORRECTED.items():
        text = _stored_text(field, F.col("changes")[field])
        changed = F.coalesce(F.map_contains_key("changes", field), F.lit(False))
        columns[column] = F.when(changed, text).otherwise(F.col(column))
    return nominations.join(changes, "nomination_id", "left").withColumns(columns).select(*nominations.columns)


def apply_sheet_corrections(spark: SparkSession, sheet: DataFrame, cat: Catalogue, root: str) -> DataFrame:
    """Replace stored values by the sheet's where they differ, and log each of them.

    Publishes the corrected ``nomination`` table together with the run's
    ``corrections``, which ``change_log`` reads. Without a difference nothing
    is written or logged, so a repeated run changes nothing.
    """
    version = store.new_version(root)
    sheet_corrections(sheet, cat).write.parquet(f"{version}/corrections")
    corrections = spark.read.parquet(f"{version}/corrections")
    if not corrections.isEmpty():
        store.write_tables({"nomination": corrected_nominations(cat.nomination, corrections)}, version)
        store.publish(spark, root, version)
    return corrections


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """All corrections published so far, with the number of the run that made them."""
    runs = [spark.read.parquet(f"{version}/corrections").select(F.lit(run).alias("run"), "*")
            for run, version in enumerate(store.published_versions(spark, root), 1)]
    if not runs:
        raise FileNotFoundError(f"no corrections published under {root}")
    log = runs[0]
    for run in runs[1:]:
        log = log.unionByName(run)
    return log


def duplicate_entities(cat: Catalogue) -> DataFrame:
    """Entities stored under several ids: each id to give up, with the id that stays.

    Duplicates have the same name (blanks and case aside) and were nominated
    for the same work. Duplicates of duplicates belong together, however long
    the chain; the smallest id stays. Only names and works that two ids share
    take part in the search for chains.
    """
    named = cat.entity.where(is_present("name")).select("entity_id", normalise_blanks_lower("name").alias("name"))
    worked = (cat.nomination_entity.join(cat.nomination.where(is_present("film_id")).select("nomination_id", "film_id"),
                                         "nomination_id")
              .select("entity_id", "film_id").distinct())
    credits = skew_join(worked, named, "entity_id").select("entity_id", F.struct("film_id", "name").alias("credit"))
    shared = (credits.groupBy("credit").agg(F.min("entity_id").alias("first"), F.max("entity_id").alias("last"))
              .where(F.col("first") != F.col("last")).select("credit"))
    groups = connected_components(credits.join(shared, "credit", "left_semi"), "entity_id", "credit")
    return groups.where(F.col("entity_id") != F.col("component")).withColumnRenamed("component", "kept_id")


def merge_duplicate_entities(spark: SparkSession, cat: Catalogue, root: str) -> DataFrame:
    """Merge duplicate entities in ``entity`` and ``nomination_entity``, published together.

    Returns one row per entity merged away. All other rows stay as they are.
    """
    merged = stored(duplicate_entities(cat), "duplicate_entities")
    links = skew_join(cat.nomination_entity, merged, "entity_id", "left")
    links = links.select(F.coalesce("kept_id", "entity_id").alias("entity_id"), "nomination_id").distinct()
    version = store.new_version(root)
    store.write_tables({"entity": cat.entity.join(merged, "entity_id", "left_anti"), "nomination_entity": links}, version)
    store.publish(spark, root, version)
    return merged


def _numbered_after(rows: DataFrame, stored_ids: DataFrame, name: str) -> DataFrame:
    """New ids in order of ``sheet_row``, above all stored ones."""
    above = stored_ids.agg(F.max(name)).first()[0] or 0
    return number_rows(rows, ["sheet_row"], "_n").withColumn(name, F.col("_n") + above).drop("_n")


def new_rows(sheet: DataFrame, cat: Catalogue) -> dict[str, DataFrame]:
    """What a sheet adds to each stored table: rows whose key the table does not hold yet.

    New nominations refer to the stored category edition of the same label,
    edition and category where there is one. Nominees without an id take the
    stored entity of their name before any that the sheet brings.
    """
    editions = (load_editions(sheet).join(cat.edition.select("edition_id"), "edition_id", "left_anti")
                .join(cat.edition.select("year"), "year", "left_anti"))
    labels = category_keys(sheet)
    pair = ["canonical_category", "class"]
    known = cat.category.withColumnRenamed("canonical", "canonical_category")
    categories = stored(_numbered_after(
        labels.groupBy(*pair).agg(F.min("sheet_row").alias("sheet_row")).join(known.select(*pair), pair, "left_anti"),
        cat.category, "category_id"), "new_categories")
    all_categories = known.select(*pair, "category_id").unionByName(categories.select(*pair, "category_id"))
    held = (cat.category_edition.join(known, "category_id")
            .groupBy(F.col("label").alias("category"), *pair, F.col("edition_id").alias("ceremony"))
            .agg(F.min("category_edition_id").alias("category_edition_id")))
    added = (labels.join(held.select(*CE_KEY), CE_KEY, "left_anti")
             .join(all_categories.groupBy(*pair).agg(F.min("category_id").alias("category_id")), pair))
    added = stored(_numbered_after(added, cat.category_edition, "category_edition_id"), "new_category_editions")
    places = stored(held.unionByName(added.select(*held.columns)), "category_editions")

    first = first_nomination_rows(sheet).join(cat.nomination.select("nomination_id"), "nomination_id", "left_anti")
    first = stored(first, "new_nominations")
    texts = [_stored_text(field, F.col(field).cast("string")).alias(column) for field, column in CORRECTED.items()]
    entity, resolved = resolve_entities(stored(explode_nominees(sheet), "nominees"), cat.entity)
    return {
        "edition": editions,
        "category": categories.withColumnRenamed("canonical_category", "canonical"),
        "category_edition": added.withColumnsRenamed({"category": "label", "ceremony": "edition_id"}),
        "film": load_works(sheet).withColumnRenamed("work_id", "film_id").join(cat.film.select("film_id"), "film_id", "left_anti"),
        "entity": entity,
        "nomination": skew_join(first, places, CE_KEY).select("nomination_id", "category_edition_id", *texts),
        "nomination_entity": load_nomination_links(resolved).join(first.select("nomination_id"), "nomination_id", "left_semi"),
    }


def refresh_stored_catalogue(spark: SparkSession, sheet: DataFrame, cat: Catalogue, root: str) -> DataFrame:
    """Bring the stored catalogue up to date with a newer sheet: add what is new, correct what changed.

    All seven tables are published together. Returns one row per table with
    the rows ``added`` and ``corrected`` and its ``row_count`` afterwards. The
    same sheet applied again adds and corrects nothing.
    """
    corrections = stored(sheet_corrections(sheet, cat), "corrections")
    corrected = corrections.select("nomination_id").distinct().count()
    version, rows = store.new_version(root), []
    for name, new in new_rows(sheet, cat).items():
        old = getattr(cat, name)
        kept = corrected_nominations(old, corrections) if name == "nomination" else old
        new = stored(new.select(*old.columns), f"new_{name}")
        kept.unionByName(new).write.parquet(f"{version}/{name}")
        rows.append((name, new.count(), corrected if name == "nomination" else 0,
                     spark.read.parquet(f"{version}/{name}").count()))
    store.publish(spark, root, version)
    return spark.createDataFrame(rows, "table_name string, added long, corrected long, row_count long")
