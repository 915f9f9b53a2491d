"""The stored catalogue as one wide award sheet, for people who work in spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.functions.sentinels import is_true, present
from laurel.operators.skew import skew_join
from laurel.plans.common import entities, left_join_present
from laurel.sources import store
from laurel.sources.tables import Catalogue, read_sheet_csv

SHEET_COLUMNS = ("nom_id string, ceremony int, year string, class string, canonical_category string, category string, "
                 "film string, film_id string, name string, nominees string, nominee_ids string, winner double, "
                 "detail string, note string, citation string, multifilm_nomination double")


def award_sheet(cat: Catalogue) -> DataFrame:
    """One row per nomination whose category edition, category and edition exist; missing texts are NULL."""
    placed = (cat.nomination.join(cat.category_edition, "category_edition_id")
              .join(cat.category, "category_id").join(cat.edition, "edition_id"))
    titled = left_join_present(placed, cat.film.select("film_id", "title"), "film_id", "film_id")
    links = skew_join(cat.nomination_entity.distinct(), entities(cat).withColumnRenamed("name", "nominee"), "entity_id", "left")
    people = links.groupBy("nomination_id").agg(
        F.array_sort(F.collect_list(F.struct("entity_id", F.coalesce("nominee", F.lit("?")).alias("nominee")))).alias("people"))
    flag = F.lit(1.0)
    return titled.join(people, "nomination_id", "left").select(
        F.col("nomination_id").alias("nom_id"), F.col("edition_id").alias("ceremony"), present("year").alias("year"),
        present("class").alias("class"), present("canonical").alias("canonical_category"), present("label").alias("category"),
        present("title").alias("film"), present("film_id").alias("film_id"), present("name").alias("name"),
        F.array_join("people.nominee", ", ").alias("nominees"), F.array_join("people.entity_id", ", ").alias("nominee_ids"),
        F.when(is_true("won"), flag).alias("winner"), present("detail").alias("detail"), present("note").alias("note"),
        present("citation").alias("citation"), F.when(is_true("multi_film"), flag).alias("multifilm_nomination"))


def export_award_sheet(spark: SparkSession, cat: Catalogue, root: str) -> DataFrame:
    """Publish the sheet as CSV files with a header and return it as read back from them.

    Texts with commas, quotes or line breaks are quoted, and quotes in them
    doubled, as spreadsheet programs expect. Blanks at the ends stay, and an
    empty text stays apart from a missing one.
    """
    version = store.new_version(root)
    (award_sheet(cat).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{version}/award_sheet"))
    store.publish(spark, root, version)
    return read_sheet_csv(spark, f"{version}/award_sheet", SHEET_COLUMNS, empty_texts=True)
