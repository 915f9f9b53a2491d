"""Listings and detail views of the catalogue.

Detail views take one key, a list of keys or a DataFrame of keys; for a
set of keys the result is the union of the per-key results. An unknown
key gives an empty result rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.sentinels import is_present, is_true, present
from laurel.functions.text import ordinal, parse_nominee_names, split_pieces
from laurel.operators.skew import skew_join
from laurel.plans.common import (empty_if_null, entities, key_filter, left_join_present,
                                 nominations, sorted_entities)
from laurel.session import stored
from laurel.sources import lookup
from laurel.sources.tables import Catalogue


def edition_summary(cat: Catalogue) -> DataFrame:
    """Editions with their number of category editions and of nominations.

    Nominations are counted per category edition first (a partial
    aggregate), so the fact table is never shuffled row by row. Only
    editions with at least one nomination are listed.
    """
    ce = cat.category_edition.select("category_edition_id", "edition_id")
    per_ce = cat.nomination.groupBy("category_edition_id").agg(F.count(F.lit(1)).alias("n"))
    noms = (per_ce.join(ce, "category_edition_id")
            .groupBy("edition_id").agg(F.sum("n").alias("nominations")))
    cats = ce.groupBy("edition_id").agg(F.count(F.lit(1)).alias("categories"))
    return (cat.edition.join(cats, "edition_id").join(noms, "edition_id")
            .select("edition_id", "year", "categories", "nominations"))


def _winners(cat: Catalogue, ce: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winning rows of the given category editions, and apart from them what each category edition's rows share.

    The rows are one per distinct (category edition, display name) among the
    won nominations. The second table has one row per category edition:
    ``works`` and ``entities`` collect its won nominations whose film is
    known and that have at least one known entity. See ``_with_shared``.
    """
    won = (nominations(cat).where("won").select("nomination_id", "category_edition_id",
                                                "film_id", "display_name")
           .join(ce.select("category_edition_id"), "category_edition_id", "left_semi"))
    rows = won.select("category_edition_id", "display_name").distinct().join(ce, "category_edition_id")
    linked = (cat.nomination_entity.join(
        won.where(is_present("film_id")).select("nomination_id", "category_edition_id", "film_id"), "nomination_id")
        .select("category_edition_id", "film_id", "entity_id").distinct())
    # Written, since the join looks for very frequent entities first: the few links of
    # these winners instead of all links again.
    shared = (skew_join(stored(linked, "winners"), entities(cat), "entity_id").join(cat.film, "film_id")
              .groupBy("category_edition_id")
              .agg(F.array_sort(F.collect_set(F.struct(F.col("film_id").alias("work_id"), "title"))).alias("works"),
                   F.array_sort(F.collect_set(F.struct("entity_id", "name"))).alias("entities")))
    return rows, shared


def _with_shared(rows: DataFrame, shared: DataFrame, on: str | list[str] = "category_edition_id") -> DataFrame:
    """Attach to every winning row the works and entities of its category edition."""
    return (rows.join(shared, on, "left")
            .withColumn("entities", empty_if_null("entities"))
            .withColumn("works", F.coalesce(
                "works", F.array().cast("array<struct<work_id:string,title:string>>"))))


EDITION_WINNERS = ["edition_id", "year", "category_edition_id", "label", "display_name", "entities", "works"]


def _edition_winners(cat: Catalogue, edition_id) -> tuple[DataFrame, DataFrame]:
    ed = key_filter(cat.edition, "edition_id", edition_id)
    return _winners(cat, cat.category_edition.join(ed, "edition_id").select(
        "category_edition_id", "edition_id", "label", "year"))


def edition_winners(cat: Catalogue, edition_id=50) -> DataFrame:
    """One edition's winners per category edition, with winning works and entities."""
    return _with_shared(*_edition_winners(cat, edition_id)).select(*EDITION_WINNERS)


def shelved_edition_winners(cat: Catalogue, edition_id) -> DataFrame:
    """``edition_winners`` in the order of ``shelf`` and ``edition_id``, ready for ``lookup.write_by_key``.

    Every winner's row repeats all works and entities of its category edition,
    so the rows grow with the square of the winners in one. Only the short
    rows are dealt out and sorted; the lists join them last, in the order of
    the files, where equal neighbours compress well.
    """
    rows, shared = _edition_winners(cat, edition_id)
    layout = ["shelf", "edition_id", "category_edition_id"]
    editions = cat.category_edition.select("category_edition_id", "edition_id").distinct()
    shared = shared.join(editions, "category_edition_id").withColumn("shelf", lookup.shelf("edition_id"))
    # A merge join keeps the order of its keys; after any other the long rows would be sorted.
    return (_with_shared(rows.withColumn("shelf", lookup.shelf("edition_id")), shared.hint("merge"), layout)
            .select("shelf", *EDITION_WINNERS))


def category_winner_history(cat: Catalogue, category_id=46) -> DataFrame:
    """One category's winners edition by edition, with winning works and entities."""
    c = key_filter(cat.category.select("category_id"), "category_id", category_id)
    ce = (cat.category_edition.join(c, "category_id").join(cat.edition, "edition_id")
          .select("category_edition_id", "category_id", "edition_id", "label", "year"))
    return _with_shared(*_winners(cat, ce)).select("category_id", "edition_id", "year", "category_edition_id",
                                                   "label", "display_name", "entities", "works")


def category_history(cat: Catalogue) -> DataFrame:
    """Every category with its distinct labels and the edition it first appeared in."""
    ce = (cat.category_edition.join(cat.edition.select("edition_id"), "edition_id", "left_semi")
          .join(cat.category.select("category_id"), "category_id", "left_semi"))
    agg = ce.groupBy("category_id").agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.min("edition_id").alias("first_edition"))
    return (agg.join(cat.category, "category_id")
            .join(cat.edition.select(F.col("edition_id").alias("first_edition"),
                                     F.col("year").alias("first_year")), "first_edition")
            .select("category_id", "canonical", "class", "labels", "first_edition", "first_year"))


def category_detail(cat: Catalogue, category_id=46) -> DataFrame:
    """One category's label in every edition it appeared in."""
    c = key_filter(cat.category, "category_id", category_id)
    rows = (cat.category_edition.join(c, "category_id").join(cat.edition, "edition_id"))
    first = (rows.groupBy("category_id")
             .agg(F.min(F.struct("edition_id", "year")).alias("f"))
             .select("category_id", F.col("f.year").alias("first_year")))
    return (rows.join(first, "category_id")
            .select("category_id", "canonical", "class", "label", "category_edition_id",
                    "edition_id", "year", "first_year"))


def category_editions(cat: Catalogue) -> DataFrame:
    """Every category edition with its canonical category and the edition's ordinal."""
    return (cat.category_edition.join(cat.category, "category_id")
            .join(cat.edition.select("edition_id"), "edition_id")
            .select("canonical", "label", "category_edition_id", "edition_id",
                    ordinal("edition_id").alias("ordinal"), "category_id"))


def category_edition_nominations(cat: Catalogue, category_edition_id=1478) -> DataFrame:
    """All nominations of one category edition with work, display name, entities and outcome."""
    return keyed_category_edition_nominations(cat, category_edition_id).drop("category_edition_id")


def keyed_category_edition_nominations(cat: Catalogue, category_edition_id) -> DataFrame:
    """``category_edition_nominations`` with the category edition each row belongs to."""
    ce = key_filter(cat.category_edition, "category_edition_id", category_edition_id) \
        .select("category_edition_id", "label")
    noms = nominations(cat).join(ce, "category_edition_id")
    ents = sorted_entities(
        cat.nomination_entity.join(noms.select("nomination_id"), "nomination_id", "left_semi")
        .join(entities(cat), "entity_id"), "nomination_id")
    return (left_join_present(noms, cat.film, "film_id", "film_id").join(ents, "nomination_id", "left")
            .select("category_edition_id", "nomination_id", "label",
                    F.when(F.col("title").isNotNull(), F.col("film_id")).alias("work_id"),
                    "title", "display_name", "won", empty_if_null("entities").alias("entities")))


def _film_nominations(cat: Catalogue) -> DataFrame:
    """Per stored film_id: its nominations and smallest known edition (partial aggregate)."""
    ce = cat.category_edition.select("category_edition_id", "edition_id")
    return (cat.nomination.select("film_id", "category_edition_id")
            .join(ce, "category_edition_id", "left")
            .groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("nominations"), F.min("edition_id").alias("first_edition")))


def works_list(cat: Catalogue) -> DataFrame:
    """Every nominated work with its first edition and number of nominations.

    Works sharing a title stay separate rows (grouped by id).
    """
    years = cat.edition.select(F.col("edition_id").alias("first_edition"), "year")
    return (_film_nominations(cat).join(cat.film, "film_id")
            .join(years, "first_edition", "left")
            .select(F.col("film_id").alias("work_id"), "title", "first_edition", "year",
                    "nominations"))


def works_list_by_title(cat: Catalogue) -> DataFrame:
    """Nominated works grouped by exact title, merging works that share a title."""
    years = cat.edition.select(F.col("edition_id").alias("first_edition"), "year")
    per_title = (_film_nominations(cat).join(cat.film, "film_id")
                 .groupBy("title")
                 .agg(F.min("film_id").alias("work_id"), F.count(F.lit(1)).alias("works"),
                      F.min("first_edition").alias("first_edition"),
                      F.sum("nominations").alias("nominations")))
    return (per_title.join(years, "first_edition", "left")
            .select("title", "work_id", "works", "first_edition", "year", "nominations"))


def work_detail(cat: Catalogue, work_id="tt0000000007") -> DataFrame:
    """One work's nominations with edition, category label, entities and outcome."""
    film = key_filter(cat.film, "film_id", work_id)
    noms = nominations(cat).join(film, "film_id")
    ents = sorted_entities(
        cat.nomination_entity.join(noms.select("nomination_id"), "nomination_id", "left_semi")
        .join(entities(cat), "entity_id"), "nomination_id")
    ce = cat.category_edition.select("category_edition_id", "edition_id", "label")
    return (noms.join(ce, "category_edition_id", "left")
            .join(cat.edition, "edition_id", "left")
            .join(ents, "nomination_id", "left")
            .select(F.col("film_id").alias("work_id"), "title", "nomination_id", "edition_id",
                    "year", "label", "won",
                    F.when(F.col("won"), F.lit("won")).otherwise(F.lit("lost")).alias("status"),
                    empty_if_null("entities").alias("entities")))


def entities_list(cat: Catalogue) -> DataFrame:
    """Every entity with its name and the comma-separated parts of the name."""
    e = entities(cat)
    return e.select("entity_id", "name", split_pieces("name", ",").alias("names"))


def entity_detail(cat: Catalogue, entity_id="co0000001") -> DataFrame:
    """One entity's nominations (those with a known film) with label, work and edition."""
    ent = key_filter(entities(cat), "entity_id", entity_id)
    links = skew_join(cat.nomination_entity, ent, "entity_id")
    ce = cat.category_edition.select("category_edition_id", "edition_id", "label")
    return (links.join(cat.nomination.select("nomination_id", "category_edition_id", "film_id")
                       .where(is_present("film_id")), "nomination_id")
            .join(cat.film, "film_id")
            .join(ce, "category_edition_id", "left")
            .join(cat.edition, "edition_id", "left")
            .select("entity_id", "name", "nomination_id", "label",
                    F.col("film_id").alias("work_id"), "title", "edition_id", "year"))


def nomination_links(cat: Catalogue) -> DataFrame:
    """Every stored nomination-to-entity link as it is, dangling ones included."""
    return cat.nomination_entity.select("nomination_id", "entity_id")


def nomination_detail(cat: Catalogue, nomination_id="an0000000042") -> DataFrame:
    """Everything about one nomination: fields, label, work, entities, parsed names, flags."""
    raw = key_filter(cat.nomination, "nomination_id", nomination_id)
    ce = cat.category_edition.select("category_edition_id", "label")
    ents = sorted_entities(
        cat.nomination_entity.join(raw.select("nomination_id"), "nomination_id", "left_semi")
        .join(entities(cat), "entity_id"), "nomination_id")
    return (raw.join(ce, "category_edition_id")
            .join(cat.film, "film_id", "left")
            .join(ents, "nomination_id", "left")
            .select("nomination_id", "category_edition_id", "label",
                    present("film_id").alias("work_id"), "title",
                    present("name").alias("display_name"),
                    present("note").alias("note"), present("detail").alias("detail"),
                    present("citation").alias("citation"),
                    is_true("won").alias("won"), is_true("multi_film").alias("multi_work"),
                    empty_if_null("entities").alias("entities"),
                    F.when(is_present("name"), parse_nominee_names("name")).alias("parsed_names"),
                    is_present("film_id").alias("has_work"), is_present("name").alias("has_name"),
                    is_present("note").alias("has_note"), is_present("detail").alias("has_detail"),
                    is_present("citation").alias("has_citation")))


def nominations_list(cat: Catalogue) -> DataFrame:
    """Nominations with a known work and known entities, with label, entity ids and outcome."""
    ids = (skew_join(cat.nomination_entity, cat.entity.select("entity_id"), "entity_id", "left_semi")
           .groupBy("nomination_id")
           .agg(F.array_sort(F.collect_set("entity_id")).alias("entity_ids")))
    ce = cat.category_edition.select("category_edition_id", "label")
    return (nominations(cat).where(is_present("film_id")).join(cat.film, "film_id")
            .join(ce, "category_edition_id")
            .join(ids, "nomination_id")
            .select("nomination_id", "category_edition_id", "label", "entity_ids",
                    F.col("film_id").alias("work_id"), "title", "display_name", "won"))


def ordinal_labels(cat: Catalogue) -> DataFrame:
    """Every edition with its English ordinal label, e.g. 21ST."""
    return cat.edition.select("edition_id", "year", ordinal("edition_id").alias("ordinal"))


def parse_names(cat: Catalogue) -> DataFrame:
    """Each nomination's display name split into the nominee names it lists."""
    n = cat.nomination.where(is_present("name"))
    return n.select("nomination_id", F.posexplode(parse_nominee_names("name"))
                    .alias("position", "parsed_name"))


def nomination_display_labels(cat: Catalogue) -> DataFrame:
    """Display texts of every nomination: status, who is shown, names-with-title label."""
    named = (skew_join(cat.nomination_entity, entities(cat).where(F.col("name").isNotNull()), "entity_id")
             .groupBy("nomination_id")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("entity_id", "name"))),
                                           lambda s: s["name"]), ", ").alias("names")))
    noms = left_join_present(nominations(cat), cat.film, "film_id", "film_id").join(
        named, "nomination_id", "left")
    label = (F.when(F.col("names").isNotNull() & F.col("title").isNotNull(),
                    F.concat(F.col("names"), F.lit(" ("), F.col("title"), F.lit(")")))
             .when(F.col("names").isNotNull(), F.col("names"))
             .otherwise(F.col("title")))
    return noms.select("nomination_id",
                       F.when(F.col("won"), F.lit("won")).otherwise(F.lit("lost")).alias("status"),
                       "names",
                       F.coalesce("names", "display_name", F.lit("-")).alias("display"),
                       label.alias("label"))
