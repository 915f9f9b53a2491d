"""Rankings over works and entities.

Works and entities are scored with one conditional aggregate each (wins
and nominations in a single pass), grouped on the id *before* the title or
name is joined: the fact rows are reduced by partial aggregation and the
dimension join sees one row per id, so a very frequent entity or film id
never becomes a skewed join key. Top-k results always end their order
with the id, so ties are broken the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.sentinels import is_present, is_true
from laurel.functions.text import first_word, ordinal, strip_doctor
from laurel.operators.skew import skew_join
from laurel.operators.top_k import top_k
from laurel.plans.common import entities, links_with_outcome, rate, with_edition
from laurel.sources.tables import Catalogue


def film_outcomes(cat: Catalogue) -> DataFrame:
    """Per stored film_id: nominations and wins (one pass over nomination)."""
    return (cat.nomination.groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("nominations"),
                 F.count_if(is_true("won")).alias("wins")))


def _works(cat: Catalogue) -> DataFrame:
    return (film_outcomes(cat).join(cat.film, "film_id")
            .select(F.col("film_id").alias("work_id"), "title", "wins", "nominations"))


def most_awarded_works(cat: Catalogue, min_wins: int = 2) -> DataFrame:
    """Works that won at least ``min_wins`` times, with wins and nominations."""
    return _works(cat).where(F.col("wins") >= min_wins)


def perfect_works(cat: Catalogue, min_nominations: int = 3) -> DataFrame:
    """Works that won every one of their (at least ``min_nominations``) nominations."""
    return _works(cat).where((F.col("wins") == F.col("nominations"))
                             & (F.col("nominations") >= min_nominations))


def most_snubbed_works(cat: Catalogue, k: int = 50) -> DataFrame:
    """Top ``k`` works by nominations lost."""
    w = _works(cat).withColumn("losses", F.col("nominations") - F.col("wins"))
    return top_k(w, [F.col("losses").desc(), F.col("nominations").desc(), F.col("work_id")], k) \
        .select("work_id", "title", "wins", "nominations", "losses")


def entity_outcomes(cat: Catalogue, id_filter=None) -> DataFrame:
    """Per existing entity: nominations (links to existing nominations) and wins.

    Links are aggregated per entity_id first and the entity table joined
    afterwards, one row per id.
    """
    links = links_with_outcome(cat)
    if id_filter is not None:
        links = links.where(id_filter)
    per_id = links.groupBy("entity_id").agg(F.count(F.lit(1)).alias("nominations"),
                                            F.count_if("won").alias("wins"))
    return per_id.join(entities(cat), "entity_id")


def most_nominated_companies(cat: Catalogue, prefix: str = "co", k: int = 20) -> DataFrame:
    """Top ``k`` companies (id starts with ``prefix``, any case) by nominations, with a win."""
    companies = F.lower(F.col("entity_id")).startswith(prefix.lower())
    scored = entity_outcomes(cat, companies).where(F.col("wins") >= 1)
    return top_k(scored, [F.col("nominations").desc(), F.col("wins").desc(), F.col("entity_id")], k) \
        .select("name", "nominations", "wins", "entity_id")


def win_rate(cat: Catalogue, k: int = 20, min_nominations: int = 1) -> DataFrame:
    """Top ``k`` entities by wins with nominations and the percentage won."""
    scored = (entity_outcomes(cat)
              .where((F.col("wins") >= 1) & (F.col("nominations") >= min_nominations))
              .withColumn("rate", rate("wins", "nominations")))
    return top_k(scored, [F.col("wins").desc(), F.col("nominations").desc(), F.col("entity_id")], k) \
        .select("name", "nominations", "wins", "entity_id", "rate")


def never_won_entities(cat: Catalogue, k: int = 50) -> DataFrame:
    """Top ``k`` entities by nominations among those that never won."""
    scored = entity_outcomes(cat).where(F.col("wins") == 0)
    return top_k(scored, [F.col("nominations").desc(), F.col("entity_id")], k) \
        .select("entity_id", "name", "nominations")


def common_first_names(cat: Catalogue, k: int = 20, company_prefix: str = "co") -> DataFrame:
    """Most common first names among entities, leaving out words that begin company names.

    First name: the name without 'Dr. '/'DR. ', trimmed and lower-cased, up
    to its first space. Words that begin a company's name are removed with
    an anti join, which Spark can run as a shuffle join at any size.
    """
    named = cat.entity.where(is_present("name"))
    firsts = (named.select(first_word(F.lower(F.trim(strip_doctor("name")))).alias("first_name"))
              .where(F.col("first_name") != ""))
    excluded = (named.where(F.lower(F.col("entity_id")).startswith(company_prefix.lower()))
                .select(F.lower(first_word(F.trim("name"))).alias("first_name")).distinct())
    counts = (skew_join(firsts, excluded, "first_name", "left_anti")
              .groupBy("first_name").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, [F.col("n").desc(), F.col("first_name")], k)


def entity_won_categories(cat: Catalogue) -> DataFrame:
    """Per existing entity: number of distinct categories won in."""
    won = with_edition(links_with_outcome(cat).where("won"), cat, "inner")
    per_id = (won.where(F.col("category_id").isNotNull())
              .select("entity_id", "category_id").distinct()
              .groupBy("entity_id").agg(F.count(F.lit(1)).alias("distinct_categories")))
    return per_id.join(entities(cat), "entity_id")


def widest_winners(cat: Catalogue, k: int = 20) -> DataFrame:
    """Top ``k`` entities by the number of different categories they won in."""
    return top_k(entity_won_categories(cat),
                 [F.col("distinct_categories").desc(), F.col("name").asc_nulls_last(),
                  F.col("entity_id")], k) \
        .select("name", "entity_id", "distinct_categories")


def widest_winners_by_name(cat: Catalogue, k: int = 20) -> DataFrame:
    """Top ``k`` names by distinct categories won, merging entities that share a name."""
    per_name = (entity_won_categories(cat).where(F.col("name").isNotNull())
                .groupBy("name")
                .agg(F.min("entity_id").alias("entity_id"), F.count(F.lit(1)).alias("entities"),
                     F.sum("distinct_categories").alias("distinct_categories")))
    return top_k(per_name, [F.col("distinct_categories").desc(), F.col("name")], k) \
        .select("name", "entity_id", "entities", "distinct_categories")


def title_length_pairs(cat: Catalogue, k: int = 10) -> DataFrame:
    """The ``k`` longest titles paired rank by rank with the ``k`` shortest.

    Each list is a distributed take-ordered of k rows; only those 2k rows
    are numbered and joined.
    """
    films = cat.film.select("film_id", "title", F.length("title").alias("len"))
    longest = top_k(films, [F.col("len").desc(), F.col("film_id")], k)
    shortest = top_k(films, [F.col("len"), F.col("film_id")], k)
    rn_long = Window.orderBy(F.col("len").desc(), F.col("film_id"))
    rn_short = Window.orderBy(F.col("len"), F.col("film_id"))
    a = longest.select(F.row_number().over(rn_long).alias("rn"),
                       F.col("title").alias("long_title"), F.col("film_id").alias("long_id"),
                       F.col("len").alias("long_len"))
    b = shortest.select(F.row_number().over(rn_short).alias("rn"),
                        F.col("title").alias("short_title"), F.col("film_id").alias("short_id"),
                        F.col("len").alias("short_len"))
    return a.join(b, "rn").select("rn", "long_title", "long_id", "long_len",
                                  "short_title", "short_id", "short_len")


def name_search(cat: Catalogue, text: str = "Smith", edition_from: int = 20,
                edition_to: int = 35) -> DataFrame:
    """Links of entities whose name contains ``text`` (any case), in an edition range."""
    ents = cat.entity.where(is_present("name") & F.lower(F.col("name")).contains(text.lower()))
    editions = cat.edition.where(F.col("edition_id").between(edition_from, edition_to)) \
        .select("edition_id")
    ce = (cat.category_edition.join(editions, "edition_id")
          .select("category_edition_id", "edition_id"))
    noms = cat.nomination.select("nomination_id", "category_edition_id").join(ce, "category_edition_id")
    return (skew_join(cat.nomination_entity, ents, "entity_id").join(noms, "nomination_id")
            .select("name", "entity_id", "nomination_id", "edition_id",
                    ordinal("edition_id").alias("ordinal")))
