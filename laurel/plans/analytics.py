"""Scorecards, timelines and relations between entities, works and categories.

"Counted links" are links whose entity exists in ``entity`` and whose
nomination exists in ``nomination``. Per-entity results aggregate the
links on the entity id first and check existence against ``entity``
afterwards, one row per id, so a very frequent entity is reduced by
partial aggregation before any join sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.sentinels import is_present, is_true
from laurel.functions.text import normalise_blanks_lower
from laurel.operators.components import connected_components
from laurel.operators.edit_distance import one_edit_pairs
from laurel.operators.skew import skew_join
from laurel.operators.top_k import top_k_per_group
from laurel.plans.common import entities, links_with_outcome, rate, with_edition
from laurel.sources.tables import Catalogue


def _counted(df: DataFrame, cat: Catalogue) -> DataFrame:
    """Keep rows whose ``entity_id`` exists in ``entity``.

    For frames already reduced to one row per (entity, something small).
    """
    return df.join(cat.entity.select("entity_id"), "entity_id", "left_semi")


def _counted_links(links: DataFrame, cat: Catalogue) -> DataFrame:
    """Keep raw link rows whose ``entity_id`` exists in ``entity``.

    A handful of entities hold a large share of all links, so their rows
    are checked by broadcast and only the others shuffle (see
    ``laurel.operators.skew``).
    """
    return skew_join(links, cat.entity.select("entity_id"), "entity_id", "left_semi")


def work_scores(cat: Catalogue) -> DataFrame:
    """Per nominated work: nominations, wins, losses and the span of editions."""
    per_film = (with_edition(cat.nomination.select("film_id", "category_edition_id",
                                                   is_true("won").alias("won")), cat)
                .groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("nominations"), F.count_if("won").alias("wins"),
                     F.count_distinct("edition_id").alias("editions"),
                     F.min("edition_id").alias("first_edition"),
                     F.max("edition_id").alias("last_edition")))
    return (per_film.join(cat.film, "film_id")
            .select(F.col("film_id").alias("work_id"), "title", "nominations", "wins",
                    (F.col("nominations") - F.col("wins")).alias("losses"), "editions",
                    "first_edition", "last_edition"))


def entity_scores(cat: Catalogue) -> DataFrame:
    """Per entity with counted links: nominations, wins, rate, categories won, career span."""
    links = with_edition(links_with_outcome(cat), cat)
    per_id = links.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("nominations"), F.count_if("won").alias("wins"),
        F.count_distinct(F.when(F.col("won"), F.col("category_id"))).alias("won_categories"),
        F.min("edition_id").alias("first_edition"), F.max("edition_id").alias("last_edition"))
    return (per_id.join(entities(cat), "entity_id")
            .select("entity_id", "name", "nominations", "wins", rate("wins", "nominations").alias("rate"),
                    "won_categories", "first_edition", "last_edition"))


def entity_timeline(cat: Catalogue) -> DataFrame:
    """Per entity and edition: counted nominations and wins."""
    links = with_edition(links_with_outcome(cat), cat)
    per = links.groupBy("entity_id", "edition_id").agg(
        F.count(F.lit(1)).alias("nominations"), F.count_if("won").alias("wins"))
    return _counted(per, cat).select("entity_id", "edition_id", "nominations", "wins")


def edition_category_matrix(cat: Catalogue) -> DataFrame:
    """Per edition and category: nominations, wins, distinct known works and entities."""
    noms = with_edition(cat.nomination.select("nomination_id", "category_edition_id", "film_id",
                                              is_true("won").alias("won")), cat, "inner")
    known = cat.film.select("film_id", F.lit(True).alias("known"))
    # Missing films ('nan' or NULL) are a large share of nominations and never
    # match a film: they skip the join instead of gathering in one task.
    flagged = (noms.where(is_present("film_id")).join(known, "film_id", "left")
               .unionByName(noms.where(~is_present("film_id")).withColumn("known", F.lit(None).cast("boolean"))))
    base = (flagged
            .groupBy("edition_id", "category_id")
            .agg(F.count(F.lit(1)).alias("nominations"), F.count_if("won").alias("wins"),
                 F.count_distinct(F.when(F.col("known"), F.col("film_id"))).alias("works")))
    ents = (_counted_links(cat.nomination_entity, cat)
            .join(noms.select("nomination_id", "edition_id", "category_id"), "nomination_id")
            .select("edition_id", "category_id", "entity_id").distinct()
            .groupBy("edition_id", "category_id").agg(F.count(F.lit(1)).alias("entities")))
    # Null-safe keys: an unknown edition or category is still a group of its own.
    same = (F.col("b.edition_id").eqNullSafe(F.col("e.edition_id"))
            & F.col("b.category_id").eqNullSafe(F.col("e.category_id")))
    return (base.alias("b").join(ents.alias("e"), same, "left")
            .select("b.edition_id", "b.category_id", "nominations", "wins", "works",
                    F.coalesce("entities", F.lit(0)).alias("entities")))


def category_label_spans(cat: Catalogue) -> DataFrame:
    """Each label a category carried with the span of editions it was used in."""
    ce = cat.category_edition.join(cat.category.select("category_id", "canonical"), "category_id")
    return (ce.groupBy("category_id", "label", "canonical")
            .agg(F.min("edition_id").alias("first_edition"), F.max("edition_id").alias("last_edition"),
                 F.count(F.lit(1)).alias("editions")))


def category_gaps(cat: Catalogue) -> DataFrame:
    """Categories skipped in some editions between their first and last appearance."""
    per = (cat.category_edition.where(F.col("edition_id").isNotNull())
           .groupBy("category_id")
           .agg(F.min("edition_id").alias("first_edition"), F.max("edition_id").alias("last_edition"),
                F.collect_set("edition_id").alias("present")))
    gaps = F.array_sort(F.array_except(F.sequence("first_edition", "last_edition"), F.col("present")))
    return (per.select("category_id", "first_edition", "last_edition",
                       gaps.alias("missing_editions"))
            .where(F.size("missing_editions") > 0))


def shared_wins(cat: Catalogue) -> DataFrame:
    """Category editions with two or more winning nominations."""
    per = cat.nomination.groupBy("category_edition_id").agg(
        F.count_if(is_true("won")).alias("winners"), F.count(F.lit(1)).alias("nominations"))
    return (per.where(F.col("winners") >= 2)
            .join(cat.category_edition.select("category_edition_id", "edition_id", "label"),
                  "category_edition_id")
            .select("category_edition_id", "edition_id", "label", "winners", "nominations"))


def _winning_editions(cat: Catalogue) -> DataFrame:
    won = with_edition(links_with_outcome(cat).where("won"), cat, "inner")
    return _counted(won.select("entity_id", "edition_id").distinct(), cat)


def winning_streaks(cat: Catalogue) -> DataFrame:
    """Per winning entity: its longest run of consecutive editions with a win.

    Gaps and islands: within an entity, edition minus its rank is constant
    along a run of consecutive editions. The window holds one row per
    (entity, winning edition), so it is bounded by the number of editions.
    """
    w = _winning_editions(cat).where(F.col("edition_id").isNotNull())
    runs = (w.withColumn("island", F.col("edition_id") - F.row_number().over(
                Window.partitionBy("entity_id").orderBy("edition_id")))
            .groupBy("entity_id", "island")
            .agg(F.count(F.lit(1)).alias("length"), F.min("edition_id").alias("start")))
    best = (runs.groupBy("entity_id")
            .agg(F.sum("length").alias("winning_editions"),
                 F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("b")))
    return best.select("entity_id", "winning_editions", F.col("b.length").alias("longest_streak"),
                       (-F.col("b.neg_start")).cast("int").alias("streak_start"))


def first_win_lag(cat: Catalogue) -> DataFrame:
    """Per winning entity: editions and nominations before its first win."""
    links = with_edition(links_with_outcome(cat), cat)
    per_edition = links.groupBy("entity_id", "edition_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("won").alias("any_won"))
    per_edition = _counted(per_edition, cat)
    first_win = F.min(F.when(F.col("any_won"), F.col("edition_id"))).over(Window.partitionBy("entity_id"))
    flagged = per_edition.withColumn("first_win_edition", first_win)
    return (flagged.where(F.col("first_win_edition").isNotNull())
            .groupBy("entity_id", "first_win_edition")
            .agg(F.min("edition_id").alias("first_edition"),
                 F.coalesce(F.sum(F.when(F.col("edition_id") < F.col("first_win_edition"), F.col("n"))),
                            F.lit(0)).alias("nominations_before"))
            .select("entity_id", "first_edition", "first_win_edition",
                    (F.col("first_win_edition") - F.col("first_edition")).alias("lag"),
                    "nominations_before"))


def category_top_winners(cat: Catalogue, k: int = 3) -> DataFrame:
    """Per category, the k entities that won it most often (wins desc, entity_id asc)."""
    won = with_edition(links_with_outcome(cat).where("won"), cat, "inner")
    per = won.groupBy("category_id", "entity_id").agg(F.count(F.lit(1)).alias("wins"))
    per = per.join(entities(cat), "entity_id")
    ranked = top_k_per_group(per, ["category_id"], [F.col("wins").desc(), F.col("entity_id")], k)
    return ranked.select("category_id", "entity_id", "name", "wins", "rank")


def co_nominee_pairs(cat: Catalogue) -> DataFrame:
    """Pairs of entities sharing a nomination, with how often they won together.

    A self join of the links on the nomination id: the join key is the
    nomination, which holds only its own few entities, so a very frequent
    entity spreads over many keys instead of forming one.
    """
    links = _counted_links(links_with_outcome(cat).select("nomination_id", "entity_id", "won"), cat)
    a, b = links.alias("a"), links.alias("b")
    pairs = (a.join(b, (F.col("a.nomination_id") == F.col("b.nomination_id"))
                    & (F.col("a.entity_id") < F.col("b.entity_id")))
             .select(F.col("a.entity_id").alias("entity_a"), F.col("b.entity_id").alias("entity_b"),
                     F.col("a.won").alias("won")))
    return pairs.groupBy("entity_a", "entity_b").agg(
        F.count(F.lit(1)).alias("shared_nominations"), F.count_if("won").alias("shared_wins"))


def collaboration_components(cat: Catalogue) -> DataFrame:
    """Connected clusters of entities linked through shared nominations."""
    links = _counted_links(cat.nomination_entity.join(cat.nomination.select("nomination_id"),
                                                      "nomination_id", "left_semi"), cat)
    # Stored links never repeat a (entity, nomination) row.
    comp = connected_components(links, "entity_id", "nomination_id", edges_distinct=True)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("entity_id", "component", "size")


def entity_homonyms(cat: Catalogue) -> DataFrame:
    """Trimmed names carried by two or more entity ids."""
    named = cat.entity.where(is_present("name")).select("entity_id", F.trim("name").alias("name"))
    return (named.groupBy("name")
            .agg(F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("entity_id")).alias("entity_ids"))
            .where(F.col("ids") >= 2))


def near_duplicate_names(cat: Catalogue) -> DataFrame:
    """Pairs of normalised entity names one edit apart, with the ids behind each."""
    named = cat.entity.where(is_present("name")).select(normalise_blanks_lower("name").alias("name"))
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("ids"))
    pairs = one_edit_pairs(counts, "name")
    ca = counts.select(F.col("name").alias("a"), F.col("ids").alias("ids_a"))
    cb = counts.select(F.col("name").alias("b"), F.col("ids").alias("ids_b"))
    # The pair list is output-sized; a name with many neighbours only adds
    # rows that belong in the result.
    return (pairs.join(ca, "a").join(cb, "b")
            .select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "ids_a", "ids_b"))


def approx_distinct_nominees(cat: Catalogue, relative_error: float = 0.01) -> DataFrame:
    """Per edition, a HyperLogLog++ estimate of the distinct entities nominated.

    The sketch is merged across tasks, so each edition costs a few KB of
    state however many links it has. ``relative_error`` is the sketch's
    standard error (1% keeps estimates well inside 5%).
    """
    links = with_edition(cat.nomination_entity.join(
        cat.nomination.select("nomination_id", "category_edition_id"), "nomination_id"), cat, "inner")
    return (links.where(F.col("edition_id").isNotNull()).groupBy("edition_id")
            .agg(F.approx_count_distinct("entity_id", relative_error).cast("double")
                 .alias("approx_entities")))


def nomination_count_quantiles(cat: Catalogue, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of nominations per nominated work.

    ``percentile_approx`` keeps a mergeable quantile summary per task;
    ``accuracy`` bounds the rank error at 1/accuracy of the values.
    """
    per_film = (cat.nomination.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
                .join(cat.film.select("film_id"), "film_id", "left_semi"))
    qs = [0.5, 0.9, 0.99]
    values = per_film.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


def heavy_hitter_entities(cat: Catalogue, threshold: float = 0.01) -> DataFrame:
    """Entity ids holding more than ``threshold`` of all links, with their share.

    Counts are exact: a grouped count pre-aggregated per task, divided by
    the total from a scalar subquery.
    """
    links = cat.nomination_entity
    total = links.select(F.count(F.lit(1)).cast("double")).scalar()
    per = links.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.select("entity_id", (F.col("n") / total).alias("share"))
            .where(F.col("share") > threshold))


def entity_collaborator_top(cat: Catalogue, k: int = 5) -> DataFrame:
    """Per entity, the k co-nominees it shared most nominations with.

    Built on the co-nominee pairs, seen from both sides; the per-entity top-k
    is limited inside each task before the shuffle, so an entity with a
    very large circle of co-nominees ships only k rows per task.
    """
    pairs = co_nominee_pairs(cat)
    both = (pairs.select(F.col("entity_a").alias("entity_id"), F.col("entity_b").alias("partner_id"),
                         "shared_nominations", "shared_wins")
            .unionByName(pairs.select(F.col("entity_b").alias("entity_id"),
                                      F.col("entity_a").alias("partner_id"),
                                      "shared_nominations", "shared_wins")))
    return top_k_per_group(both, ["entity_id"],
                           [F.col("shared_nominations").desc(), F.col("shared_wins").desc(),
                            F.col("partner_id")], k)


def edition_newcomers(cat: Catalogue) -> DataFrame:
    """Per edition: entities nominated for the first time, and how many of them won then."""
    links = with_edition(links_with_outcome(cat), cat).where(F.col("edition_id").isNotNull())
    per = _counted(links.groupBy("entity_id", "edition_id").agg(F.max("won").alias("won")), cat)
    # One row per (entity, edition): the window is bounded by the number of editions.
    first = F.min("edition_id").over(Window.partitionBy("entity_id"))
    flagged = per.withColumn("is_first", F.col("edition_id") == first)
    return (flagged.groupBy("edition_id")
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.count_if("is_first").alias("newcomers"),
                 F.count_if(F.col("is_first") & F.col("won")).alias("newcomer_winners")))


def category_newcomer_wins(cat: Catalogue) -> DataFrame:
    """Per category: nominations and wins of entities in their first edition, and of returning ones."""
    links = (with_edition(links_with_outcome(cat), cat)
             .where(F.col("edition_id").isNotNull() & F.col("category_id").isNotNull()))
    per = _counted(links.groupBy("entity_id", "edition_id", "category_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if("won").alias("w")), cat)
    # The window is bounded by the number of category editions.
    new = F.col("edition_id") == F.min("edition_id").over(Window.partitionBy("entity_id"))

    def total(column: str, newcomer: bool) -> Column:
        return F.sum(F.when(F.col("new") == newcomer, F.col(column)).otherwise(0))

    return (per.withColumn("new", new).groupBy("category_id")
            .agg(total("n", True).alias("newcomer_nominations"), total("w", True).alias("newcomer_wins"),
                 total("n", False).alias("returning_nominations"), total("w", False).alias("returning_wins"))
            .select("category_id", "newcomer_nominations", "newcomer_wins",
                    _rate_or_null("newcomer_wins", "newcomer_nominations").alias("newcomer_rate"),
                    "returning_nominations", "returning_wins",
                    _rate_or_null("returning_wins", "returning_nominations").alias("returning_rate")))


def _rate_or_null(wins: str, nominations: str) -> Column:
    return F.when(F.col(nominations) > 0, rate(wins, nominations))


def work_category_spread(cat: Catalogue, k: int = 20) -> DataFrame:
    """Top k works by the number of distinct categories they were nominated in."""
    noms = with_edition(cat.nomination.select("film_id", "category_edition_id",
                                              is_true("won").alias("won")), cat, "inner")
    per = (noms.where(F.col("category_id").isNotNull())
           .groupBy("film_id")
           .agg(F.count_distinct("category_id").alias("categories"),
                F.count_distinct(F.when(F.col("won"), F.col("category_id"))).alias("categories_won")))
    works = per.join(cat.film, "film_id").select(F.col("film_id").alias("work_id"), "title",
                                                 "categories", "categories_won")
    return works.orderBy(F.col("categories").desc(), F.col("categories_won").desc(),
                         F.col("work_id")).limit(k)
