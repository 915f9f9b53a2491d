"""Set-based load of the award sheet into the catalogue.

The sheet is one wide row per nomination as entered. The load normalises it
into edition, category, category_edition, work, entity, nomination and
nomination_entity, plus a rejects table naming rows it drops or cannot
fully use. Sheet order (ascending ``sheet_row``) decides every first-wins
rule, so the result does not depend on partitioning or file order:

* keep-first is a grouped minimum over ``struct(sheet_row, ...)``, which
  Spark pre-aggregates per task (a hot key costs one row per task);
* surrogate ids number distinct keys by their first sheet row with the
  distributed numbering of ``laurel.operators.numbering``;
* entity resolution has a closed form (see ``resolve_entities``), so the
  sequential rule "each nominee without id takes the earliest registered
  entity of its name" runs as two grouped minimums and a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.sentinels import double_is_one, is_present
from laurel.operators.keep_first import keep_first
from laurel.operators.numbering import number_rows
from laurel.operators.skew import hot_counts, skew_join
from laurel.session import stored

CE_KEY = ["category", "class", "canonical_category", "ceremony"]


def nomination_id() -> Column:
    """A sheet row's nomination id: nom_id, or 'anw-<ceremony>-<sheet_row>' when missing."""
    return F.coalesce(F.col("nom_id"),
                      F.concat_ws("-", F.lit("anw"), F.col("ceremony").cast("string"),
                                  F.col("sheet_row").cast("string")))


def load_editions(sheet: DataFrame) -> DataFrame:
    """One edition per ceremony with the year text of its first row; year labels unique.

    When several ceremonies take the same year text, the ceremony whose
    first row comes earliest keeps it and the others are dropped.
    """
    firsts = keep_first(sheet, ["ceremony"], ["sheet_row"], ["year"])
    kept = keep_first(firsts, ["year"], ["sheet_row"], ["ceremony"])
    return kept.select(F.col("ceremony").alias("edition_id"), "year")


def category_keys(sheet: DataFrame) -> DataFrame:
    """Each category label of each ceremony with its first sheet row and its number of rows.

    Written once. Categories and category editions are numbered from these few
    rows in place of the sheet (``load_categories`` and
    ``category_edition_keys`` take either).
    """
    return stored(sheet.groupBy(*CE_KEY).agg(F.min("sheet_row").alias("sheet_row"), F.count(F.lit(1)).alias("_rows")),
                  "category_keys")


def load_categories(sheet: DataFrame) -> DataFrame:
    """Distinct (canonical_category, class) pairs numbered by first sheet row."""
    pairs = sheet.groupBy("canonical_category", "class").agg(F.min("sheet_row").alias("first_row"))
    return (number_rows(pairs, ["first_row"], "category_id")
            .select("category_id", F.col("canonical_category").alias("canonical"), "class"))


def category_edition_keys(sheet: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (category, class, canonical_category, ceremony) with their surrogate ids."""
    tuples = sheet.groupBy(*CE_KEY).agg(F.min("sheet_row").alias("first_row"))
    numbered = number_rows(tuples, ["first_row"], "category_edition_id")
    cats = categories.select("category_id", F.col("canonical").alias("canonical_category"), "class")
    return numbered.join(cats, ["canonical_category", "class"], "left")


def load_category_editions(keys: DataFrame) -> DataFrame:
    """Each category's label in each ceremony, numbered by first appearance."""
    return keys.select("category_edition_id", F.col("category").alias("label"), "category_id",
                       F.col("ceremony").alias("edition_id"))


def load_works(sheet: DataFrame) -> DataFrame:
    """One row per film id with the title of its first sheet row (rows with film and id)."""
    films = sheet.where(F.col("film").isNotNull() & F.col("film_id").isNotNull())
    return (keep_first(films, ["film_id"], ["sheet_row"], ["film"])
            .select(F.col("film_id").alias("work_id"), F.col("film").alias("title")))


def explode_nominees(sheet: DataFrame) -> DataFrame:
    """Aligned (sheet_row, position, name, raw_id) of every nominee of every row.

    Names and ids are split at commas and trimmed; an id piece that is '?'
    or empty means no id. Without nominees, each id piece is a position
    with no name; otherwise each name is a position, taking the id piece
    at the same position if there is one. Also carries ``ceremony`` and
    the row's ``nomination_id`` for the later steps.
    """
    # Plain split/explode (no lambda functions), so the whole step stays in
    # generated code; the id list is split again per position, which is
    # cheaper than an interpreted array transform.
    keep = ["sheet_row", "ceremony", nomination_id().alias("nomination_id")]
    named = (sheet.where(F.col("nominees").isNotNull())
             .select(*keep, "nominee_ids",
                     F.posexplode(F.split("nominees", ",", -1)).alias("position", "piece"))
             .select("sheet_row", "position", F.trim("piece").alias("name"),
                     F.trim(F.try_element_at(F.split("nominee_ids", ",", -1), F.col("position") + 1))
                     .alias("rid"), "ceremony", "nomination_id"))
    ids_only = (sheet.where(F.col("nominees").isNull() & F.col("nominee_ids").isNotNull())
                .select(*keep, F.posexplode(F.split("nominee_ids", ",", -1)).alias("position", "piece"))
                .select("sheet_row", "position", F.lit(None).cast("string").alias("name"),
                        F.trim("piece").alias("rid"), "ceremony", "nomination_id"))
    return (named.unionByName(ids_only)
            .select("sheet_row", "position", "name",
                    F.when(~F.col("rid").isin("?", ""), F.col("rid")).alias("raw_id"),
                    "ceremony", "nomination_id"))


def _generated_id() -> Column:
    return F.concat_ws("-", F.lit("nn"), F.col("ceremony").cast("string"),
                       F.col("sheet_row").cast("string"), F.col("position").cast("string"))


def resolve_entities(positions: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The entity table and each position's resolved entity id.

    Sequential rule, in (sheet_row, position) order: a position with an id
    registers it unless already registered (its first name stays); a
    position without an id takes the earliest registered entity of exactly
    its name, or registers a generated id. Closed form: the earliest
    registration of a name is the smallest position among (a) first
    positions of real ids whose first name is that name and (b) id-less
    positions of that name. If (a) wins, every id-less position of the
    name comes later and takes that id; if (b) wins, it registers its
    generated id and every later id-less position takes it. So every
    id-less position of a name resolves to the best candidate of the name,
    and a NULL name never matches, so each such position keeps its own id.

    Entities in ``known`` (``entity_id``, ``name``) count as registered before
    all positions, the smallest id first, and are left out of the result.

    Returns (entity, resolved) where resolved has sheet_row, position,
    entity_id and nomination_id.
    """
    real = positions.where(F.col("raw_id").isNotNull())
    registered = keep_first(real, ["raw_id"], ["sheet_row", "position"], ["name"])
    if known is not None:
        registered = registered.join(known.select(F.col("entity_id").alias("raw_id")), "raw_id", "left_anti")
    noid = positions.where(F.col("raw_id").isNull()).withColumn("gen_id", _generated_id())
    candidates = (registered.where(F.col("name").isNotNull())
                  .select("name", "sheet_row", "position", F.col("raw_id").alias("cid"))
                  .unionByName(noid.where(F.col("name").isNotNull())
                               .select("name", "sheet_row", "position", F.col("gen_id").alias("cid"))))
    if known is not None:
        candidates = candidates.unionByName(known.where(is_present("name")).select(
            "name", F.lit(-1).cast("long").alias("sheet_row"), F.lit(0).alias("position"), F.col("entity_id").alias("cid")))
    best = (candidates.groupBy("name")
            .agg(F.min(F.struct("sheet_row", "position", "cid")).alias("b"))
            .select("name", F.col("b.cid").alias("best_id")))
    # A name can be very frequent among nominees without id: split hot names.
    noid_resolved = (skew_join(noid, best, "name", "left")
                     .withColumn("entity_id", F.coalesce("best_id", "gen_id")))
    generated = (noid_resolved.where(F.col("entity_id") == F.col("gen_id"))
                 .select("entity_id", "name"))
    if known is not None:
        generated = generated.join(known.select("entity_id"), "entity_id", "left_anti")
    entity = registered.select(F.col("raw_id").alias("entity_id"), "name").unionByName(generated)
    resolved = (real.select("sheet_row", "position", F.col("raw_id").alias("entity_id"),
                            "nomination_id")
                .unionByName(noid_resolved.select("sheet_row", "position", "entity_id",
                                                  "nomination_id")))
    return entity, resolved


def load_nomination_links(resolved: DataFrame) -> DataFrame:
    """Distinct (entity_id, nomination_id) pairs of every nominee position."""
    return resolved.select("entity_id", "nomination_id").distinct()


NOMINATION_COLUMNS = ["nomination_id", "category_edition_id", "work_id", "display_name", "won",
                      "note", "detail", "citation", "multi_work"]


def first_nomination_rows(sheet: DataFrame) -> DataFrame:
    """One row per nomination id from its first sheet row, decoded, with its category key."""
    s = sheet.withColumn("nomination_id", nomination_id())
    first = keep_first(s, ["nomination_id"], ["sheet_row"],
                       CE_KEY + ["film_id", "name", "winner", "note", "detail", "citation",
                                 "multifilm_nomination"])
    return first.select("nomination_id", *CE_KEY, "sheet_row",
                        F.col("film_id").alias("work_id"), F.col("name").alias("display_name"),
                        double_is_one("winner").alias("won"), "note", "detail", "citation",
                        double_is_one("multifilm_nomination").alias("multi_work"))


def load_nominations(sheet: DataFrame, keys: DataFrame, ce_keys: DataFrame) -> DataFrame:
    """One row per nomination id from its first sheet row, sentinels decoded.

    The category edition is looked up on all four of its key columns. ``keys``
    (see ``category_keys``) tells which of them hold very many rows.
    """
    ids = ce_keys.select(*CE_KEY, "category_edition_id")
    return (skew_join(first_nomination_rows(sheet), ids, CE_KEY, "left", hot=hot_counts(keys, CE_KEY))
            .select(*NOMINATION_COLUMNS))


def _piece_count(c: str) -> Column:
    return F.size(F.split(c, ",", -1))


def load_rejects(sheet: DataFrame, editions: DataFrame) -> DataFrame:
    """Sheet rows the load drops or cannot fully use, one row per (sheet_row, reason).

    duplicate_nomination: the nomination id already came from an earlier row;
    year_conflict: the year differs from the one kept for the ceremony, or
    the ceremony was dropped; extra_ids / missing_ids: nominee_ids has more
    / fewer comma pieces than nominees has names.
    """
    s = sheet.withColumn("nomination_id", nomination_id())
    firsts = s.groupBy("nomination_id").agg(F.min("sheet_row").alias("first_row"))
    duplicate = (skew_join(s.select("sheet_row", "nomination_id"), firsts, "nomination_id")
                 .where(F.col("sheet_row") != F.col("first_row"))
                 .select("sheet_row", F.lit("duplicate_nomination").alias("reason")))
    kept = editions.select(F.col("edition_id").alias("ceremony"), F.col("year").alias("kept_year"))
    year = (skew_join(sheet.select("sheet_row", "ceremony", "year"), kept, "ceremony", "left")
            .where(F.col("kept_year").isNull() | (F.col("year") != F.col("kept_year")))
            .select("sheet_row", F.lit("year_conflict").alias("reason")))
    both = sheet.where(F.col("nominees").isNotNull() & F.col("nominee_ids").isNotNull())
    extra = (both.where(_piece_count("nominee_ids") > _piece_count("nominees"))
             .select("sheet_row", F.lit("extra_ids").alias("reason")))
    missing = (both.where(_piece_count("nominee_ids") < _piece_count("nominees"))
               .select("sheet_row", F.lit("missing_ids").alias("reason")))
    return duplicate.unionByName(year).unionByName(extra).unionByName(missing)


@dataclass(frozen=True)
class LoadedCatalogue:
    """The eight tables a load produces, as lazy DataFrames."""

    edition: DataFrame
    category: DataFrame
    category_edition: DataFrame
    work: DataFrame
    entity: DataFrame
    nomination: DataFrame
    nomination_entity: DataFrame
    rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in
                ["edition", "category", "category_edition", "work", "entity", "nomination",
                 "nomination_entity", "rejects"]}


def normalise(sheet: DataFrame, cached: list[DataFrame] | None = None) -> LoadedCatalogue:
    """Build every catalogue table from one sheet (lazy except the small numberings).

    With ``cached``, the nominee resolution (read by both the entity table
    and the links) is persisted and listed there for the caller to release
    once the tables are written.
    """
    editions = load_editions(sheet)
    labels = category_keys(sheet)
    categories = load_categories(labels)
    keys = stored(category_edition_keys(labels, categories), "category_editions")
    positions = explode_nominees(sheet)
    entity, resolved = resolve_entities(positions)
    if cached is not None:
        resolved = resolved.persist()
        cached.append(resolved)
    return LoadedCatalogue(
        edition=editions,
        category=categories,
        category_edition=load_category_editions(keys),
        work=load_works(sheet),
        entity=entity,
        nomination=load_nominations(sheet, labels, keys),
        nomination_entity=load_nomination_links(resolved),
        rejects=load_rejects(sheet, editions),
    )
