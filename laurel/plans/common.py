"""Decoded views of the stored catalogue shared by the plans.

The stored tables carry text sentinels; these helpers decode them once, so
each plan reads real NULLs and booleans. They only add projections, which
Catalyst folds into the Parquet scans (columns not used are never read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.sentinels import is_present, is_true, present
from laurel.sources.tables import Catalogue


def nominations(cat: Catalogue) -> DataFrame:
    """Stored nominations with sentinels decoded (film_id kept as stored)."""
    n = cat.nomination
    return n.select(
        "nomination_id", "category_edition_id", "film_id",
        present("name").alias("display_name"),
        is_true("won").alias("won"),
        present("note").alias("note"),
        present("detail").alias("detail"),
        present("citation").alias("citation"),
        is_true("multi_film").alias("multi_work"),
    )


def entities(cat: Catalogue) -> DataFrame:
    """Entities with the name decoded (NULL when NULL or 'nan')."""
    return cat.entity.select("entity_id", present("name").alias("name"))


def links_with_outcome(cat: Catalogue) -> DataFrame:
    """Links whose nomination exists, with its outcome and category edition.

    Entity existence is left to the caller, which can aggregate per entity
    first and join the entity table afterwards (one row per entity, so a
    very frequent entity never meets a skewed join).
    """
    return (cat.nomination_entity
            .join(cat.nomination.select("nomination_id", "category_edition_id",
                                        is_true("won").alias("won")), "nomination_id"))


def with_edition(df: DataFrame, cat: Catalogue, how: str = "left") -> DataFrame:
    """Attach edition_id and category_id through category_edition."""
    ce = cat.category_edition.select("category_edition_id", "edition_id", "category_id")
    return df.join(ce, "category_edition_id", how)


def key_filter(df: DataFrame, column: str, keys) -> DataFrame:
    """Restrict ``df`` to one key, a list of keys, or the keys of a DataFrame.

    A DataFrame of keys becomes a semi join, so a large key set never
    passes through the driver.
    """
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(column)).distinct(), column,
                       "left_semi")
    if isinstance(keys, (list, tuple, set, frozenset)):
        return df.where(F.col(column).isin(list(keys)))
    return df.where(F.col(column) == F.lit(keys))


def sorted_entities(links: DataFrame, key: str) -> DataFrame:
    """Per ``key``: sorted distinct (entity_id, name) structs of linked entities."""
    return (links.groupBy(key)
            .agg(F.array_sort(F.collect_set(F.struct("entity_id", "name"))).alias("entities")))


def empty_if_null(c: str) -> Column:
    """An array column, or an empty array of the same type when NULL."""
    return F.coalesce(F.col(c), F.array().cast("array<struct<entity_id:string,name:string>>"))


def rate(wins: str, nominations: str) -> Column:
    """100 * wins / nominations rounded half away from zero, as a double.

    Integer arithmetic keeps the halves exact: 5 of 8 gives 63.0, 1 of 3 33.0.
    """
    w, n = F.col(wins).cast("long"), F.col(nominations).cast("long")
    return F.floor((w * 200 + n) / (n * 2)).cast("double")


def left_join_present(df: DataFrame, other: DataFrame, on: str | list[str], key: str) -> DataFrame:
    """``df.join(other, on, 'left')`` where rows with a missing ``key`` skip the join.

    Missing values ('nan' or NULL) never match, yet in a shuffle join all of
    them would meet in one task; here they pass through with NULLs instead.
    """
    cols = [on] if isinstance(on, str) else list(on)
    joined = df.where(is_present(key)).join(other, cols, "left")
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema.fields
             if f.name not in cols]
    passed = df.where(~is_present(key)).select(*df.columns, *extra)
    return joined.unionByName(passed)
