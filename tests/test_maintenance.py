"""Corrections, merged duplicates and the exported sheet."""

import re
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from laurel.plans import export
from laurel.sources.tables import Catalogue


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def groups(entities, links, films):
    """Duplicates by repeated joining of sets."""
    names = {e: re.sub(" +", " ", n.strip(" ")).lower() for e, n in entities if n not in (None, "nan")}
    credits = {}
    for e, n in links:
        if e in names and films.get(n) not in (None, "nan"):
            credits.setdefault((names[e], films[n]), set()).add(e)
    found = []
    for group in credits.values():
        apart = [g for g in found if not g & group]
        found = [*apart, group.union(*(g for g in found if g & group))]
    return {(e, min(g)) for g in found for e in g if e != min(g)}


def test_exported_sheet_reads_back_unchanged(spark, folder, tmp_path):
    cat = Catalogue.read(spark, folder)
    # Made up: texts that a careless export would break.
    odd = ['a, "b"', "two\nlines", "\r\nends\r\n", '"', "  blanks ", "", "back\\slash\\", "tab\t;", "'=1+1"]
    texts = F.array(*map(F.lit, odd))
    nomination = cat.nomination.withColumn("note", F.get(texts, F.abs(F.hash("nomination_id")) % (len(odd) + 1)))
    cat = replace(cat, nomination=nomination)
    want, got = spark_rows(export.award_sheet(cat)), spark_rows(export.export_award_sheet(spark, cat, str(tmp_path / "x")))
    assert got == want, diff(got, want)


def test_exported_sheet_holds_what_the_catalogue_holds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for table in ("nomination", "nomination_entity", "entity", "film", "category_edition", "category", "edition"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute("""
        WITH people AS (
            SELECT nomination_id, string_agg(coalesce(nullif(name, 'nan'), '?'), ', ' ORDER BY entity_id) AS nominees,
                   string_agg(entity_id, ', ' ORDER BY entity_id) AS ids
            FROM nomination_entity LEFT JOIN entity USING (entity_id) GROUP BY nomination_id)
        SELECT n.nomination_id, edition_id, year, class, canonical, label, title, nullif(n.film_id, 'nan'),
               nullif(n.name, 'nan'), nominees, ids, CASE WHEN won = '1.0' THEN 1.0 END, nullif(detail, 'nan'),
               nullif(note, 'nan'), nullif(citation, 'nan'), CASE WHEN multi_film = '1.0' THEN 1.0 END
        FROM nomination n JOIN category_edition USING (category_edition_id) JOIN category USING (category_id)
        JOIN edition USING (edition_id) LEFT JOIN film USING (film_id) LEFT JOIN people USING (nomination_id)""").fetchall()
    got = [tuple(r) for r in export.award_sheet(Catalogue.read(spark, folder)).collect()]
    assert len(got) == len(want) and set(got) == {tuple(float(v) if i in (11, 15) and v else v for i, v in enumerate(r))
                                                  for r in want}


def expected_refresh(folder):
    """Rows that the sheet adds, found by going through it row by row."""
    def rows(table, columns, order=""):
        return duckdb.execute(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet') {order}").fetchall()

    names, entities = {}, set()
    for entity, name in sorted(rows("entity", "entity_id, name")):
        entities.add(entity)
        if name not in (None, "nan"):
            names.setdefault(name, entity)
    held = {"nomination": {n for n, in rows("nomination", "nomination_id")}, "film": {f for f, in rows("film", "film_id")},
            "entity": set(entities)}
    categories = {i: (c, k) for i, c, k in rows("category", "category_id, canonical, class")}
    held["category"] = set(categories.values())
    held["category_edition"] = {(label, e, *categories.get(c, (None, None))) for label, e, c in
                                rows("category_edition", "label, edition_id, category_id")}
    new, links = {name: set() for name in held}, set()
    for row, ceremony, canonical, kind, label, nom, film, title, nominees, ids in rows(
            "award_sheet", "sheet_row, ceremony, canonical_category, class, category, nom_id, film_id, film, nominees, "
            "nominee_ids", "ORDER BY sheet_row"):
        nom = nom or f"anw-{ceremony}-{row}"
        found = {"nomination": nom, "category": (canonical, kind), "category_edition": (label, ceremony, canonical, kind)}
        if film is not None and title is not None:
            found["film"] = film
        ids = [i.strip(" ") for i in ids.split(",")] if ids is not None else []
        people = [n.strip(" ") for n in nominees.split(",")] if nominees is not None else [None] * len(ids)
        for at, name in enumerate(people):
            entity = ids[at] if at < len(ids) and ids[at] not in ("", "?") else None
            entity = entity or names.get(name) or f"nn-{ceremony}-{row}-{at}"
            if entity not in entities:
                entities.add(entity)
                new["entity"].add(entity)
                if name is not None:
                    names.setdefault(name, entity)
            if nom not in held["nomination"]:
                links.add((entity, nom))
        for table, key in found.items():
            if key not in held[table]:
                new[table].add(key)
    return new, links
