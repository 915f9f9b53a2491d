"""Word index, completions and mentions against plain Python."""

import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from laurel import jobs
from laurel.plans import search
from laurel.session import work_dir
from laurel.sources.tables import Catalogue


def rows(folder, table, columns):
    return duckdb.execute(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def words(text):
    """Longest runs of letters, marks and decimal digits, lower-cased."""
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return [w.lower() for w in kept.split(" ") if w]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_search_index_counts_every_word(spark, folder):
    want = Counter()
    for kind, table, columns in [("work", "film", "film_id, title"), ("entity", "entity", "entity_id, name"),
                                 ("nomination", "nomination", "nomination_id, note, detail, citation")]:
        for key, *texts in rows(folder, table, columns):
            for text in texts:
                if text is not None and text != "nan":
                    want.update((word, kind, key) for word in words(text))
    got = {(r["word"], r["kind"], r["id"]): r["occurrences"] for r in
           jobs.catalogue_search_index(spark, folder).collect()}
    assert got == dict(want)


def test_completions_equal_a_direct_search(spark, data_root):
    folder = f"{data_root}/sf0.001"
    known = {n for n, in rows(folder, "nomination", "nomination_id")}
    links = Counter(e for e, n in rows(folder, "nomination_entity", "entity_id, nomination_id") if n in known)
    finds = defaultdict(set)
    for key, name in rows(folder, "entity", "entity_id, name"):
        compared = re.sub(" +", " ", (name or "").strip(" ")).lower()
        if name in (None, "nan") or not compared:
            continue
        for start in [0, *(i + 1 for i, c in enumerate(compared) if c == " ")]:
            for end in range(start + 1, len(compared) + 1):
                finds[compared[start:end]].add((-links[key], key, name))
    want = {(typed, i, key, name, -n) for typed, found in finds.items()
            for i, (n, key, name) in enumerate(sorted(found)[:10], 1)}
    got = [tuple(r) for r in jobs.name_completions(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_mentions_equal_a_direct_search(spark, folder):
    names = Counter()
    for kind, table, columns in [("work", "film", "title"), ("entity", "entity", "name")]:
        for name, in rows(folder, table, columns):
            if name not in (None, "nan") and words(name):
                names[kind, tuple(words(name))] += 1
    sizes = {len(phrase) for _, phrase in names}
    want = Counter()
    for key, *texts in rows(folder, "nomination", "nomination_id, note, detail, citation"):
        for text in texts:
            if text in (None, "nan"):
                continue
            found = words(text)
            for size in sizes:
                for i in range(len(found) - size + 1):
                    phrase = tuple(found[i:i + size])
                    want.update((key, kind, phrase) for kind in ("work", "entity") if (kind, phrase) in names)
    want = {(key, kind, " ".join(phrase), n, names[kind, phrase]) for (key, kind, phrase), n in want.items()}
    got = [tuple(r) for r in jobs.citation_mentions(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_mentions_of_long_overlapping_and_odd_names(spark, data_root):
    small = Catalogue.read(spark, f"{data_root}/sf0.001")
    film = spark.createDataFrame([("t1", "Go, go GO!"), ("t2", "go"), ("t3", "The Édith's 2"), ("t4", "nan"), ("t5", "--"),
                                  ("t6", "a b c d"), ("t7", "b c")], "film_id string, title string")
    entity = spark.createDataFrame([("e1", "GO"), ("e2", None)], "entity_id string, name string")
    texts = spark.createDataFrame([("n1", "go go go go", None, "nan"), ("n2", "the ÉDITH s 2x", "the édith s 2", "a b"),
                                   ("n3", "a b c d", "a b. c e", "c d")],
                                  "nomination_id string, note string, detail string, citation string")
    cat = Catalogue(small.edition, small.category, small.category_edition, film, entity, texts, small.nomination_entity)
    assert {tuple(r) for r in search.citation_mentions(cat).collect()} == {
        ("n1", "work", "go", 4, 1), ("n1", "entity", "go", 4, 1), ("n1", "work", "go go go", 2, 1),
        ("n2", "work", "the édith s 2", 1, 1), ("n3", "work", "a b c d", 1, 1), ("n3", "work", "b c", 2, 1)}


def test_names_that_share_words_with_a_text_are_not_taken_for_mentions(spark):
    texts = spark.createDataFrame([("n1", ["the", "sea", "at", "night"]), ("n2", []), ("n3", ["night"])],
                                  "nomination_id string, words array<string>")
    names = spark.createDataFrame([(f"the sea {i}",) for i in range(500)] + [("sea at",), ("night",), ("night the",)],
                                  "phrase string")
    assert sorted(map(tuple, search.possible_mentions(texts, names).collect())) == [
        ("n1", "night"), ("n1", "sea at"), ("n3", "night")]
