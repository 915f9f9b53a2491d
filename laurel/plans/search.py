"""What a search box and cross-references need: a word index, completions and mentions.

Words are the longest runs of letters, combining marks and decimal digits,
in lower case; accents stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.sentinels import is_present
from laurel.functions.text import normalise_blanks_lower
from laurel.operators.bitmap import bitmap_of, may_hold
from laurel.operators.skew import skew_join
from laurel.operators.top_k import top_k_per_group
from laurel.session import stored
from laurel.sources.tables import Catalogue

WORD = r"[\p{L}\p{M}\p{Nd}]+"
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that every word of a phrase counts in all digits of its code


def words_of(text: str) -> Column:
    """The words of a text in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def _nomination_texts(cat: Catalogue) -> DataFrame:
    """Note, detail and citation of every nomination, each as a row of its own."""
    fields = F.array("note", "detail", "citation")
    return (cat.nomination.select("nomination_id", F.posexplode(fields).alias("field", "text"))
            .where(is_present("text")))


def _names(cat: Catalogue) -> DataFrame:
    """Titles of works and names of entities, with their ids."""
    works = cat.film.select(F.lit("work").alias("kind"), F.col("film_id").alias("id"), F.col("title").alias("text"))
    people = cat.entity.select(F.lit("entity").alias("kind"), F.col("entity_id").alias("id"), F.col("name").alias("text"))
    return works.unionByName(people).where(is_present("text"))


def search_index(cat: Catalogue) -> DataFrame:
    """Every word of titles, names and nomination texts, with the items it stands in and how often."""
    texts = _nomination_texts(cat).select(F.lit("nomination").alias("kind"), F.col("nomination_id").alias("id"), "text")
    return (_names(cat).unionByName(texts)
            .select(F.explode(words_of("text")).alias("word"), "kind", "id")
            .groupBy("word", "kind", "id").agg(F.count(F.lit(1)).alias("occurrences")))


def name_completions(cat: Catalogue, k: int = 10) -> DataFrame:
    """For every text that begins a name or one of its later words: the ``k`` most nominated entities it finds.

    An entity found at several places of its name counts at the first of
    them, which is known from the name alone; so nothing has to be made
    distinct. Each task keeps its own ``k`` best per text before the shuffle, so
    a single letter that begins a third of all names is no bottleneck.
    """
    counted = (cat.nomination_entity.join(cat.nomination.select("nomination_id"), "nomination_id", "left_semi")
               .groupBy("entity_id").agg(F.count(F.lit(1)).alias("nominations")))
    named = (cat.entity.where(is_present("name"))
             .join(counted, "entity_id", "left")
             .select("entity_id", "name", F.coalesce("nominations", F.lit(0)).alias("nominations"),
                     F.concat(F.lit(" "), normalise_blanks_lower("name")).alias("spaced")))
    # Position of the space before each word, then every length from there on.
    starts = (named.select("*", F.explode(F.sequence(F.lit(1), F.length("spaced"))).alias("start"))
              .where((F.substring("spaced", F.col("start"), F.lit(1)) == " ") & (F.col("start") < F.length("spaced"))))
    typed = (starts.select("*", F.explode(F.sequence(F.lit(2), F.length("spaced") - F.col("start") + 1)).alias("size"))
             .withColumn("found", F.substring("spaced", F.col("start"), F.col("size")))
             .where(F.instr("spaced", F.col("found")) == F.col("start"))
             .select(F.expr("substring(found, 2)").alias("typed"), "entity_id", "name", "nominations"))
    best = top_k_per_group(typed, ["typed"], [F.desc("nominations"), F.col("entity_id")], k, rank="position")
    return best.select("typed", "position", "entity_id", "name", "nominations")


def _whole_codes(words: pa.ListArray) -> np.ndarray:
    """One code per list of word codes: that of the whole phrase."""
    codes, length = words.flatten().to_numpy().view(np.uint64), words.value_lengths().to_numpy()
    start, whole = np.cumsum(length) - length, np.zeros(len(length), np.uint64)
    for i in range(length.max(initial=0)):
        longer = length > i
        whole[longer] = whole[longer] * FACTOR + codes[start[longer] + i]
    return whole


def _run_codes(words: pa.ListArray, sizes: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Codes of all runs of neighbouring words that have one of ``sizes``: size, place of the first word, code.

    Places count through all lists; no run crosses from one list into the next.
    """
    codes, length = words.flatten().to_numpy().view(np.uint64), words.value_lengths().to_numpy()
    place, code = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    end = np.repeat(np.cumsum(length), length)
    for size in range(1, max(sizes, default=0) + 1):
        inside = place + size <= end[place]
        place, code = place[inside], code[inside]
        code = code * FACTOR + codes[place + size - 1]
        if size in sizes:
            yield size, place, code


def possible_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Phrases in ``texts`` that may be names: ``nomination_id`` and ``phrase``, a row for each place.

    ``texts`` has ``nomination_id`` and ``words``, ``names`` one ``phrase`` per
    row. Every run of words that is as long as some name is looked up in a
    bitmap of all names. All names pass and few other phrases do, so the rows
    grow with the mentions, not with the words that names have in common.
    """
    phrases = names.select(F.split("phrase", " ").alias("words"))
    sizes = {r[0] for r in phrases.select(F.size("words")).distinct().collect()}
    codes = F.transform("words", lambda word: F.xxhash64(word)).alias("codes")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_whole_codes(batch.column(0)).view(np.int64))], names=["code"])

    bitmap = names.sparkSession.sparkContext.broadcast(bitmap_of(phrases.select(codes).mapInArrow(code, "code long")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words, codes = batch.columns
            text = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
            words = words.flatten()
            for size, place, code in _run_codes(codes, sizes):
                place = place[may_hold(bitmap.value, code)]
                if len(place):
                    phrase = pc.binary_join_element_wise(*(words.take(pa.array(place + i)) for i in range(size)), " ")
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(text[place])), phrase],
                                                     names=["nomination_id", "phrase"])

    return texts.select("nomination_id", "words", codes).mapInArrow(find, "nomination_id string, phrase string")


def citation_mentions(cat: Catalogue) -> DataFrame:
    """Works and entities that the notes, details and citations of nominations mention by name.

    Only phrases that may be names leave their text (see
    ``possible_mentions``); the join with the names keeps those that are.
    """
    named = _names(cat).select("kind", F.array_join(words_of("text"), " ").alias("phrase")).where(F.col("phrase") != "")
    names = stored(named.groupBy("phrase").agg(F.count_if(F.col("kind") == "work").alias("works"),
                                               F.count_if(F.col("kind") == "entity").alias("entities")), "names")
    texts = _nomination_texts(cat).select("nomination_id", words_of("text").alias("words"))
    # Written, since the join looks for very frequent phrases first.
    found = stored(possible_mentions(texts, names).groupBy("nomination_id", "phrase")
                   .agg(F.count(F.lit(1)).alias("mentions")), "mentions")
    kinds = F.array(F.struct(F.lit("work").alias("kind"), F.col("works").alias("candidates")),
                    F.struct(F.lit("entity").alias("kind"), F.col("entities").alias("candidates")))
    return (skew_join(found, names, "phrase")
            .select("nomination_id", "phrase", "mentions", F.inline(kinds))
            .where(F.col("candidates") > 0)
            .select("nomination_id", "kind", "phrase", "mentions", "candidates"))
