"""Phrases against a direct count, and the index against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laurel.llm import collocations as module
from laurel.llm.collocations import (BITMAP_BITS, SPARE_BITS, TwoWayIndex, _count_pairs, _count_phrases, collocations,
                                     word_codes)

SCHEMA = "doc_id long, lang string, text string"


def direct(rows, least, keep, inside=80):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= inside * a for b in around):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:keep], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_rows(n):
    """Made-up texts with frequent phrases, odd characters, nulls and one hot language."""
    rng = random.Random(5)
    words = ["a", "B", "b", "cd", "é", "É", "x\x00y", " ", "e-f", "zz", "(g", "日本"]
    rows = [(None, "a b a b a b"), ("xx", None), ("xx", ""), ("xx", " \t .,;"), (None, None)]
    for i in range(n):
        text = "".join(rng.choice(words[:4 + i % 9]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\r\n"])
                       for _ in range(rng.randint(1, 40)))
        rows.append((rng.choice(["en", "en", "en", "de", None]), text + rng.choice(["", "Red Hot Iron Rod", "red hot"])))
    return rows


@pytest.mark.parametrize("shard_words", [50, 2_000_000])
def test_equals_a_direct_count(spark, monkeypatch, shard_words):
    monkeypatch.setattr(module, "SHARD_WORDS", shard_words)
    rows = made_up_rows(300)
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], SCHEMA + ", phrase int").repartition(3)
    got = [tuple(r) for r in collocations(docs, least=5, keep=40).collect()]
    assert len(got) > 60
    assert len(got) == len(set(got)) and set(got) == direct(rows, 5, 40)


def test_part_of_an_array_has_its_own_words():
    texts = pa.array([f"Made up text {i}, and more" for i in range(1500)])
    for start in (0, 500, 1000):
        want = [w for i in range(start, start + 500) for w in ["made", "up", "text", str(i), ".", "and", "more", "."]]
        assert module._tokens(texts.slice(start, 500)).to_pylist() == want


def test_empty_table_and_long_text(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "en", "Left right " * 100_000)], SCHEMA)
    top = {r["phrase"]: r for r in collocations(docs).collect()}
    assert set(top) == {"left right left right", "right left right left"}
    assert top["left right left right"]["a"] == 99_999 and top["left right left right"]["n"] == 200_000


def test_index_counts_every_phrase():
    rng = np.random.default_rng(3)
    x = np.append(0, rng.integers(0, 6, 3000))
    for sides in (["before", "after", "before"], ["after", "after", "before"], ["before"] * 3):
        index = TwoWayIndex(x)
        for n, side in enumerate(sides, 2):
            index.extend(side)
            windows = [w for w in zip(*[x[i:].tolist() for i in range(n)]) if 0 not in w]
            found = dict(zip(zip(*[p.tolist() for p in index.phrases]), index.counts.tolist()))
            assert found == Counter(windows)


def test_word_codes_are_those_of_spark(spark):
    words = ["a", "", "日本", "a much longer word than thirty-two bytes of text"]
    rows = spark.createDataFrame([("en", w) for w in words], "lang string, word string")
    want = [r[0] for r in rows.select(F.xxhash64("lang", "word")).collect()]
    assert word_codes("en", pa.array(words)).view(np.int64).tolist() == want


def test_pairs_travel_as_short_codes():
    every_word = np.full(BITMAP_BITS // 8, 255, np.uint8)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(f"w{i}" for i in range(1000))]})
    codes = [c for part in _count_pairs(lambda: every_word)(iter([batch])) for c in part.column("code").to_pylist()]
    assert len(set(codes)) == 999 and not any(c % 2**SPARE_BITS for c in codes)


def test_phrases_around_rare_triples_are_not_written_out():
    every, none = np.full(BITMAP_BITS // 8, 255, np.uint8), np.zeros(BITMAP_BITS // 8, np.uint8)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["one two three four five"]})
    for triples, lengths in ((every, [2, 2, 2, 2, 3, 3, 3, 4, 4]), (none, [2, 2, 2, 2])):
        parts = _count_phrases(lambda: every, lambda triples=triples: triples)(iter([batch]))
        assert [n for part in parts for n in part.column("words").to_pylist()] == lengths
