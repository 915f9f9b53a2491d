"""Packed sequences: same tokens as the tokenizers library, no gaps, close to the fewest."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from laurel.llm.packing import byte_encoder, cut_documents, pack, plan_fillings


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary)


def test_same_ids_as_the_library(vocabulary, library):
    encoder, rng = byte_encoder(vocabulary), random.Random(1)
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b 1{c}2 !{c}? {c}{c}  {c} x" for c in letters[:0x3000]]
    texts += ["".join(rng.choices(letters[:600] + [" ", "\n", "'s", "<|endoftext|>"] * 40, k=40)) for _ in range(3000)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.encode(t, allowed_special="all") for t in texts] == want


def test_pieces_are_gapless_and_whole(spark, vocabulary, library):
    texts = [None, "", "word " * 5000, *["some words and 日本 " * n for n in range(60)], *["same text"] * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack(cut_documents(docs, vocabulary, longest=100), 100).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] <= 100 and (r["piece"] == 0 or r["length"] == 100)
        ids[r["doc_id"]] += np.frombuffer(r["tokens"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert dict(ids) == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 100
    assert len(places) <= 1.02 * sum(r["length"] for r in rows) / 100 + 1


def test_odd_lengths_and_clashing_columns(spark):
    rows = [(1, None, 5), (2, 0, 5), (3, -4, 5), (4, 10, 5), (5, 99, 5), (6, 4, 5), (7, 6, 5)]
    got = {r["size"]: r for r in pack(spark.createDataFrame(rows, "size long, length long, offset int"), 10).collect()}
    assert [got[i]["sequence_id"] for i in (1, 2, 3)] == [None] * 3 and [got[i]["offset"] for i in (1, 2, 3)] == [None] * 3
    assert len({got[i]["sequence_id"] for i in (4, 5, 6, 7)}) == 3 and got[6]["sequence_id"] == got[7]["sequence_id"]
    assert pack(spark.createDataFrame([], "length long")).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_holds_the_histogram_in_few_sequences(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 255): rng.randint(1, 10 ** rng.randint(0, 6)) for _ in range(100)}
    plan = plan_fillings(histogram, 256)
    held, best_fit = Counter(), 0
    for filling, times in plan:
        assert sum(filling) <= 256 and times > 0
        for length in filling:
            held[length] += times
    assert held == histogram
    room = Counter()  # plain best fit, the longest first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            fits = min((r for r, n in room.items() if n and r >= length), default=None)
            copies = 1 if fits is None else min(left, room[fits])
            if fits is None:
                copies = max(1, left // (256 // length))
                taken = min(left, 256 // length)
                room[256 - taken * length] += copies
                best_fit += copies
                left -= copies * taken
            else:
                room[fits] -= copies
                room[fits - length] += copies
                left -= copies
    assert sum(times for _, times in plan) <= best_fit * 1.003 + 1
