"""A passage that very many documents share, each with its own text around it. All texts are made up."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from laurel.llm.passages import SHARED_BITS, _shared_phrases, _triggers, phrases, remove_repeated_passages


def made_texts(n):
    r = random.Random(8)
    word = lambda: "".join(r.choices("abcdefgh", k=6))
    passage = " ".join(word() for _ in range(20))
    return [" ".join([*(word() for _ in range(12)), passage, *(word() for _ in range(12))]) for _ in range(n)]


def test_common_triggers_hold_one_string_each():
    texts = made_texts(60)
    parsed = [phrases(np.frombuffer(t.encode(), np.uint8), np.array([len(t)])) for t in texts]
    found, times = np.unique(np.concatenate([np.unique(p[0]) for p in parsed]), return_counts=True)
    shared = [p[4][np.isin(p[0], found[times > 1])].view(np.int64).tolist() for p in parsed]
    batch = pa.RecordBatch.from_pydict({
        "doc_id": list(range(60)), "text": texts, "tag": [0] * 60, "repeated": pa.array([[]] * 60, pa.list_(pa.int64())),
        "compared": shared, "common": shared})
    phrases_of = defaultdict(set)
    for part in _shared_phrases(iter([batch])):
        for trigger, phrase in zip(part.column("trigger").to_pylist(), part.column("phrase").to_pylist(), strict=True):
            phrases_of[trigger].add(phrase)
    assert phrases_of and max(map(len, phrases_of.values())) == 1


def test_splitting_removes_the_same_passages(spark):
    docs = spark.createDataFrame(list(enumerate(made_texts(60))), "doc_id long, text string").repartition(3)
    whole, split = ({tuple(r) for r in remove_repeated_passages(docs, often).collect()} for often in (1000, 3))
    assert whole == split and sum(r[2] > 100 for r in split) == 59


def test_phrases_of_copies_travel_without_bytes(spark):
    text = made_texts(1)[0]
    parsed = phrases(np.frombuffer(text.encode(), np.uint8), np.array([len(text)]))
    everything, nothing = [parsed[4].view(np.int64).tolist()], pa.array([[]], pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_pydict({"doc_id": [7], "text": [text], "tag": [0], "repeated": everything,
                                        "compared": nothing, "common": nothing})
    rows = pa.Table.from_batches(_shared_phrases(iter([batch]))).to_pylist()
    assert [(r["start"], r["stop"], r["phrase"]) for r in rows] == [(0, len(text), None)]
    copies = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string").repartition(4)
    left = {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(copies).collect()}
    assert left == {i: b"" if i else text.encode() for i in range(40)}


def test_triggers_travel_once():
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(300))
    trigger, _, _, _, digest = phrases(np.frombuffer(text.encode(), np.uint8), np.array([len(text)]))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    rows = pa.Table.from_batches(_triggers(iter([batch]))).to_pylist()
    # A digest and 24 more bits hold 40 bits of the trigger.
    met = {r["trigger"] << 16 | r["digest"] & SHARED_BITS for r in rows}
    assert met == {int(t) >> 24 for t in trigger} and all(r["trigger"] < 2**24 for r in rows)
    assert len(rows) == len(set(digest.tolist()))
