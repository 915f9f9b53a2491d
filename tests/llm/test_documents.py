"""Document operators against brute force, round trips and odd rows. All texts are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from laurel.llm.language_id import identify_language, learn_languages
from laurel.llm.language_model import CONTEXT, LogBilinear, score_documents, word_units
from laurel.llm.mixing import mix_sources, repeat_as_mixed, word_count
from laurel.llm.passages import remove_repeated_passages
from laurel.llm.pieces import PieceEncoder, encode_and_decode
from laurel.llm.pseudonyms import pseudonymise
from laurel.llm.shingle_join import keep_one_of_each_group, near_duplicate_documents, shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(1, 8)))
    base = [[word() for _ in range(r.randint(5, 120))] for _ in range(12)]
    passage = " ".join(word() for _ in range(15))
    texts = [" ".join(b) for b in base]
    for b in base[:8]:
        near = list(b)
        near[r.randrange(len(near))] = "changed"
        texts += [" ".join(near), " ".join(b) + " " + passage, passage + " É " + " ".join(b[::-1])]
    texts += [None, "", " \n\t", "one", "one two", "x" * 3000, texts[0], "日本 🙂 ▁ <s>"]
    out = [(i, t, "aa" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[1], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_passages_match_a_direct_search(docs, rows, empty):
    seen, want = {}, Counter()
    known = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    for doc, text, *_ in known:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc) < doc:
                gone.update(range(i, i + 50))
        want[doc, len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone)] += 1
    want[None, len(rows[-1][1]), 0, rows[-1][1].encode()] += 1
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"]))
                  for r in remove_repeated_passages(docs).collect())
    assert got == want and any(k[2] for k in want)
    assert remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_match_all_pairs(docs, rows, words, percent):
    sets = {r[0]: set(shingle_set(r[1], words).tolist()) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicate_documents(docs, words, percent).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in got if r["doc_id"] is not None} == set(group.items())
    left = keep_one_of_each_group(docs, words, percent)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect() if r["doc_id"] is not None) == sorted(set(group.values()))


def test_mix_comes_near_its_targets(docs, rows, empty):
    mixed = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size"))).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in mixed}
    assert math.isclose(sum(t for _, t in targets.values()), 1.5 * sum(s for s, _ in targets.values()))
    for source, (_, target) in targets.items():
        assert abs(sum(r["taken"] for r in mixed if r["source"] == source) - target) <= 8 * len(rows)
    assert repeat_as_mixed(docs).columns == docs.columns
    assert repeat_as_mixed(empty).count() == 0


def test_pseudonyms_keep_format_and_stay_linked(spark):
    # Made-up personal values and look-alikes.
    texts = ["call +1 (988) 555-2485, card 4337166598464399, a.b7@mail.example.com",
             "4337 1665 9846 4399 on 1999-12-31 from 70.123.182.155", "4337166598464398 1999-13-31 300.1.1.1 v2.0", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r["text"] for r in pseudonymise(df, "key").orderBy("id").collect()]
    assert got[2:] == texts[2:]
    assert not any(v in got[0] + got[1] for v in ("555-2485", "4337166598464399", "a.b7@", "1999-12-31", "70.123"))
    card = got[0].split("card ")[1][:16]
    assert card == got[1][:19].replace(" ", "")
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(card))).first()[0]
    assert got != [r["text"] for r in pseudonymise(df, "other").orderBy("id").collect()]


def test_pieces_equal_the_library(docs, empty):
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_file=model_path())
    for r in encode_and_decode(docs, model_path()).collect():
        assert r["ids"] == [*sp.encode(r["text"] or ""), sp.eos_id()]
        assert r["decoded"] == sp.decode(r["ids"])
    assert encode_and_decode(empty, model_path()).count() == 0


def test_every_word_is_compared_with_the_library():
    with open(model_path(), "rb") as file:
        encoder = PieceEncoder(file.read())
    encoder.id_of_character[ord("q")] = encoder.ids["x"]  # a made-up fault in one letter
    assert len(encoder.encode(["a word " * 20_000])[0]) > 20_000
    with pytest.raises(ValueError, match="differs from the library"):
        encoder.encode(["a word " * 20_000 + "q"])


def test_languages_on_held_out_texts(spark, docs, empty):
    r = random.Random(1)
    vocabulary = {"en": "the of and that with this from have were which".split(),
                  "de": "der die und nicht mit sich auch werden eine über".split()}
    made = [(i, " ".join(r.choices(vocabulary[lang], k=12)), lang, None, None)
            for i in range(80) for lang in [("en", "de")[i % 2]]]
    table = spark.createDataFrame(made, SCHEMA)
    model = learn_languages(table.where("doc_id < 40"), model_path())
    got = identify_language(table.where("doc_id >= 40"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in got)
    odd = {r["text"]: r["lang_pred"] for r in identify_language(docs, model).collect()}
    assert odd[None] == odd[""] == odd[" \n\t"] == "und"
    units = identify_language(spark.createDataFrame([("x² m³",), ("² ³",)], "text string"), model)
    assert [r["lang_pred"] == "und" for r in units.collect()] == [False, True]
    nothing = identify_language(table, learn_languages(empty, model_path()))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_language_model_counts(docs, rows, empty):
    learned = F.col("doc_id") % 4 != 1
    tokens = [((r[0]), [*(r[1] or "").encode().lower().split(), b"\n"]) for r in rows]
    counts = Counter(w for i, t in tokens if i is None or i % 4 != 1 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((len(t), sum(w in counts for w in t),
                   round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t), 6))
                  for _, t in tokens)
    got = score_documents(docs, learned).collect()
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)
    assert score_documents(empty, learned).count() == 0


def test_language_model_learns_from_every_document(spark):
    # Only the last 200 documents in the order of their hashes tell that "right" follows "left".
    ids = [r["id"] for r in spark.range(1700).orderBy(F.xxhash64("id")).collect()]
    r = random.Random(2)
    made = [(i, " ".join(r.choices("abcdefgh", k=12)), None, None, None) for i in ids[:1500]]
    made += [(i, "left right " * 10, None, None, None) for i in ids[1500:]]
    table = spark.createDataFrame([*made, (5000, "left right " * 10, None, None, None)], SCHEMA)
    got = score_documents(table, F.col("doc_id") < 5000).where("doc_id = 5000").first()
    assert got["score"] > got["base_score"] + 5
    assert word_units(10**10) > word_units(10**8) > word_units(10**6)


def test_language_model_probabilities_of_many_texts_at_once():
    random = np.random.default_rng(0)
    texts = [random.integers(0, 79, n).astype(np.int32) for n in (1, 3, 9000, 2, 8188, 1)]
    for scale in (1, 300):  # the larger one takes scores beyond the range of 32-bit powers
        model = LogBilinear(np.arange(1, 80.))
        model.state[0] *= scale
        inputs, outputs, places, bias = model.parts(model.state[0].astype(float))
        want = []
        for text in texts:
            before = np.r_[np.full(CONTEXT, 79), text]
            hidden = sum(inputs[before[CONTEXT - 1 - i:-1 - i]] * places[i] for i in range(CONTEXT))
            scores = hidden @ outputs.T + bias
            scores -= scores.max(1, keepdims=True)
            want.append((scores[np.arange(len(text)), text] - np.log(np.exp(scores).sum(1))).sum() / np.log(2))
        np.testing.assert_allclose(model.log_probabilities(texts), want, rtol=1e-5)
