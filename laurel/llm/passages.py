"""Removal of byte passages that an earlier document already holds.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. The search follows prefix-free parsing:

* A rolling hash over ``GRAM`` bytes sets triggers: each string of ``LENGTH``
  bytes is owned by the smallest hash in it, so equal strings have the same
  trigger wherever they stand. Neighbouring strings with one trigger form a
  phrase, and the phrases of a document are its parse.
* Each phrase has a digest. A phrase that a smaller document holds too goes as a
  whole: trigger and digest, 88 bits of hash, tell that without its bytes.
* What is left is the first copy of each phrase. It can still repeat in part
  where its trigger has other phrases. Only such phrases travel as bytes: they
  form a dictionary, brought together by trigger.
* The suffixes of the dictionary are sorted by their first ``LENGTH`` bytes (a
  suffix array of each part, as deep as a match needs). Phrases overlap so far
  that every string lies within one, so this order is the order of the corpus.
  Equal neighbours are repeats.
* The repeats go back along the parse to their places in the documents.

Texts that repeat as a whole cost one dictionary entry at most, however often
they occur. Where a passage is very common, nearly every document adds a phrase
with its own context to the trigger at the passage's edge. Phrases of a trigger
with more than ``OFTEN`` different ones are therefore split into their strings,
and each string is its own trigger: the strings spread over all tasks, and a
task remembers one at a time.

Defined cases: null text is empty; matches never cross documents; rows without
an id neither lose nor lend passages; of rows with the same id none is earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
SLICE_BYTES = 2**20
OFTEN = 10_000
MIX = np.uint64(0x9E3779B97F4A7C15)
PHRASE = ["trigger", "doc_id", "tag", "start", "stop", "phrase"]
CUT_BITS = 24  # 40 bits of a trigger are enough to meet by: a chance meeting only costs a comparison
SHARED_BITS = 2**16 - 1  # of a digest: those it has from its trigger, which need not be sent twice
PLACE_BITS = np.uint64(28)  # of a position within a slice


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, row ends and bytes of runs of texts of about ``SLICE_BYTES``."""
    binary = texts.fill_null("").cast(pa.large_binary())
    ends = np.cumsum([len(t.as_buffer()) for t in binary])
    at = 0
    while at < len(binary):
        start = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, start + SLICE_BYTES)))
        part = np.frombuffer(b"".join(t.as_py() for t in binary[at:to]), np.uint8)
        yield at, ends[at:to] - start, part
        at = to


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Parse texts that stand end to end: each phrase's trigger, text, first and last string start, and digest."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64))
    code, factor, width = data.astype(np.uint64) + np.uint64(1), MIX, 1
    while width < GRAM:
        code = code[:-width] * factor + code[width:]
        with np.errstate(over="ignore"):
            factor = factor * factor
        width *= 2
    code = (code ^ (code >> np.uint64(32))) * MIX
    # The position is part of what is compared, so the first of equal hashes wins.
    low = (code >> PLACE_BITS << PLACE_BITS) | np.arange(len(code), dtype=np.uint64)
    grams, width = LENGTH - GRAM + 1, 1
    while width * 2 <= grams:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[grams - width:grams - width + n])
    owner = (low & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(ends, np.arange(n), side="right")
    inside = np.flatnonzero(np.arange(n) + LENGTH <= ends[text])
    if not len(inside):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64))
    new = np.r_[True, (np.diff(owner[inside]) != 0) | (np.diff(text[inside]) != 0)]
    first = inside[new]
    last = inside[np.r_[np.flatnonzero(new)[1:] - 1, len(inside) - 1]]
    # The grams from both ends meet, since no phrase is longer than 2 * LENGTH - GRAM.
    digest = (last - first).astype(np.uint64)
    for start in (first, first + GRAM, first + 2 * GRAM, last + 2, last + 2 + GRAM, last + 2 + 2 * GRAM):
        digest = (digest ^ code[start]) * MIX
        digest ^= digest >> np.uint64(32)
    trigger, shared = code[owner[first]], np.uint64(SHARED_BITS)
    return trigger, text[first], first, last, (digest & ~shared) | (trigger >> np.uint64(CUT_BITS) & shared)


def _triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for at, ends, data in _slices(batch.column("text")):
            trigger, text, _, _, digest = phrases(data, ends)
            order = np.lexsort((digest, text))
            trigger, text, digest = trigger[order], text[order], digest[order]
            new = np.r_[True, (np.diff(text) != 0) | (digest[1:] != digest[:-1])][:len(text)]
            # The digest has the other 16 bits of the trigger.
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest[new].view(np.int64)), pa.array((trigger[new] >> np.uint64(CUT_BITS + 16)).view(np.int64)),
                 pa.array(ids[at + text[new]])], names=["digest", "trigger", "doc_id"])


def _gather(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of many, possibly overlapping, stretches end to end."""
    begin = np.cumsum(size) - size
    return data[np.arange(size.sum()) - np.repeat(begin - first, size)]


def _strings(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The strings of ``LENGTH`` bytes at ``start``, one per row, filled up with zeros to whole 64-bit words."""
    strings = np.zeros((len(start), -(-LENGTH // 8) * 8), np.uint8)
    if len(start):
        strings[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[start]
    return strings


def _split(data: np.ndarray, often: np.ndarray, trigger: np.ndarray, text: np.ndarray, first: np.ndarray,
           last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split the phrases marked by ``often`` into their strings, with a hash of each string as its trigger."""
    count = (last - first + 1)[often]
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first[often], count)
    code = np.zeros(len(start), np.uint64)
    for word in _strings(data, start).view(np.uint64).T:
        code = (code ^ word) * MIX
        code ^= code >> np.uint64(32)
    return (np.r_[trigger[~often], code], np.r_[text[~often], np.repeat(text[often], count)],
            np.r_[first[~often], start], np.r_[last[~often], start])


def _listed(digest: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each phrase stands in the list of its own text."""
    wanted = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return np.isin((digest ^ (text.astype(np.uint64) * MIX)) * MIX, (wanted ^ (row.astype(np.uint64) * MIX)) * MIX)


def _shared_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of phrases that go as a whole (without bytes), and the phrases to compare."""
    for whole in batches:
        batch = whole.filter(whole.column("repeated").is_valid())
        ids, tags = batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy()
        for at, ends, data in _slices(batch.column("text")):
            trigger, text, first, last, digest = phrases(data, ends)
            begins = np.r_[0, ends[:-1]]
            repeated, compared, common = (
                _listed(digest, text, batch.column(c).slice(at, len(ends))) for c in ("repeated", "compared", "common"))
            gone = np.flatnonzero(repeated)
            new = np.r_[True, (np.diff(gone) != 1) | (np.diff(text[gone]) != 0)][:len(gone)]
            end = gone[np.r_[new[1:], True][:len(gone)]]
            gone = gone[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger[gone].view(np.int64) & -2**CUT_BITS), pa.array(ids[at + text[gone]]), pa.array(tags[at + text[gone]]),
                 pa.array(first[gone] - begins[text[gone]]), pa.array(last[end] + LENGTH - begins[text[gone]]),
                 pa.nulls(len(gone), pa.binary())], names=PHRASE)
            often = common[compared]
            trigger, text, first, last = trigger[compared], text[compared], first[compared], last[compared]
            if often.any():
                trigger, text, first, last = _split(data, often, trigger, text, first, last)
            size = last - first + LENGTH
            buffers = [None, pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.py_buffer(_gather(data, first, size))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger.view(np.int64) & -2**CUT_BITS), pa.array(ids[at + text]), pa.array(tags[at + text]),
                 pa.array(first - begins[text]), pa.array(last + LENGTH - begins[text]),
                 pa.Array.from_buffers(pa.binary(), len(first), buffers)], names=PHRASE)


def _earlier(trigger: np.ndarray, doc: np.ndarray, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string start of the dictionary's phrases: its phrase, and the smallest document with that string."""
    count = size - LENGTH + 1
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - (np.cumsum(size) - size), count)
    phrase = np.repeat(np.arange(len(size)), count)
    words = _strings(data, start).view(">u8").astype(np.uint64)
    order = np.lexsort((doc[phrase], *words.T[::-1], trigger[phrase]))
    ranked = words[order]
    new = np.r_[True, (ranked[1:] != ranked[:-1]).any(1) | (np.diff(trigger[phrase[order]]) != 0)]
    smallest = np.empty(len(order), doc.dtype)
    smallest[order] = doc[phrase[order]][new][np.cumsum(new) - 1]
    return phrase, smallest


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs of phrases that arrive in order of trigger and document."""
    known: pa.RecordBatch | None = None
    for arrived in batches:
        yield arrived.filter(arrived.column("phrase").is_null()).select(PHRASE[1:5])
        batch = arrived.filter(arrived.column("phrase").is_valid())
        carried = known.num_rows if known is not None else 0
        rows = pa.Table.from_batches([b for b in (known, batch) if b is not None]).combine_chunks()
        if not rows.num_rows:
            continue
        trigger, doc, tag, at = (rows.column(c).to_numpy() for c in PHRASE[:4])
        coded = rows.column("phrase").combine_chunks().dictionary_encode()
        code = coded.indices.to_numpy()
        # Rows come in order of document, so an entry's first row has its smallest one.
        entry = np.unique(code, return_index=True)[1]
        size = np.array([len(p.as_buffer()) for p in coded.dictionary])
        data = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.uint8)
        phrase, smallest = _earlier(trigger[entry], doc[entry], data, size)
        begin = np.searchsorted(phrase, np.arange(len(size)))
        # Every string start of every new row, in the row's own document.
        row = np.arange(carried, rows.num_rows)
        count = (size - LENGTH + 1)[code[row]]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner = np.repeat(row, count)
        gone = np.flatnonzero(smallest[begin[code[owner]] + place] < doc[owner])
        cut = np.r_[True, (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0)] if len(gone) else np.zeros(0, bool)
        first = gone[cut]
        last = gone[np.r_[np.flatnonzero(cut)[1:] - 1, len(gone) - 1]] if len(gone) else first
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[owner[first]]), pa.array(tag[owner[first]]), pa.array(at[owner[first]] + place[first]),
             pa.array(at[owner[first]] + place[last] + LENGTH)], names=["doc_id", "tag", "start", "stop"])
        last_ones = np.sort(entry[trigger[entry] == trigger[-1]])
        known = rows.take(pa.array(last_ones)).combine_chunks().to_batches()[0]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        lists = (batch.column(c) for c in ("tags", "starts", "stops"))
        for text, tag, *spans in zip(batch.column("text"), batch.column("tag"), *lists, strict=True):
            data = (text.as_py() or "").encode()
            tags, starts, stops = (np.array(s.as_py() or [], np.int64) for s in spans)
            own = tags == tag.as_py()
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, starts[own], 1)
            np.add.at(depth, stops[own], -1)
            gone = np.cumsum(depth)[:-1] > 0
            n_bytes.append(len(data))
            n_removed.append(int(gone.sum()))
            n_spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, often: int = OFTEN) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with what is left of it.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept`` (the remaining bytes, which may cut through characters).
    """
    # The tag tells apart rows that share an id but not a text. It travels with every phrase, so it has 40 bits;
    # zeros below them compress together with those of the id.
    tag = F.xxhash64("text").bitwiseAND(F.lit(-2**CUT_BITS)).alias("tag")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", tag)
    known = texts.where(F.col("doc_id").isNotNull())
    rest = F.col("digest").bitwiseAND(F.lit(SHARED_BITS))
    same = Window.partitionBy("trigger", "rest")
    first, several = F.col("first") == F.col("doc_id"), F.col("least") < F.col("most")
    shared = (known.select("doc_id", "text").mapInArrow(_triggers, "digest long, trigger long, doc_id long")
              .repartition("trigger", rest).withColumn("rest", rest)
              .withColumn("first", F.min("doc_id").over(Window.partitionBy("trigger", "rest", "digest")))
              .withColumn("least", F.min("digest").over(same)).withColumn("most", F.max("digest").over(same))
              .withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same))
              .withColumn("often", F.approx_count_distinct("digest").over(same) > often)
              .where((F.col("low") < F.col("high")) & (~first | several))
              .groupBy("doc_id").agg(F.collect_list(F.when(~first, F.col("digest"))).alias("repeated"),
                                     F.collect_list(F.when(first, F.col("digest"))).alias("compared"),
                                     F.collect_list(F.when(first & F.col("often"), F.col("digest"))).alias("common")))
    # Both joins keep all texts and go by id alone, so Spark shuffles the texts once for the two.
    repeats = (texts.join(shared.hint("merge"), "doc_id", "left").mapInArrow(
                   _shared_phrases, "trigger long, doc_id long, tag long, start long, stop long, phrase binary")
               .repartition("trigger").sortWithinPartitions("trigger", "doc_id")
               .mapInArrow(_repeats, "doc_id long, tag long, start long, stop long")
               .groupBy("doc_id").agg(F.collect_list("tag").alias("tags"), F.collect_list("start").alias("starts"),
                                      F.collect_list("stop").alias("stops")))
    return (texts.join(repeats.hint("merge"), "doc_id", "left")
            .select("doc_id", "text", "tag", "tags", "starts", "stops")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
