"""Packs tokenised documents into as few sequences of a fixed length as it can.

``cut_documents`` turns texts into pieces of token ids. ``pack`` gives every
piece a sequence and its place there. What fits together depends on lengths
alone, so only the histogram of lengths comes to the driver: at most one row
per length, whatever the size of the corpus.

The plan solves the configuration linear program: how often to use each
filling of a sequence, so that the fillings together hold every length as
often as it occurs. Multiplicative weights price the lengths, starting from
a price by the token and lowering what is covered already. A knapsack table
finds the most valuable filling around each length at these prices. The
fractional counts are rounded down, what is left is solved again, and the
last few pieces are filled in by best fit.

Pieces learn their place without being gathered by length: every task numbers
its own pieces per length, and a running total per length adds what earlier
tasks hold. A length that a third of all pieces share is no bottleneck.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laurel.session import stored

STEPS = 300  # steps of the linear program; more come closer to its optimum
# How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, tokens binary"

Filling = tuple[int, ...]


@lru_cache(maxsize=1)
def byte_encoder(path: str):
    """Encoder for the byte-level vocabulary of a ``tokenizers`` file, special tokens included.

    ``tiktoken`` gives the ids that ``tokenizers`` gives, in a fifth of the time.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The file writes printable bytes as they are and the others as letters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, vocabulary: str, longest: int = 1024, end: int = 2,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, in pieces of at most ``longest``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers,
    ``start`` how many ids of the document come before. Each document ends
    with the id ``end``; a null text is an empty one, so every document has a
    piece. If the length is no multiple of ``longest``, the first piece is the
    shorter one. Other columns are left out; an empty table gives no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(value.as_py() or "", allowed_special="all")
                tokens = np.array([*ids, end], "<u4")
                bounds = [0, *range(len(tokens) % longest or longest, len(tokens) + 1, longest)]
                rows += [(key, i, a, b - a, tokens[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "tokens"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


def _best_fillings(lengths: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Per room up to ``capacity``: the highest price that fits, and the piece to take first (-1: none)."""
    value, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := fitting[room]:
            total = price[:k] + value[room - lengths[:k]]
            best = int(total.argmax())
            if total[best] > value[room]:
                value[room], take[room] = total[best], best
    return value, take


def _filling(lengths: np.ndarray, take: np.ndarray, first: int, room: int) -> Filling:
    """The filling that holds ``first`` and the most valuable pieces for the rest of the room."""
    found = [first]
    room -= int(lengths[first])
    while room > 0:
        if take[room] < 0:
            room -= 1
        else:
            found.append(int(take[room]))
            room -= int(lengths[take[room]])
    return tuple(sorted(found, reverse=True))


def _fractional_plan(lengths: np.ndarray, needed: np.ndarray, capacity: int) -> dict[Filling, float]:
    """How often to use each filling, as fractions, by multiplicative weights."""
    uses: Counter[Filling] = Counter()
    covered = np.zeros(len(lengths))  # share of the need that is met
    sequences = (lengths * needed).sum() / capacity
    for step in range(STEPS):
        ahead = covered - step / STEPS
        price = lengths / capacity * np.exp(-2 * ahead)
        value, take = _best_fillings(lengths, price, capacity)
        good = np.nonzero(price + value[capacity - lengths] >= 0.98 * value[capacity])[0]
        want = needed[good] * np.exp(-8 * ahead[good])
        for first, share in zip(good, want / want.sum() * sequences / STEPS):
            filling = _filling(lengths, take, int(first), capacity)
            uses[filling] += share
            for i in filling:
                covered[i] += share / needed[i]
    return uses


def _use(plan: Counter, left: np.ndarray, filling: Filling, times: int) -> None:
    """Use a filling ``times`` times, or as often as there are pieces for it."""
    holds = Counter(filling)
    times = min(times, *(int(left[i]) // n for i, n in holds.items()))
    if times > 0:
        plan[filling] += times
        for i, n in holds.items():
            left[i] -= n * times


def plan_fillings(histogram: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings (lengths in falling order) with their number of uses; together they hold the histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    plan: Counter[Filling] = Counter()
    shrinks = True
    while shrinks and left.any():
        at = np.nonzero(left)[0]
        before = (left * lengths).sum()
        uses = sorted(_fractional_plan(lengths[at], left[at], capacity).items(), key=lambda use: (-use[1], use[0]))
        uses = [(tuple(int(at[i]) for i in filling), times) for filling, times in uses]
        for filling, times in uses:
            _use(plan, left, filling, int(times))
        shrinks = (left * lengths).sum() <= before / 2
        if not shrinks:  # fractions below one are what is left: round them up
            for filling, times in uses:
                _use(plan, left, filling, int(np.ceil(times)))
    while left.any():
        filling, room, unused = [], capacity, left.copy()
        while len(fits := np.nonzero((unused > 0) & (lengths <= room))[0]):
            filling.append(int(fits[-1]))
            unused[fits[-1]] -= 1
            room -= int(lengths[fits[-1]])
        _use(plan, left, tuple(filling), int(left.max()))
    return [(tuple(int(lengths[i]) for i in filling), times) for filling, times in plan.items()]


def _places(plan: list[tuple[Filling, int]]) -> dict[int, np.ndarray]:
    """Per length, rows (first piece, pieces per sequence, first sequence, offset) by first piece."""
    rows: dict[int, list] = {}
    given: Counter[int] = Counter()
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length, copies in Counter(filling).items():
            rows.setdefault(length, []).append((given[length], copies, sequence, offset))
            given[length] += copies * times
            offset += length * copies
        sequence += times
    return {length: np.array(found, np.int64) for length, found in rows.items()}


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with the sequence each goes to and its ``offset`` there.

    The pieces of a sequence follow each other without gaps from offset 0. A
    piece of ``capacity`` or more has a sequence of its own; one whose length
    is null or below 1 has none (null). Columns called ``sequence_id`` or
    ``offset`` are replaced. An empty table gives no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns])
    size = F.greatest(F.least(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(capacity)), F.lit(0))
    sized = pieces.select(row.alias("row"), size.cast("int").alias("size"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the task's pieces of each length."""
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch["size"].to_numpy()
            order = np.argsort(sizes, kind="stable")
            counts = np.bincount(sizes, minlength=capacity + 1)
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["size"], pa.array(np.full(len(sizes), task, np.int32)), pa.array(nth)],
                ["row", "size", "task", "nth"])

    fields = [*sized.schema.fields, T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType())]
    numbered = stored(sized.mapInArrow(number, T.StructType(fields)), "packing")
    counts = numbered.groupBy("size", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    # At most one row per length, so at most ``capacity`` of them.
    histogram = {r["size"]: r["pieces"] for r in counts.groupBy("size").agg(F.sum("pieces").alias("pieces")).collect()}
    histogram.pop(0, None)
    whole = histogram.pop(capacity, 0)
    plan = plan_fillings(histogram, capacity) + ([((capacity,), whole)] if whole else [])
    places = _places(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nth = batch["size"].to_numpy(), batch["nth"].to_numpy()
            found = np.zeros((2, len(sizes)), np.int64)
            for size in np.unique(sizes[sizes > 0]):
                at = np.nonzero(sizes == size)[0]
                rows = places[int(size)]
                first, copies, sequence, offset = rows[np.searchsorted(rows[:, 0], nth[at], side="right") - 1].T
                of_sequence, copy = np.divmod(nth[at] - first, copies)
                found[:, at] = sequence + of_sequence, offset + copy * size
            none = pa.array(sizes == 0)
            ends = [pc.if_else(none, pa.scalar(None, pa.int64()), pa.array(f)) for f in found]
            yield pa.RecordBatch.from_arrays([batch["row"], *ends], ["row", "sequence_id", "offset"])

    ranked = numbered.join(before, ["size", "task"]).select("row", "size", (F.col("nth") + F.col("before")).alias("nth"))
    fields = [sized.schema["row"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    kept = [F.col(f"row.`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return ranked.mapInArrow(place, T.StructType(fields)).select(*kept, "sequence_id", "offset")
