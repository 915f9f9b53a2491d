"""Scoring documents with a log-bilinear language model.

The model predicts each token from the ``CONTEXT`` tokens before it: their
vectors, weighted by position, add up to a vector whose product with every
unit's own vector, plus the unit's bias, is the unit's score. Units are the
most frequent words, one each, and classes of all other words by their ending;
within a class a word has its smoothed share of the counts. The number of word
units grows with the corpus. The model is trained in numpy by noise-contrastive
estimation and used with exact normalisation: a softmax over all units, in
batched matrix products.

Every training document is counted and trained on. The documents are dealt out
at random; in each pass every task goes through its share of them, starting
from the same parameters, and the results are averaged by number of tokens.
Counts are a table, never a broadcast. Scoring looks up the commonest words
locally and joins the rare ones to the counts.

Defined cases: null text counts as empty, and an empty text is just the end
token; with nothing to learn from, all counts are 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.words import CODES, REMEMBERED, words_of
from laurel.session import stored

PASSES = 3
PART_TOKENS = 2_000_000  # tokens that one task trains on in a pass
SUMS = 8  # tasks that add up the parameters of all others
FREQUENT = 192  # words that are units of their own, at least
CLASSES = 64
COMMON = 50_000  # words whose counts every task knows
CONTEXT = 4
SIZE = 16
END = b"\n"  # no word can be this
COUNTED_AT_ONCE = 300_000


def _class_of(word: bytes) -> int:
    """Class of a word: by the last two bytes before any punctuation."""
    end = (word.rstrip(b".,;:!?*$&%#") or word)[-2:]
    return (end[0] * 31 + end[-1] * 7) % CLASSES


def word_units(tokens: int) -> int:
    """Number of words that are units of their own in a corpus of so many tokens."""
    return max(FREQUENT, int(tokens ** 0.4))


class Ranks(dict):
    """Rank of each common word (as bytes), and -1 less its class for any other; remembered up to a bound."""

    def __init__(self, ranks: dict[int, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        rank = self.ranks.get(CODES[word])
        rank = self[word] = -1 - _class_of(word) if rank is None else rank
        return rank

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def word_counts(texts: DataFrame) -> DataFrame:
    """Count of every distinct token: ``code`` (64-bit), ``class``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def part() -> pa.RecordBatch:
            codes = np.fromiter((CODES[w] for w in counts), np.uint64, len(counts)).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(codes), pa.array([_class_of(w) for w in counts], pa.int32()),
                 pa.array(counts.values(), pa.int64())], names=["code", "class", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield part()
                    counts.clear()
        yield part()

    return (texts.select("text").mapInArrow(count, "code long, class int, n long")
            .groupBy("code").agg(F.min("class").alias("class"), F.sum("n").alias("n")))


def _sums_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` in order, and for each the sum of its ``values`` (an even number of 32-bit columns)."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    # Two columns add up as one complex number, in half the time.
    pairs = values.view(np.complex64).take(order, 0)
    return rows[first], np.add.reduceat(pairs, first, axis=0).view(np.float32)


class LogBilinear:
    """The model's parameters, its training and its normalised log probabilities."""

    def __init__(self, shares: np.ndarray, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        units = len(shares)
        self.shares = shares / shares.sum()
        # One more row of inputs stands for the places before a text.
        values = np.concatenate([random.normal(0, 0.1, (2 * units + 1) * SIZE), np.full(CONTEXT * SIZE, 1 / CONTEXT),
                                 np.log(self.shares)])
        # All parameters, and below them the sums of their squared gradients.
        self.state = np.stack([values, np.full(len(values), 1e-5)]).astype(np.float32)

    def parts(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of ``values``: input vectors, output vectors, weights of the places, biases."""
        units = len(self.shares)
        inputs, outputs, places, bias = np.split(values, np.cumsum([(units + 1) * SIZE, units * SIZE, CONTEXT * SIZE]))
        return inputs.reshape(-1, SIZE), outputs.reshape(-1, SIZE), places.reshape(-1, SIZE), bias

    def blocks(self, texts: list[np.ndarray], size: int) -> np.ndarray:
        """The texts end to end in rows of ``size`` tokens, each after the ``CONTEXT`` tokens before it.

        The unit of the places before a text stands between texts and fills the last row.
        """
        gap = np.full(CONTEXT, len(self.shares), np.int32)
        tokens = np.concatenate([part for text in texts for part in (gap, text)])
        tokens = np.r_[tokens, np.full((CONTEXT - len(tokens)) % size, len(self.shares), np.int32)]
        return np.lib.stride_tricks.sliding_window_view(tokens, size + CONTEXT)[::size]

    @staticmethod
    def expected(before: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What the vectors ``before`` each token of a block add up to, the nearest weighted by the first place."""
        return sum(before[:, CONTEXT - 1 - i:-1 - i] * places[i] for i in range(CONTEXT))

    def train(self, texts: list[np.ndarray], random: np.random.Generator, noise: int = 25, block: int = 128,
              blocks: int = 16, rate: float = 0.1) -> None:
        """Noise-contrastive estimation: tell each token from ``noise`` draws of the unigram distribution.

        A step takes ``blocks`` blocks from all over the texts. The tokens of a block share their draws.
        """
        units = len(self.shares)
        inputs, outputs, places, bias = self.parts(self.state[0])
        squares = self.parts(self.state[1])
        log_noise = np.log(self.shares * noise).astype(np.float32)
        reach = np.cumsum(self.shares)
        tokens = self.blocks(texts, block)

        def move(values: np.ndarray, sums: np.ndarray, rows: np.ndarray | slice, step: np.ndarray) -> None:
            total = sums[rows] + step * step
            sums[rows] = total
            values[rows] -= rate * step / np.sqrt(total)

        order = random.permutation(len(tokens))
        for at in range(0, len(order), blocks):
            part = tokens[order[at:at + blocks]]
            before, right = inputs.take(part, 0), part[:, CONTEXT:]
            real = (right < units).astype(np.float32)
            right = np.minimum(right, units - 1)
            drawn = np.minimum(np.searchsorted(reach, random.random((len(part), noise)), side="right"), units - 1)
            hidden, ahead = self.expected(before, places), outputs.take(right, 0)
            other, offset = outputs.take(drawn, 0), bias - log_noise
            # Probability that a token is data, minus whether it is: the gradient of each score.
            good = -real / (1 + np.exp(np.einsum("bij,bij->bi", hidden, ahead) + offset.take(right)))
            bad = hidden @ other.transpose(0, 2, 1) + offset.take(drawn)[:, None]
            bad = real[..., None] / (1 + np.exp(-bad))
            back = bad @ other + good[..., None] * ahead
            # One row for each token and each draw: the steps of its input vector, output vector and bias.
            steps = np.zeros((part.size + drawn.size, 2 * SIZE + 2), np.float32)
            seen, noisy = steps[:part.size].reshape(*part.shape, -1), steps[part.size:].reshape(*drawn.shape, -1)
            to_places = np.empty_like(places)
            for i in range(CONTEXT):
                place = slice(CONTEXT - 1 - i, -1 - i)
                seen[:, place, :SIZE] += back * places[i]
                to_places[i] = np.einsum("bij,bij->j", before[:, place], back)
            seen[:, CONTEXT:, SIZE:-2], seen[:, CONTEXT:, -2] = hidden * good[..., None], good
            noisy[..., SIZE:-2], noisy[..., -2] = bad.transpose(0, 2, 1) @ hidden, bad.sum(1)
            rows, steps = _sums_by_row(np.r_[part.ravel(), drawn.ravel()].astype(np.min_scalar_type(units)), steps)
            size = max(1.0, real.sum())
            steps /= size
            move(inputs, squares[0], rows, steps[:, :SIZE])
            move(places, squares[2], slice(None), to_places / size)
            known = np.searchsorted(rows, units)
            move(outputs, squares[1], rows[:known], steps[:known, SIZE:-2])
            move(bias, squares[3], rows[:known], steps[:known, -2])

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Sum of the binary log probabilities of each text's units."""
        inputs, outputs, places, bias = self.parts(self.state[0])
        # The bias is one more component, whose partner is always 1. Powers of 2 are faster than those of e.
        outputs = (np.c_[outputs, bias] / np.log(2)).astype(np.float32)
        across, ones = outputs.T.copy(), np.ones(len(bias), np.float32)
        found = []
        for part in self.blocks(texts, 2**13):
            hidden = np.c_[self.expected(inputs.take(part, 0)[None], places)[0], np.ones(2**13, np.float32)]
            right = np.einsum("ij,ij->i", hidden, outputs.take(np.minimum(part[CONTEXT:], len(bias) - 1), 0))
            rows = 2**18 // len(bias) + 1  # scores that stay in the processor's cache
            for at in range(0, len(hidden), rows):
                scores = hidden[at:at + rows] @ across
                with np.errstate(over="ignore"):
                    total = np.exp2(scores, out=scores) @ ones
                if np.isfinite(total).all() and total.all():
                    found.append(right[at:at + rows] - np.log2(total))
                else:  # beyond what exp2 can take
                    scores = hidden[at:at + rows] @ across
                    top = scores.max(1)
                    found.append(right[at:at + rows] - top - np.log2(np.exp2(scores - top[:, None]) @ ones))
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes + CONTEXT) - sizes - CONTEXT
        return np.add.reduceat(np.r_[*found, 0.0], np.c_[starts, starts + sizes].ravel())[::2]


def train_on_all(model: LogBilinear, coded: DataFrame, passes: int = PASSES) -> None:
    """Train on every row of ``coded`` (``units``: a text's units as 32-bit integers) in each pass."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, np.zeros(model.state.size)
        for batch in batches:
            for n, state in zip(batch.column("tokens"), batch.column("state"), strict=True):
                tokens += n.as_py()
                total += np.frombuffer(state.as_py(), np.float32) * float(n.as_py())
        if tokens:
            mean = (total / tokens).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"part": [0], "tokens": [tokens], "state": [mean.tobytes()]})

    for turn in range(passes):
        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            part, tokens = TaskContext.get().partitionId(), 0
            random = np.random.default_rng([turn, part])
            for batch in batches:
                texts, size = [], 0
                for i, text in enumerate(batch.column("units"), 1):
                    texts.append(np.frombuffer(text.as_py(), np.int32))
                    size += len(texts[-1])
                    if size > 2**18 or i == batch.num_rows:
                        model.train(texts, random)
                        tokens += size
                        texts, size = [], 0
            if tokens:
                yield pa.RecordBatch.from_pydict({"part": [part], "tokens": [tokens],
                                                  "state": [model.state.tobytes()]})

        schema = "part long, tokens long, state binary"
        sums = coded.mapInArrow(learn, schema).repartition(SUMS, "part").mapInArrow(add, schema).collect()
        if sums:
            states = [np.frombuffer(r["state"], np.float32) for r in sums]
            model.state = np.average(states, 0, [r["tokens"] for r in sums]).astype(np.float32).reshape(2, -1)


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), learning from the rows where ``learned`` holds.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    smoothed counts) and ``score`` (under the model).
    """
    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(True)).alias("learned"))
    counts = stored(word_counts(rows.where("learned")), "language-model")
    classes = {r["class"]: (r["n"], r["v"]) for r in
               counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    tokens, distinct = sum(n for n, _ in classes.values()), sum(v for _, v in classes.values())
    common = counts.orderBy(F.desc("n"), "code").limit(max(COMMON, word_units(tokens))).toPandas()
    frequent = common.head(word_units(tokens))
    mass = np.zeros((CLASSES, 2))
    for name, pair in classes.items():
        mass[name] = pair
    np.subtract.at(mass, frequent["class"].to_numpy(int), np.stack([frequent["n"], np.ones(len(frequent))], 1))
    ranks = Ranks({int(c) % 2**64: i for i, c in enumerate(common["code"])})
    # By rank, and from the end by class: each word's unit, and the logarithm of its smoothed count.
    unit_of = np.r_[common["class"].to_numpy(np.int32), np.arange(CLASSES, dtype=np.int32)[::-1]]
    unit_of[:len(frequent)] = CLASSES + np.arange(len(frequent))
    log_of = np.r_[np.log10(common["n"].to_numpy(float) + 0.5), np.zeros(CLASSES)]
    model = LogBilinear(np.r_[mass[:, 0] + 0.5, frequent["n"]])
    within = np.log10(mass[:, 0] + 0.5 * (mass[:, 1] + 1))
    base = np.log10(tokens + 0.5 * (distinct + 1))
    # What a word adds to its unit's score: words in a class have a share of it, frequent ones are their unit.
    share_of = np.where(unit_of < CLASSES, log_of - within[np.minimum(unit_of, CLASSES - 1)], 0)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [unit_of[ranks.of([*words_of(t.as_py()), END])].tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("deal"), pa.array(coded, pa.binary())], names=["deal", "units"])

    # Dealt at random, so that every task sees all kinds of documents.
    dealt = (rows.where("learned").select(F.xxhash64("doc_id", "text").alias("deal"), "text")
             .mapInArrow(code, "deal long, units binary").repartition(tokens // PART_TOKENS + 1, "deal")
             .sortWithinPartitions("deal"))
    train_on_all(model, stored(dealt.select("units"), "language-model"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = (TaskContext.get().partitionId()) << 33
        for batch in batches:
            out: list[tuple] = []
            units: list[np.ndarray] = []
            for text in batch.column("text"):
                words = [*words_of(text.as_py()), END]
                rank = ranks.of(words)
                units.append(unit_of[rank])
                rare = Counter(CODES[words[i]] for i in np.flatnonzero(rank < 0))
                out.append((row, len(words), len(words) - rare.total(), float(log_of[rank].sum()) - base * len(words),
                            float(share_of[rank].sum()), [c - 2**64 if c >= 2**63 else c for c in rare], list(rare.values())))
                row += 1
            columns = list(zip(*out, strict=True)) or [[]] * 7
            if units:
                columns[4] = np.array(columns[4]) + model.log_probabilities(units) * np.log10(2)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learned"),
                 *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "learned", "row", "n_tokens", "n_common", "base", "own", "rare", "times"])

    scored = stored(rows.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learned boolean, "
                                    "row long, n_tokens long, n_common long, base double, own double, "
                                    "rare array<long>, times array<int>"), "language-model")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.rare", "w.times")
    known = (rare.join(counts.select(F.col("code").alias("rare"), "n"), "rare", "left")
             .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("sum"),
                                 F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known")))
    return (scored.drop("rare", "times").join(known, "row", "left").na.fill(0, ["sum", "known"])
            .select("doc_id", "learned", "n_tokens", (F.col("n_common") + F.col("known")).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.col("sum")).alias("base_score"),
                    (F.col("own") + F.col("sum")).alias("score")))
