"""Phrases whose words stand together more often than their parts do.

Every task indexes its texts as shards of word numbers. A shard's index (an
FM-index read in both directions) finds all phrases of the next length at once:
the occurrences of a phrase are an interval of the sorted text, and the words
that stand before or after them are the interval's entries in the transformed
text. Counts of all shards are summed; a phrase that is rare in every shard can
still be frequent in total, so shards drop nothing by their own counts.

Four passes keep the sums small. A phrase is frequent only if all shorter ones
in it are, so the first pass counts words, the second word pairs by their code,
the third triples by their code, in runs of frequent pairs, and only the last
one writes phrases out. What is frequent reaches the tasks as a bitmap of 16 MB at any size of the corpus. Codes that
fall together only let a rare phrase be counted in vain: the counts that
decide are those of the phrases themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.session import stored

SHARD_WORDS = 1_000_000  # words of a shard, which bounds a task's memory
LONGEST = 4  # words of a phrase
BITMAP_BITS = 2 ** 27
SPARE_BITS = 24  # of the code of a pair or triple: zeros instead of these take no room in the shuffle, and 40 bits tell them apart
BITMAP_ROW = 2 ** 15  # bits of one row that Spark aggregates
EMITTED_ROWS = 100_000
SLICES = 64  # parts in which a language's phrases are ranked before their leaders meet

Shard = tuple[str, np.ndarray, pa.Array]  # language, word numbers (0 between pieces) and the words by number


def _tokens(texts: pa.Array) -> pa.Array:
    """Words of all texts in order, with '.' where a piece or a text ends."""
    texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), "[.,;:!?\\n\\x0b\\f\\r]+", " . ")
    # After the replacement, which copies: ascii_lower reads the wrong bytes of a slice that was cast.
    texts = pc.ascii_lower(texts)
    texts = pc.binary_join_element_wise(pc.replace_substring(texts, "\t", " "), pa.scalar(".", texts.type),
                                        pa.scalar(" ", texts.type))
    words = pc.split_pattern(texts, " ").flatten()
    return words.filter(pc.not_equal(words, ""))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """The texts of a task as shards of one language each."""
    waiting: dict[str, list[pa.Array]] = defaultdict(list)
    size = 0

    def numbered() -> Iterator[Shard]:
        while waiting:
            lang, parts = waiting.popitem()
            coded = pa.concat_arrays(parts).dictionary_encode()
            parts.clear()
            words = coded.dictionary
            x = coded.indices.to_numpy() + 1
            end = pc.index(words, ".").as_py() + 1
            x[x == end] = 0
            yield lang, _merge_ends(x), pa.concat_arrays([pa.array([""], words.type), words])

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            # A few texts at a time, so that long ones do not pile up either.
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for start in range(0, len(texts), 500):
                tokens = _tokens(texts.slice(start, 500))
                waiting[lang].append(tokens)
                size += len(tokens)
                if size >= SHARD_WORDS:
                    yield from numbered()
                    size = 0
    yield from numbered()


def _merge_ends(x: np.ndarray) -> np.ndarray:
    """The sequence with one 0 between pieces, and one at its start."""
    x = np.append(np.zeros(1, x.dtype), x)
    return x[(x != 0) | np.append(True, x[:-1] != 0)]


def word_codes(lang: str, words: pa.Array) -> np.ndarray:
    """Codes of the words of a language, equal to Spark's ``xxhash64(lang, word)``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), seed=42)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed=seed) for word in words.cast(pa.large_binary()).to_pylist()),
                       np.uint64, len(words))


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _bitmap(codes: DataFrame) -> np.ndarray:
    """Bits of the codes in ``code``, by their lowest digits."""
    place = F.pmod(F.col("code"), F.lit(BITMAP_BITS)) + 1
    rows = (codes.groupBy(F.bitmap_bucket_number(place).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():  # 4096 rows at most
        start = (row["row"] - 1) * BITMAP_ROW // 8
        bitmap[start:start + BITMAP_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _holds(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(BITMAP_BITS - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


class TwoWayIndex:
    """Finds the phrases of a sequence of numbers, up to ``LONGEST`` of them, and what stands beside them.

    A phrase is an interval of the positions sorted by what follows them, and
    one of the positions sorted by what precedes them. ``extend`` takes all
    phrases one number further on either side, and keeps both intervals.
    """

    def __init__(self, x: np.ndarray) -> None:
        self.symbols = int(x.max()) + 1
        counts = np.bincount(x, minlength=self.symbols)
        self.starts = np.cumsum(counts) - counts
        self.before, self.after = self._transform(x), self._transform(x[::-1])
        numbers = np.nonzero(counts)[0]
        numbers = numbers[numbers > 0]
        self.phrases = [numbers]
        self.counts = counts[numbers]
        self.interval = {"before": self.starts[numbers], "after": self.starts[numbers]}

    def _transform(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry before each sorted position, and how often it occurs further up."""
        two = np.unique(x.astype(np.int64) * self.symbols + np.roll(x, -1), return_inverse=True)[1]
        order = np.argsort(two * (int(two.max()) + 1) + np.roll(two, -2), kind="stable")
        entries = x[order - 1]
        by_entry = np.argsort(entries, kind="stable")
        earlier = np.empty(len(x), np.int64)
        earlier[by_entry] = np.arange(len(x)) - self.starts[entries[by_entry]]
        return entries, earlier

    def extend(self, side: str) -> None:
        """Replace the phrases by all that have one more number ``before`` or ``after``."""
        entries, earlier = getattr(self, side)
        other = "after" if side == "before" else "before"
        ends = np.cumsum(self.counts)
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        at = np.arange(len(owner)) + np.repeat(self.interval[side] - (ends - self.counts), self.counts)
        found, first, counts = np.unique(owner * self.symbols + entries[at], return_index=True, return_counts=True)
        owner, number = np.divmod(found, self.symbols)
        # Within the other interval, the longer phrases lie in the order of the new number.
        smaller = np.cumsum(counts) - counts - (ends - self.counts)[owner]
        inside = number > 0
        owner, number = owner[inside], number[inside]
        self.interval = {side: self.starts[number] + earlier[at[first[inside]]],
                         other: self.interval[other][owner] + smaller[inside]}
        self.counts = counts[inside]
        kept = [numbers[owner] for numbers in self.phrases]
        self.phrases = [number, *kept] if side == "before" else [*kept, number]

    def keep(self, chosen: np.ndarray) -> None:
        """Go on with the ``chosen`` phrases only."""
        self.phrases = [numbers[chosen] for numbers in self.phrases]
        self.counts = self.counts[chosen]
        self.interval = {side: starts[chosen] for side, starts in self.interval.items()}


def _emit(names: list[str], columns: list) -> Iterator[pa.RecordBatch]:
    table = pa.table(dict(zip(names, columns)))
    yield from table.to_batches(max_chunksize=EMITTED_ROWS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, x, words in _shards(batches):
        counts = np.bincount(x, minlength=len(words))
        at = np.nonzero(counts[1:])[0] + 1
        yield from _emit(["lang", "phrase", "a"],
                         [pa.array([lang]).take(pa.array(np.zeros(len(at), np.int8))),
                          words.take(pa.array(at)).cast(pa.string()), counts[at]])


def _count_pairs(frequent_words: Callable[[], np.ndarray]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, x, words in _shards(batches):
            codes = word_codes(lang, words)
            index = TwoWayIndex(_merge_ends(np.where(_holds(frequent_words(), codes)[x], x, 0)))
            index.extend("before")
            first, second = index.phrases
            pairs = _pair_codes(codes[first], codes[second]) << np.uint64(SPARE_BITS)
            yield from _emit(["code", "a"], [pairs.view(np.int64), index.counts])
    return count


def _runs(x: np.ndarray, codes: np.ndarray, frequent_pairs: np.ndarray) -> TwoWayIndex:
    """Index of the runs of frequent pairs."""
    paired = (x[:-1] > 0) & (x[1:] > 0)
    paired[paired] = _holds(frequent_pairs, _pair_codes(codes[x[:-1][paired]], codes[x[1:][paired]]))
    # Cut between words that are no frequent pair, and leave out words without one.
    x = np.where(np.append(paired, False) | np.append(False, paired), x, 0)
    return TwoWayIndex(_merge_ends(np.insert(x, np.nonzero(~paired)[0] + 1, 0)))


def _triple_codes(codes: np.ndarray, phrases: list[np.ndarray]) -> np.ndarray:
    first, second, third = (codes[numbers] for numbers in phrases)
    return _pair_codes(_pair_codes(first, second), third)


def _count_triples(frequent_words: Callable[[], np.ndarray], frequent_pairs: Callable[[], np.ndarray]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, x, words in _shards(batches):
            codes = word_codes(lang, words)
            index = _runs(np.where(_holds(frequent_words(), codes)[x], x, 0), codes, frequent_pairs())
            index.extend("before")
            index.extend("after")
            triples = _triple_codes(codes, index.phrases) << np.uint64(SPARE_BITS)
            yield from _emit(["code", "a"], [triples.view(np.int64), index.counts])
    return count


def _count_phrases(frequent_pairs: Callable[[], np.ndarray], frequent_triples: Callable[[], np.ndarray]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, x, words in _shards(batches):
            codes = word_codes(lang, words)
            index = _runs(x, codes, frequent_pairs())
            for side in ("before", "after", "before")[:LONGEST - 1]:
                index.extend(side)
                for start in range(len(index.phrases) - 2):
                    index.keep(_holds(frequent_triples(), _triple_codes(codes, index.phrases[start:start + 3])))
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(p)) for p in index.phrases],
                                                     pa.scalar(" ", words.type))
                n = len(phrase)
                yield from _emit(["lang", "phrase", "words", "a"],
                                 [pa.array([lang]).take(pa.array(np.zeros(n, np.int8))), phrase.cast(pa.string()),
                                  np.full(n, len(index.phrases), np.int32), index.counts])
    return count


def collocations(docs: DataFrame, least: int = 30, keep: int = 2000, inside_percent: int = 80,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``keep`` strongest phrases of two to four words in every language.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends; words
    stand between blanks and tabs. A candidate occurs ``a`` >= ``least`` times.
    Cut in two, it scores floor(2,000,000 * a / (l + r)) for the counts ``l``
    and ``r`` of its parts; its weakest cut counts, the earliest of equal ones. A
    candidate goes if a longer one around it occurs at least ``inside_percent``
    percent as often. ``n`` counts all words of the language.

    A null language is ``und`` and null texts are empty. Repeated rows count
    each time. Ties in score go to the larger ``a``, then to the smaller phrase in byte
    order. Other columns are left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    texts = texts.where(F.length("text") > 0)

    def shared(codes: DataFrame) -> Callable[[], np.ndarray]:
        bitmap = spark.sparkContext.broadcast(_bitmap(codes))
        return lambda: bitmap.value

    words = stored(texts.mapInArrow(_count_words, "lang string, phrase string, a long")
                   .groupBy("lang", "phrase").agg(F.sum("a").alias("a")), "collocations")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least)
    frequent_words = shared(words.select(F.xxhash64("lang", "phrase").alias("code")))

    def frequent(count: Callable) -> Callable[[], np.ndarray]:
        return shared(texts.mapInArrow(count, "code long, a long")
                      .groupBy("code").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
                      .select(F.shiftrightunsigned("code", SPARE_BITS).alias("code")))

    frequent_pairs = frequent(_count_pairs(frequent_words))
    counted = _count_phrases(frequent_pairs, frequent(_count_triples(frequent_words, frequent_pairs)))
    phrases = stored(texts.mapInArrow(counted, "lang string, phrase string, words int, a long")
                     .groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least),
                     "collocations")

    split = F.split("phrase", " ")
    parts = words.unionByName(phrases.drop("words"))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.array_join(F.slice(split, F.lit(1), F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " "))
            .join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    score = F.expr("(cast(a as decimal(38, 0)) * 2000000) div (l + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # A phrase one word longer occurs at least as often as any longer one around it.
    around = (phrases.where(F.col("words") > 2)
              .select("lang", F.explode(F.array(F.array_join(F.slice(split, F.lit(1), F.col("words") - 1), " "),
                                                F.array_join(F.slice(split, F.lit(2), F.col("words") - 1), " ")))
                      .alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))))
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # Ranked in slices first, so that one task never sorts all phrases of a language.
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    leading = free.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= keep)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    ranked = ranked.where(F.col("rank") <= keep)
    return (ranked.join(totals, "lang")
            .select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
                    F.col("cut.score").alias("score")))
