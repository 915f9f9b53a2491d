"""Language identification by piece unigrams, summed over all segmentations.

A word can be cut into pieces of a fixed public vocabulary in many ways. Each
language has a probability for every piece; a word's probability in a language
is the sum, over all its segmentations, of the product of their pieces'
probabilities, computed by the forward algorithm. A text's score is the
product over its words, and the prediction is the most probable language.

The piece probabilities are learned by expectation maximisation (forward and
backward passes) on at most ``LEARNED_ROWS`` labelled documents per language,
chosen by a hash of their id, so the work on Spark's driver is bounded.
Scoring covers every document and its whole text in Arrow batches, without a
shuffle; workers remember the scores of common words.

Defined cases: a null text, or one without any letter, is ``und`` with score
0, as is every text when nothing labelled is left to learn from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
LEARNED_ROWS = 200  # labelled documents per language that the model is fitted on
ROUNDS = 4
LONGEST = 32  # letters; longer runs are scored in parts of this length
REMEMBERED = 50_000  # words that a worker remembers before it starts anew
SLICE_DOCS = 500
LETTERS = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}")
START = "▁"  # marks the start of a word in pieces


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return LETTERS.findall(text.lower()) if text else []


class PieceUnigrams:
    """Piece probabilities of several languages."""

    def __init__(self, pieces: Sequence[str], languages: Sequence[str]) -> None:
        self.languages = list(languages)
        self.pieces = list(pieces)
        self.finder: ahocorasick.Automaton | None = None
        # The last row is for characters outside the vocabulary.
        self.p = np.full((len(pieces) + 1, len(self.languages)), 1.0 / (len(pieces) + 1))
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"finder": None, "known": {}, "scores": self.scores[:0]}

    def _places(self, words: Sequence[str]) -> np.ndarray:
        """Rows (word, start, end, piece), by word, for every piece that fits somewhere in a word."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for i, piece in enumerate(self.pieces):
                self.finder.add_word(piece, i * (LONGEST + 2) + len(piece))
            self.finder.make_automaton()
        # Only a piece's first character can be the mark, so no match runs across words.
        joined = START + START.join(words)
        found = np.fromiter(chain.from_iterable(self.finder.iter(joined)), np.int64).reshape(-1, 2)
        piece, length = np.divmod(found[:, 1], LONGEST + 2)
        single = np.zeros(len(joined), bool)
        single[found[length == 1, 0]] = True
        other = np.flatnonzero(~single)
        last = np.r_[found[:, 0], other]
        piece = np.r_[piece, np.full(len(other), len(self.pieces))]
        length = np.r_[length, np.ones(len(other), np.int64)]
        sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)[last]
        end = last - (np.cumsum(sizes) - sizes)[word] + 1
        return np.stack([word, end - length, end, piece], 1)[np.argsort(word, kind="stable")]

    def _pass(self, places: np.ndarray, n_words: int, source: int, target: int, first: np.ndarray) -> np.ndarray:
        """Sum products of piece probabilities from column ``source`` to column ``target`` of the places."""
        total = np.zeros((n_words, LONGEST + 2, len(self.languages)))
        total[np.arange(n_words), first] = 1
        by_target = places[np.argsort(places[:, target], kind="stable")]
        cuts = np.searchsorted(by_target[:, target], np.arange(LONGEST + 3))
        steps = range(LONGEST + 2) if target > source else range(LONGEST + 1, -1, -1)
        for at in steps:
            here = by_target[cuts[at]:cuts[at + 1]]
            if len(here):
                starts = np.flatnonzero(np.r_[True, here[1:, 0] != here[:-1, 0]])
                total[here[starts, 0], at] = np.add.reduceat(
                    total[here[:, 0], here[:, source]] * self.p[here[:, 3]], starts, axis=0)
        return total

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        lengths = np.array([len(w) + 1 for w in words])
        forward = self._pass(self._places(words), len(words), 1, 2, np.zeros(len(words), np.int64))
        return np.log(forward[np.arange(len(words)), lengths])

    def fit(self, texts: Sequence[str], labels: Sequence[str]) -> None:
        """Learn the probabilities from labelled texts."""
        counts = [Counter() for _ in self.languages]
        for text, label in zip(texts, labels, strict=True):
            counts[self.languages.index(label)].update(words_of(text))
        words = sorted(set().union(*counts))
        parts = [words[i:i + 5000] for i in range(0, len(words), 5000)]
        for _ in range(ROUNDS):
            expected = np.full_like(self.p, 0.05)
            for part in parts:
                seen = np.array([[c[w] for c in counts] for w in part], float)
                lengths = np.array([len(w) + 1 for w in part])
                places = self._places(part)
                forward = self._pass(places, len(part), 1, 2, np.zeros(len(part), np.int64))
                backward = self._pass(places, len(part), 2, 1, lengths)
                whole = forward[np.arange(len(part)), lengths]
                used = (forward[places[:, 0], places[:, 1]] * self.p[places[:, 3]] * backward[places[:, 0], places[:, 2]]
                        * (seen / whole)[places[:, 0]])
                for k in range(len(self.languages)):
                    expected[:, k] += np.bincount(places[:, 3], used[:, k], len(self.p))
            self.p = expected / expected.sum(0)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text."""
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        known = self.known
        words = [words_of(t) for t in texts]
        new = list(dict.fromkeys(w for w in chain.from_iterable(words) if w not in known))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            parts = [self.word_scores(new[i:i + 20_000]) for i in range(0, len(new), 20_000)]
            self.scores = np.concatenate([self.scores, *parts])
        labels, scores = [], np.zeros(len(texts))
        for i, found in enumerate(words):
            if not self.languages or not any(c.isalpha() for w in found for c in w):
                labels.append(UNDETERMINED)
                continue
            total = self.scores[np.fromiter(map(known.__getitem__, found), np.int64, len(found))].sum(0)
            best = int(total.argmax())
            labels.append(self.languages[best])
            scores[i] = 1 / np.exp(total - total[best]).sum()
        return labels, scores


def letter_pieces(model_path: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece vocabulary."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (sp.id_to_piece(i) for i in range(sp.get_piece_size()))
    return [p for p in pieces if p == START or (len(p) <= LONGEST and p.removeprefix(START).isalpha()
            and p == p.lower())]


def learn_languages(labelled: DataFrame, model_path: str, rows: int = LEARNED_ROWS) -> PieceUnigrams:
    """Fit piece probabilities on ``labelled`` (``doc_id``, ``text``, ``lang``), at most ``rows`` per language."""
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("lang", "doc_id", F.row_number().over(order).alias("_n"))
              .where(F.col("_n") <= rows).drop("_n").distinct())
    # At most ``rows`` ids per language, so the broadcast is bounded.
    sample = (usable.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").select("text", "lang")
              .toPandas().sort_values(["lang", "text"]))
    model = PieceUnigrams(letter_pieces(model_path), sorted(sample["lang"].unique()))
    if len(sample):
        model.fit(sample["text"].tolist(), sample["lang"].tolist())
    return model


def identify_language(docs: DataFrame, model: PieceUnigrams, text: str = "text", label: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """Add the predicted language and its probability to every row; same-named columns are replaced."""
    kept = docs.drop(label, score)
    place = kept.columns.index(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(label, T.StringType()),
                           T.StructField(score, T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCS):
                rows = batch.slice(at, SLICE_DOCS)
                labels, scores = model.predict(rows.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(labels, pa.string()), pa.array(scores)],
                                                 names=schema.names)
            pa.default_memory_pool().release_unused()

    return kept.mapInArrow(predict, schema)
