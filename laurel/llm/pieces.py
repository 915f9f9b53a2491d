"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut where no piece of the vocabulary can cross: before each run of
word marks. Each word is encoded with a score-ordered agenda: its characters are the first symbols,
every adjacent pair that forms a piece waits on the agenda, and the pair with
the best score (the leftmost among equals) is merged until none is left.
Symbols outside the vocabulary become bytes or the unknown piece. Words repeat
a lot, so each worker process remembers a bounded number of them.

Documents pass through in Arrow batches, whole and in place: nothing is
shuffled. Every word that a worker encodes is also encoded by the sentencepiece
library, and any difference stops the job; so no text goes unchecked. Decoding is
the library's own.

Defined cases: null text counts as empty, and an empty text is just the end id.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARK = "▁"  # stands for a blank in pieces
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED = 250_000  # words that a worker remembers, about 50 MB
SHORT_WORD = 24  # characters
CHECKED_AT_ONCE = 1000  # words
ID_RANGE = 2**31
SLICE_CHARS = 1_000_000  # of text that a worker encodes before handing it on


class PieceEncoder:
    """Encodes texts with the pieces and scores of one model."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.cost = {piece: -sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {b: sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids):
            raise ValueError("pieces of this vocabulary run across words")
        self._pair_table()
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers: far smaller than lists

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the end id."""
        split = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        coded = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        self._learn(new)
        # Each distinct word is looked up once; Arrow lines up the ids of all.
        ids = pa.array([self.known[word] for word in words], pa.large_binary()).take(coded.indices)
        joined, starts, end = np.empty(0, np.int32), np.cumsum([0, *map(len, split)]), np.int32(self.library.eos_id())
        if words:
            joined, starts = np.frombuffer(ids.buffers()[2], np.int32), np.frombuffer(ids.buffers()[1], np.int64)[starts] // 4
        return [np.append(joined[start:stop], end) for start, stop in pairwise(starts)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, and compare each with the library."""
        by_length: dict[int, list[str]] = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            if length <= SHORT_WORD:
                self._merge_short(group, length)
            else:
                self._merge_each(group)
        # The library puts the first mark there itself, but not into an empty text.
        checked = [word for word in words if word != MARK]
        for start in range(0, len(checked), CHECKED_AT_ONCE):
            some = checked[start:start + CHECKED_AT_ONCE]
            right = self.library.encode([word[1:] for word in some], num_threads=1)
            own = [self.known[word] for word in some]
            if (list(map(len, own)) != [4 * len(ids) for ids in right]
                    or b"".join(own) != np.fromiter(chain.from_iterable(right), np.int32).tobytes()):
                raise ValueError(f"encoding differs from the library's for one of {len(some)} words from {some[0][:80]!r} on")

    def _merge_each(self, words: list[str]) -> None:
        for word in words:
            ids: list[int] = []
            for symbol in self._merge_long(word):
                ids += [self.ids[symbol]] if symbol in self.ids else self._spelled(symbol)
            self.known[word] = np.array(ids, np.int32).tobytes()

    def _pair_table(self) -> None:
        """Pairs of pieces that form a piece: their codes in order, and the ranks (by cost) and ids of what they form."""
        rank = {cost: i for i, cost in enumerate(sorted(set(self.cost.values())))}
        pairs = sorted((self.ids[piece[:k]] * ID_RANGE + self.ids[piece[k:]], rank[self.cost[piece]], i)
                       for piece, i in self.ids.items() for k in range(1, len(piece))
                       if piece[:k] in self.ids and piece[k:] in self.ids)
        # The last entry stands for all pairs that form no piece.
        self.pairs, self.ranks, self.results = np.array([*pairs, (2**62, len(rank), -1)]).T.copy()
        self.id_of_character = np.full(sys.maxunicode + 1, -1)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.id_of_character[ord(piece)] = i

    def _pairs_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the table."""
        codes = left * ID_RANGE + right
        at = np.searchsorted(self.pairs, codes)
        return np.where(self.pairs[at] == codes, at, len(self.pairs) - 1)

    def _merge_short(self, words: list[str], length: int) -> None:
        """The agendas of many words of one length side by side: each step merges the best pair of every word."""
        ids = self.id_of_character[np.array(words, f"U{length}").view(np.uint32).reshape(-1, length)]
        whole = (ids >= 0).all(1)
        # Characters that are no pieces have no id to merge by.
        self._merge_each([words[i] for i in np.nonzero(~whole)[0]])
        rows, ids, none = np.nonzero(whole)[0], ids[whole], len(self.pairs) - 1
        # After the last id stands no pair.
        agenda = np.c_[self._pairs_of(ids[:, :-1], ids[:, 1:]), np.full(len(rows), none)]
        while len(rows):
            best = self.ranks[agenda].argmin(1)
            pair = agenda[np.arange(len(rows)), best]
            ended, going = pair == none, pair != none
            merged = ids[ended].astype(np.int32).view(f"V{4 * ids.shape[1]}").ravel().tolist()
            self.known.update(zip(map(words.__getitem__, rows[ended].tolist()), merged, strict=True))
            rows, ids, agenda, best = rows[going], ids[going], agenda[going], best[going]
            each, places, left = np.arange(len(rows)), np.arange(ids.shape[1]), ids.shape[1] - 1
            ids[each, best] = self.results[pair[going]]
            ids = ids[places != best[:, None] + 1].reshape(len(rows), left)
            agenda = agenda[places != best[:, None]].reshape(len(rows), left)
            for at, paired in ((best, best < left - 1), (best - 1, best > 0)):
                row, at = each[paired], at[paired]
                agenda[row, at] = self._pairs_of(ids[row, at], ids[row, at + 1])

    def _merge_long(self, word: str) -> list[str]:
        """The agenda as a heap: time stays near-linear for words of any length."""
        symbols = list(word)
        last = len(symbols) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        cost, agenda = self.cost, []
        for i in range(last):
            pair = symbols[i] + symbols[i + 1]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            # A pair whose symbols were merged into others since is out of date.
            if j > last or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k <= last:
                before[k] = i
                wider = pair + symbols[k]
                if wider in cost:
                    heapq.heappush(agenda, (cost[wider], i, wider))
            h = before[i]
            if h >= 0:
                wider = symbols[h] + pair
                if wider in cost:
                    heapq.heappush(agenda, (cost[wider], h, wider))
        return [symbol for symbol in symbols if symbol]

    def _spelled(self, symbol: str) -> list[int]:
        spelled = [self.bytes[b] for b in symbol.encode()]
        unknown = self.library.unk_id()
        return [unknown] if unknown in spelled else spelled


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        part.append(text)
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def encode_and_decode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add ``ids`` (array of int, ending in the end id) and ``decoded`` (their text) to ``docs``.

    The model file is read once and sent along, so workers need no copy of it.
    Columns of ``docs`` with those two names are replaced.
    """
    model = Path(model_path).read_bytes()
    kept = docs.drop(ids, decoded)
    place = kept.columns.index(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           T.StructField(decoded, T.StringType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(place)):
                coded = encoder.encode(texts)
                rows = batch.slice(done, len(texts))
                done += len(texts)
                ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
                texts = encoder.library.decode([own.tolist() for own in coded], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(ends, np.concatenate(coded)), pa.array(texts, pa.string())],
                    names=schema.names)
            # A worker serves several stages: what one no longer needs goes back to the system.
            pa.default_memory_pool().release_unused()

    return kept.mapInArrow(convert, schema)
