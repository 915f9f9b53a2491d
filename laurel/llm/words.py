"""Words of a text as 64-bit codes, the common input of shingles and language models."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 50_000  # words whose code a worker remembers, about 8 MB


class WordCodes(dict):
    """Code of each word (as bytes), remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


CODES = WordCodes()


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split() if text else []


def word_codes(text: str | None) -> np.ndarray:
    """Codes of the words of a text, in order."""
    words = words_of(text)
    return np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))
