"""Token ids of whole texts from the ids of their distinct words.

A tokenizer that drops white space never joins two words, so the ids of a text are the ids of
its space-separated words in order. Each worker encodes a word once and keeps the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Words that a worker gathers before it drops those not met since it last did so; results don't depend on it.
KEPT_WORDS = 400_000


class WordIds:
    """Little-endian id bytes of texts, encoding the distinct new words of a batch together.

    ``encode`` takes a list of words (UTF-8 bytes without ASCII white space) and returns the id
    bytes of each.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], kept: int = KEPT_WORDS):
        self._encode = encode
        self._kept = kept
        self._ids: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def texts(self, texts: list[bytes]) -> list[bytes]:
        """The id bytes of each text."""
        words = [text.split() for text in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self._ids.__getitem__, row)) for row in words]

    def _learn(self, words: set[bytes]) -> None:
        """Makes sure that the store holds all words of the set."""
        fresh = words.difference(self._ids)
        if len(self._ids) + len(fresh) > self._kept:
            self._earlier, self._ids = self._ids, {}
            fresh = words
        again = self._earlier.keys() & fresh
        self._ids.update((word, self._earlier[word]) for word in again)
        fresh = list(fresh - again)
        self._ids.update(zip(fresh, self._encode(fresh), strict=True))
