"""Hashes of the words and word shingles of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space; capitals A to Z count as small letters. A
text's shingles are its runs of ``size`` words. A text with fewer words, but at least one, has one
shingle of all its words. Hashes have 64 bits and are treated as the words and shingles themselves.
"""

from __future__ import annotations

import numpy as np
import xxhash

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\x0b\x0c\r")] = True
ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER_ODD = np.uint64(0xC2B2AE3D27D4EB4F)
HALF = np.uint64(32)
#: Longer words, in bytes, are hashed one by one.
LONG_WORD = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of each value over the whole 64."""
    values = (values ^ (values >> HALF)) * ODD
    values = (values ^ (values >> np.uint64(29))) * OTHER_ODD
    return values ^ (values >> HALF)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the position in them where each text starts, and the end."""
    joined = (b" " + b" ".join(texts) + b" " * 9).lower()
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    lengths = ends - starts
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = lengths.astype(np.uint64)
    rest = np.flatnonzero(lengths <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        rest = rest[lengths[rest] > done]
        if not len(rest):
            break
        unused = np.maximum(0, 8 - (lengths[rest] - done)).astype(np.uint64) * np.uint64(8)
        part = (eights[starts[rest] + done] << unused) >> unused
        hashes[rest] = mix(hashes[rest] * ODD ^ part)
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i]:ends[i]])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    words, bounds = word_hashes(texts)
    shingles = words
    for apart in range(1, size):
        shingles = mix(shingles[:len(words) - apart] * ODD + words[apart:])
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            sets.append(np.unique(shingles[start:end - size + 1]))
        else:
            short = words[start:start + 1]
            for word in words[start + 1:end]:
                short = mix(short * ODD + word)
            sets.append(short if end > start else words[:0])
    return sets
