"""Finding licence notices in texts by patience alignment with known wordings.

Text and notice are compared word by word, without case and punctuation. Words that stand exactly once
in both are anchors; the longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way, where further words have become unique. The coverage of a notice is
the part of its words that the alignment finds in the text.

A find may lack a few words, but none that tells licences apart: the version, or a word like "Lesser" or
"NonCommercial". Versions with and without ``.0`` or a leading ``v`` are the same word.

A text is aligned in windows half as long again as the notice, so repeated notices don't hide each
other, and only where enough of the notice's words are near. Of overlapping finds the one with most
words found stays, then the best covered, so a notice that adds words to another is told from it. Null
and empty texts have none. Ids may be null or repeat; other columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import documents
from tarmac.llm.license_notices import NOTICES

#: Least part of a notice's words that a find covers.
COVERED = 0.85
WORD = re.compile(r"[^\W_]+(?:[.+-][^\W_]+)*")
VERSION = re.compile(r"v?([0-9]+(?:\.[1-9][0-9]*)?)(?:\.0)?")
#: The end of a licence's identifier that says its version, or how many clauses it has.
VERSION_OF = re.compile(r"-([0-9.]+)$|([0-9]-clause)$")
#: Words by which licences of one family differ.
TELLING = re.compile(r"lesser|library|affero|attribution.*|by(-.*)?")


class Find(NamedTuple):
    """A notice found in the characters from ``start`` to before ``end``."""

    license: str
    coverage: float
    start: int
    end: int


def plain(word: str) -> str:
    """A word in small letters, a version in its shortest form."""
    word = word.lower()
    version = VERSION.fullmatch(word) if word[-1:].isdigit() else None
    return version[1] if version else word


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words in both lists, rising in both."""
    found, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        times = Counter(text[a:b]), Counter(notice[c:d])
        places = {text[i]: i for i in range(a, b)}
        anchors = [(places[notice[k]], k) for k in range(c, d) if times[0][notice[k]] == times[1][notice[k]] == 1]
        if not anchors:
            continue
        anchors = _longest_rising(anchors)
        found += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        gaps += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:]) if j > i + 1 and m > k + 1]
    return sorted(found)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first numbers rise, by patience sorting."""
    tops: list[int] = []  # the smallest first number that ends a run of each length
    ends: list[int] = []  # the pair that does so
    before: list[int | None] = []
    for n, (place, _) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(ends[pile - 1] if pile else None)
        tops[pile:pile + 1], ends[pile:pile + 1] = [place], [n]
    run, n = [], ends[-1]
    while n is not None:
        run.append(pairs[n])
        n = before[n]
    return run[::-1]


class Notice(NamedTuple):
    license: str
    words: list[str]
    distinct: frozenset[str]
    may_miss: int
    #: Places of words that must be found.
    needed: frozenset[int]


@lru_cache(maxsize=8)
def _notices(notices: tuple[tuple[str, str], ...]) -> list[Notice]:
    found = []
    for name, wording in notices:
        words = [plain(word) for word in WORD.findall(wording)]
        version = VERSION_OF.search(name.lower())
        version = plain(version[1] or version[2]) if version else None
        needed = {i for i, word in enumerate(words) if TELLING.fullmatch(word)} | (
            {words.index(version)} if version in words else set())
        found.append(Notice(name, words, frozenset(words), int((1 - COVERED) * len(words)), frozenset(needed)))
    return found


def scan(text: str, notices: tuple[tuple[str, str], ...] = tuple(NOTICES)) -> list[Find]:
    """The notices found in a text, in order."""
    present = {plain(word) for word in set(WORD.findall(text))}
    likely = [n for n in _notices(notices) if len(n.distinct - present) <= n.may_miss]
    if not likely:
        return []
    matches = list(WORD.finditer(text))
    words = [plain(match[0]) for match in matches]
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    finds = []
    for notice in likely:
        size = len(notice.words)
        step = max(1, size // 2)
        # A find lacks few words, so of one word more than that it has one. The rarest leave fewest windows.
        rarest = sorted(notice.distinct, key=lambda word: (len(places.get(word, ())), word))[:notice.may_miss + 1]
        starts = {place // step - back for word in rarest for place in places.get(word, ())
                  for back in range((size + step) // step + 1)}
        for start in (step * n for n in sorted(starts) if n >= 0):
            window = words[start:start + size + step]
            if len(notice.distinct.difference(window)) > notice.may_miss:
                continue
            pairs = align(window, notice.words)
            if len(pairs) >= size - notice.may_miss and notice.needed <= {k for _, k in pairs}:
                first, last = matches[start + pairs[0][0]], matches[start + pairs[-1][0]]
                find = Find(notice.license, len(pairs) / size, first.start(), last.end())
                finds.append((find.coverage, len(pairs), find))
    kept: list[Find] = []
    for *_, find in sorted(finds, key=lambda found: (-found[1], -found[0], found[2])):
        if all(find.end <= other.start or find.start >= other.end for other in kept):
            kept.append(find)
    return sorted(kept, key=lambda find: find.start)


def notices_in(docs: DataFrame, notices: tuple[tuple[str, str], ...] = tuple(NOTICES)) -> DataFrame:
    """One row for each notice found: ``doc_id``, ``license``, ``coverage``, ``start`` and ``end``."""
    kinds = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "start": pa.int64(),
             "end": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches):
            rows = [(doc_id, *find) for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")))
                    for find in scan(text, notices)]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_pydict({n: pa.array(c, kinds[n]) for n, c in zip(kinds, columns)})

    return documents.id_and_text(docs).mapInArrow(
        run, "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return notices_in(documents.read(spark, tables_dir))
