"""The language of texts, by the rank order of their n-grams.

A profile lists the most frequent n-grams of one language, from one to three characters, counted over all
of its texts. A document's own most frequent n-grams are compared with each profile: every n-gram adds the
number of places it is out of place, or the profile's length if it isn't there. The language with the
smallest sum wins, the first in the alphabet of equal ones.

Characters are letters in small form and single spaces for all that lies between words, which counts
once at each end too. Equally frequent n-grams are ordered by their characters.

Texts without a letter, null texts and all texts where nothing was learned are ``und``, with score 0. Rows
without a text or language teach nothing. Ids may be null or repeat; other columns are not read.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import documents
from tarmac.operators.ranking import top_k

#: N-grams of a profile, and the most that a document is compared by.
PROFILE = 400
LONGEST = 3
#: More languages than there are codes for show that the column holds something else.
MOST_LANGUAGES = 8_000
UNKNOWN = "und"
#: Bits of a character in the number that stands for an n-gram.
BITS = 21
#: Characters counted at a time, so that the memory for a long text stays small.
PIECE = 1_000_000
#: Different n-grams that a task holds before it passes their counts on.
HELD = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter or a mark that belongs to one."""
    return np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)])


def n_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a text as numbers, in ascending order, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.concatenate(([32], np.where(_letters()[points], points, 32), [32])).astype(np.uint64)
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
    if len(points) < 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found = []
    for start in range(0, len(points), PIECE):
        grams = points[start:start + PIECE + LONGEST - 1]
        parts = [grams[:PIECE][grams[:PIECE] != 32]]
        for apart in range(1, LONGEST):
            grams = (grams[:-1] << np.uint64(BITS)) | points[start + apart:start + apart + len(grams) - 1]
            parts.append(grams[:PIECE])
        found.append(np.unique(np.concatenate(parts), return_counts=True))
    return found[0] if len(found) == 1 else merged(found)


def merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several counts of ``n_grams`` as one."""
    grams = np.concatenate([grams for grams, _ in counts])
    order = np.argsort(grams, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(grams[order]) != 0))
    return grams[order][starts], np.add.reduceat(np.concatenate([times for _, times in counts])[order], starts)


def ranked(text: str) -> np.ndarray:
    """A text's most frequent n-grams, the most frequent first."""
    grams, times = n_grams(text)
    return grams[np.argsort(-times, kind="stable")[:PROFILE]]


@dataclass(frozen=True)
class Profiles:
    """For each language, in alphabetical order, its n-grams in ascending order and their ranks from 0."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]


def fit(docs: DataFrame, language: str = "lang") -> Profiles:
    """The profiles of all values of the column ``language``, from all texts that have one."""
    labelled = docs.select(F.col(language).cast("string").alias("language"), F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for name, counts in held.items():
                grams, times = merged(counts)
                yield pa.RecordBatch.from_pydict({"language": pa.array([name] * len(grams)),
                                                  "gram": grams.astype(np.int64), "times": times})
            held.clear()

        size = 0
        for batch in documents.slices(batches):
            for name, text in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
                counts = n_grams(text)
                if len(counts[0]):
                    held.setdefault(name, []).append(counts)
                    size += len(counts[0])
            if size > HELD:
                held = {name: [merged(counts)] for name, counts in held.items()}
                size = sum(len(counts[0][0]) for counts in held.values())
                if size > HELD / 2:
                    yield from passed_on()
                    size = 0
        yield from passed_on()

    counts = (labelled.where(F.col("language").isNotNull() & F.col("text").isNotNull())
              .mapInArrow(count, "language string, gram long, times long")
              .groupBy("language", "gram").agg(F.sum("times").alias("times")))
    rows = top_k(counts, ["language"], [F.desc("times"), F.asc("gram")], PROFILE, salt_cols=["gram"])
    best = rows.limit(PROFILE * MOST_LANGUAGES + 1).collect()
    if len(best) > PROFILE * MOST_LANGUAGES:
        raise ValueError(f"the column {language} has more values than there are languages")
    languages = sorted({row.language for row in best})
    own = {name: sorted((row.gram, row["rank"] - 1) for row in best if row.language == name) for name in languages}
    return Profiles(languages, [np.array([gram for gram, _ in own[name]], np.uint64) for name in languages],
                    [np.array([rank for _, rank in own[name]], np.int64) for name in languages])


def distances(texts: list[np.ndarray], profiles: Profiles) -> np.ndarray:
    """The out-of-place distance of each text, given by its ``ranked`` n-grams, to each language."""
    sizes = np.array([len(grams) for grams in texts], int)
    grams = np.concatenate([np.zeros(0, np.uint64), *texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.zeros((len(texts), len(profiles.languages)))
    for i, (known, ranks) in enumerate(zip(profiles.grams, profiles.ranks)):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        apart = np.where(known[at] == grams, np.abs(ranks[at] - place), PROFILE)
        found[:, i] = np.bincount(owner, apart, len(texts))
    return found


def predict(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Per document ``doc_id``, ``language`` and ``score``.

    The score is 1 for an n-gram order equal to the language's and 0 if no n-gram is in its profile.
    """
    sent = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = sent.value
        for batch in documents.slices(batches):
            texts = [ranked(text) for text in batch.column("text").to_pylist()]
            names = [UNKNOWN] * len(texts)
            scores = np.zeros(len(texts))
            if profiles.languages:
                apart = distances(texts, profiles)
                nearest = apart.argmin(1)
                most = np.array([len(grams) * PROFILE for grams in texts])
                scores = 1 - apart.min(1) / np.maximum(1, most)
                scores[most == 0] = 0
                names = [profiles.languages[i] if known else UNKNOWN for i, known in zip(nearest, most > 0)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "language": pa.array(names, pa.string()),
                                              "score": pa.array(scores)})

    return documents.id_and_text(docs).mapInArrow(run, "doc_id long, language string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fixed quarter of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles of those that are not held out."""
    docs = documents.read(spark, tables_dir)
    profiles = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                          F.col("language").alias("lang_pred"), "score")
