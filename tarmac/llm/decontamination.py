"""Finding benchmark items inside documents: MinHash search in size partitions, then exact containment.

A short item shares little of the union with a long document, so plain MinHash would miss it.
Documents are therefore put in partitions of like size, and each partition has as many MinHash bins
as it needs: a document's hashes are dealt into bins by their leading bits, and the smallest hash in
each bin is kept. An item is a candidate if it has the same smallest hash in any bin. There are
enough bins for a given miss rate, more of them the shorter the item and the longer the document.
For candidates, the item's shingles found in the document are counted exactly.

Items are sent to the workers in blocks of bounded size, so a large benchmark takes more passes, not
more memory. An item of fewer than five words is one shingle of its own length, and is looked up among all
runs of so many words. A null or empty text has no shingles and matches nothing. Repeated rows are matched,
and removed, each by itself, whatever their ids. ``held_items`` reads no other columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import documents, hashing

SHINGLE = 5
#: Share of an item's shingles that a document must hold, in percent.
CONTAINED = 80
#: Highest probability that an item held in a document is no candidate.
MISS_RATE = 1e-9
#: Characters of item text, about, that are sent to the workers at a time.
BLOCK_CHARS = 8_000_000


class Items:
    """The shingle sets of a block of items, and their smallest hashes for any number of bins."""

    def __init__(self, ids: list, texts: list[bytes], percent: int):
        sets = hashing.shingle_sets(texts, SHINGLE)
        sizes = np.diff(hashing.word_hashes(texts)[1]).tolist()
        #: For each number of words below a shingle's, the items that have so many, by their hash.
        self.short: dict[int, dict[int, list]] = {}
        for i, shingles, size in zip(ids, sets, sizes):
            if 0 < size < SHINGLE:
                self.short.setdefault(size, {}).setdefault(int(shingles[0]), []).append(i)
        self.ids = [i for i, size in zip(ids, sizes) if size >= SHINGLE]
        self.sets = [s for s, size in zip(sets, sizes) if size >= SHINGLE]
        self.needed = [-(-percent * len(s) // 100) for s in self.sets]
        groups: dict[int, list[int]] = {}
        for i, needed in enumerate(self.needed):
            groups.setdefault(needed.bit_length(), []).append(i)
        #: Items that need alike many shared shingles, with the largest load of a bin that finds them.
        self.groups = [(min(1.0, 2 * MISS_RATE ** (1 / 2 ** (bits - 1))), items) for bits, items in groups.items()]
        self._smallest: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def _table(self, group: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """The smallest hashes of a group's items in order, and the item that each belongs to."""
        if (group, shift) not in self._smallest:
            rows = [(smallest(self.sets[i], shift), i) for i in self.groups[group][1]]
            hashes = np.concatenate([row for row, _ in rows])
            owners = np.repeat([i for _, i in rows], [len(row) for row, _ in rows])
            order = np.argsort(hashes)
            self._smallest[group, shift] = hashes[order], owners[order]
        return self._smallest[group, shift]

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """The items that share a bin's smallest hash with a document's set."""
        found: set[int] = set()
        for group, (load, _) in enumerate(self.groups):
            shift = max(0, 64 - math.ceil(math.log2(max(2.0, len(shingles) / load))))
            hashes, owners = self._table(group, shift)
            own = smallest(shingles, shift)
            at = np.searchsorted(hashes, own)
            hits = own[hashes[np.minimum(at, len(hashes) - 1)] == own]
            for hit in hits:
                found.update(owners[np.searchsorted(hashes, hit):np.searchsorted(hashes, hit, "right")].tolist())
        return found

    def matches(self, shingles: np.ndarray) -> Iterator[tuple]:
        """(item id, its shingles, those in the document) for every item that the document holds."""
        for i in sorted(self.candidates(shingles)) if len(shingles) else ():
            at = np.minimum(np.searchsorted(shingles, self.sets[i]), len(shingles) - 1)
            shared = int((shingles[at] == self.sets[i]).sum())
            if shared >= self.needed[i]:
                yield self.ids[i], len(self.sets[i]), shared


    def held(self, texts: list[bytes]) -> list[list[tuple]]:
        """For each text, (item id, its shingles, those in the text) for every item that it holds."""
        found = [list(self.matches(shingles)) for shingles in hashing.shingle_sets(texts, SHINGLE)]
        for size, items in self.short.items():
            hashes = np.array(list(items), np.uint64)
            for rows, shingles in zip(found, hashing.shingle_sets(texts, size)):
                rows += [(i, 1, 1) for hit in hashes[np.isin(hashes, shingles)].tolist() for i in items[hit]]
        return found


def smallest(shingles: np.ndarray, shift: int) -> np.ndarray:
    """The smallest hash of each bin of an ascending set, where a bin is the hash without ``shift`` low bits."""
    bins = shingles >> np.uint64(min(shift, 63))
    return shingles[np.concatenate(([True], bins[1:] != bins[:-1]))]


def blocks(items: DataFrame, percent: int) -> Iterator[Items]:
    """The items with a text, in blocks of bounded size."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    count = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).where("text is not null").collect()
        yield Items([row.item_id for row in rows], [row.text.encode() for row in rows], percent)


def held_items(docs: DataFrame, items: DataFrame, percent: int = CONTAINED) -> DataFrame:
    """Pairs of a document and an item it holds: ``doc_id``, ``item_id``, ``item_shingles``, ``shared``."""
    found = None
    for block in blocks(items, percent):
        part = _held(docs, block)
        found = part if found is None else found.unionByName(part)
    return found


def _held(docs: DataFrame, block: Items) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches):
            rows = [(doc_id, *match) for doc_id, matches in zip(batch.column("doc_id").to_pylist(),
                                                                sent.value.held(documents.text_bytes(batch))) for match in matches]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                             ["doc_id", "item_id", "item_shingles", "shared"])

    return documents.id_and_text(docs).mapInArrow(run, "doc_id long, item_id long, item_shingles long, shared long")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items held in any document."""
    return held_items(documents.read(spark, tables_dir), documents.read(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame, percent: int = CONTAINED) -> DataFrame:
    """The rows and columns of ``docs`` that hold no item.

    Each row is judged where it is read, by its own text alone; nothing is moved or joined.
    """
    for block in blocks(items, percent):
        docs = _without(docs, block)
    return docs


def _without(docs: DataFrame, block: Items) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches):
            texts = [text or b"" for text in documents.text_bytes(batch)]
            yield batch.filter(pa.array([not matches for matches in sent.value.held(texts)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
