"""A word bigram model with interpolated modified Kneser-Ney smoothing, for scoring texts.

Words are counted over all training texts by Spark tasks: each task combines its own bigrams, a
shuffle brings equal ones together, and every part is written to the shared folder as arrays sorted by
hash. A second shuffle sums up what each word needs: how often it occurs, how many words follow it
once, twice or more, and how many come before it. Workers map the arrays into memory and read only
what a text asks for, so neither the driver nor a worker ever holds the model.

A word that very many others follow, like an article, has its bigrams dealt by their own hash instead
of by its hash, so no part grows with it. Words are as in ``hashing``, with capitals A to Z small; each
text ends with an end token, which also is what comes before its first word. A null text is empty and
consists of the end alone. Ids may be null or repeat; other columns are not read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import documents, hashing
from tarmac.session import is_local_path, local_path, qualified, work_dir

END = np.uint64(0x5851F42D4C957F2D)
#: Characters of training text, about, for each part of the model.
PART_CHARS = 32_000_000
#: A word is common if a partition of the input has it once in so many tokens, so few words are.
COMMON = 5_000
#: Tokens that a task combines before it hands them on.
COMBINED_TOKENS = 3_000_000
#: What is summed for each word, in this order.
SUMS = ("count", "followers1", "followers2", "followers3", "predecessors")
#: What the parts hold.
KINDS = ("bigrams", "words")


@dataclass(frozen=True)
class Model:
    """Where the parts lie, the common words, and the totals that smoothing needs."""

    folder: str
    parts: int
    common: np.ndarray
    tokens: int
    words: int
    bigrams: int
    discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    left_over: float
    written: dict[str, frozenset[int]]


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the texts, the token before each, and the number of the text that each is from."""
    words, bounds = hashing.word_hashes(texts)
    found = np.insert(words, bounds[1:], END)
    return found, np.append(END, found[:-1]), np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> hashing.HALF) * np.uint64(parts) >> hashing.HALF


def bigram_parts(before: np.ndarray, keys: np.ndarray, parts: int, common: np.ndarray) -> np.ndarray:
    """The part that each bigram is kept in: by its first word, or by its own hash if that is common."""
    return part_of(np.where(np.isin(before, common), hashing.mix(keys), before), parts)


def summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sum of each column for every key."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[firsts], *(np.add.reduceat(c[order], firsts) if len(keys) else c for c in columns)


def discounts(times: np.ndarray) -> tuple[float, ...]:
    """What is taken off counts of one, two and more, from how many have a count of 1, 2, 3 and 4."""
    once, twice, thrice, four = (max(1.0, float(n)) for n in times)
    share = once / (once + 2 * twice)
    found = (1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice)
    return tuple(min(max(d, 0.1), most) for d, most in zip(found, (0.9, 1.9, 2.9)))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and those before them, some millions at a time."""
    kept, size = [], 0
    for batch in documents.slices(batches):
        found, before, _ = tokens(documents.text_bytes(batch))
        kept.append((found, before))
        size += len(found)
        if size >= COMBINED_TOKENS:
            yield tuple(map(np.concatenate, zip(*kept)))
            kept, size = [], 0
    if kept:
        yield tuple(map(np.concatenate, zip(*kept)))


def _packed(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of numbers as one row of bytes for each part; ``parts`` is in order."""
    ends = np.flatnonzero(np.append(parts[1:] != parts[:-1], True)) + 1 if len(parts) else np.array([], int)
    bounds = [0, *ends.tolist()]
    found = {"part": pa.array(parts[ends - 1].astype(np.int64), pa.int64())}
    for name, column in columns.items():
        found[name] = pa.array([column[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(found)


def _unpacked(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def common_words(texts: DataFrame) -> np.ndarray:
    """Words that make up at least one in ``COMMON`` tokens of some stretch of the input, and of all of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in _combined(batches):
            words, times = np.unique(found, return_counts=True)
            often = times * COMMON >= len(found)
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(np.append(words[often], np.uint64(0)).view(np.int64)),
                "times": pa.array(np.append(times[often], len(found)).astype(np.int64))})

    times = texts.mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    total = times.where("word = 0").select("times")
    rows = times.join(total.withColumnRenamed("times", "total"), F.col("times") * COMMON >= F.col("total"))
    return np.array([row.word for row in rows.where("word != 0").select("word").collect()], np.int64).view(np.uint64)


def build(texts: DataFrame) -> Model:
    """Counts the ``text`` of all rows and writes the model to the shared folder."""
    spark = texts.sparkSession
    path = qualified(spark, work_dir(spark, "language-model"))
    if not is_local_path(path):
        raise ValueError(f"workers can't map files at {path}; spark.checkpoint.dir must name a mounted folder")
    folder = local_path(path)
    texts = documents.id_and_text(texts.select(F.lit(0).alias("doc_id"), "text"))
    parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    common = common_words(texts)
    sent = spark.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, before in _combined(batches):
            keys, firsts, times = np.unique(found + before * hashing.ODD, return_index=True, return_counts=True)
            before = before[firsts]
            part = bigram_parts(before, keys, parts, sent.value)
            order = np.lexsort((before, part))
            keys, before, times, part = keys[order], before[order], times[order].astype(np.uint32), part[order]
            # The first words repeat, so each stands once, with the number of its bigrams.
            runs = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (part[1:] != part[:-1])))
            lengths = np.diff(np.append(runs, len(keys))).astype(np.uint32)
            bigrams = _packed(part, keys=keys, times=times)
            words = _packed(part[runs], before=before[runs], lengths=lengths)
            yield pa.RecordBatch.from_arrays([*bigrams.columns, *words.columns[1:]],
                                             ["part", "keys", "times", "before", "lengths"])

    def merge(table: pa.Table) -> pa.Table:
        before = np.repeat(_unpacked(table, "before", "u8"), _unpacked(table, "lengths", "u4"))
        keys, times = _unpacked(table, "keys", "u8"), _unpacked(table, "times", "u4")
        order = np.argsort(keys)
        keys, before = keys[order], before[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times = np.add.reduceat(times[order].astype(np.int64), firsts)
        keys, before = keys[firsts], before[firsts]
        _write(folder, "bigrams", int(table.column("part")[0].as_py()), keys, np.minimum(times, 2**32 - 1).astype("u4"))
        words = np.concatenate((before, keys - before * hashing.ODD))
        none = np.zeros(len(keys), np.int64)
        columns = [times, times == 1, times == 2, times >= 3, none]
        follows = [none, none, none, none, none + 1]
        words, *sums = summed(words, *(np.concatenate(pair).astype(np.int64) for pair in zip(columns, follows)))
        batch = _packed(part_of(words, parts), words=words, **{n: s.astype(np.int64) for n, s in zip(SUMS, sums)})
        sizes = [int((times == n).sum()) for n in (1, 2, 3, 4)]
        first = [[sizes if i == 0 else None for i in range(batch.num_rows)]]
        return pa.Table.from_batches([batch]).append_column("sizes", pa.array(first[0], pa.list_(pa.int64())))

    def finish(table: pa.Table) -> pa.Table:
        words, *sums = summed(_unpacked(table, "words", "u8"), *(_unpacked(table, name, "i8") for name in SUMS))
        _write(folder, "words", int(table.column("part")[0].as_py()), words, np.stack(sums, axis=1))
        before = sums[-1]
        merged = [s for s in table.column("sizes").to_pylist() if s]
        sizes = np.sum(merged or [[0] * 4], axis=0)
        totals = [sums[0].sum(), len(words), before.sum(), *sizes, *((before == n).sum() for n in (1, 2, 3, 4)),
                  (before >= 3).sum(), len(merged), 1]
        return pa.table({"place": pa.array(range(len(totals)), pa.int64()),
                         "total": pa.array([int(t) for t in totals], pa.int64())})

    packed = ", ".join(f"{name} binary" for name in ("words", *SUMS))
    totals = (texts.mapInArrow(count, "part long, keys binary, times binary, before binary, lengths binary")
              .groupBy("part").applyInArrow(merge, f"part long, {packed}, sizes array<long>")
              .groupBy("part").applyInArrow(finish, "place long, total long")
              .groupBy("place").agg(F.sum("total").alias("total")).collect())
    total = [0] * 14
    for row in totals:
        total[row.place] = row.total
    written = _written(folder)
    if [len(written[kind]) for kind in KINDS] != total[12:]:
        raise FileNotFoundError(f"parts of the language model are missing in {folder}; it must be one folder for all workers")
    off = discounts(np.array(total[7:11]))
    left_over = (off[0] * total[7] + off[1] * total[8] + off[2] * total[11]) / max(1, total[2])
    return Model(folder, parts, common, total[0], total[1], total[2], discounts(np.array(total[3:7])), off, left_over,
                 written)


def _write(folder: str, kind: str, part: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Writes one part; a task that is run again puts the same content in its place."""
    os.makedirs(folder, exist_ok=True)
    for name, array in (("keys", keys), ("values", values)):
        draft = f"{folder}/{uuid.uuid4().hex}.npy"
        np.save(draft, array)
        os.replace(draft, f"{folder}/{kind}-{name}-{part}.npy")


def _written(folder: str) -> dict[str, frozenset[int]]:
    """The numbers of the parts of each kind, which are those that any key fell into."""
    names = os.listdir(folder) if os.path.isdir(folder) else []
    return {kind: frozenset(int(name.removesuffix(".npy").rsplit("-", 1)[1]) for name in names if name.startswith(f"{kind}-values-"))
            for kind in KINDS}


@lru_cache(maxsize=4096)
def _part(folder: str, kind: str, part: int) -> tuple[np.ndarray, np.ndarray]:
    """A part's arrays, mapped into memory. A missing file is an error, never taken for unknown words."""
    return tuple(np.load(f"{folder}/{kind}-{name}-{part}.npy", mmap_mode="r") for name in ("keys", "values"))


def look_up(model: Model, kind: str, parts: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """The values kept for each key, zeros for unknown ones."""
    found = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, parts))
    bounds = np.flatnonzero(np.append(True, np.diff(parts[order]) != 0)) if len(keys) else []
    for start, end in zip(bounds, np.append(bounds[1:], len(keys))):
        rows = order[start:end]
        part = int(parts[rows[0]])
        if part in model.written[kind]:
            arrays = _part(model.folder, kind, part)
            at = np.minimum(np.searchsorted(arrays[0], keys[rows]), len(arrays[0]) - 1)
            known = arrays[0][at] == keys[rows]
            found[rows[known]] = arrays[1][at[known]].reshape(-1, width)
    return found


def log_probabilities(model: Model, found: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each token: its count in training, and its log10 probability after the token before it."""
    words, at = np.unique(np.append(found, before), return_inverse=True)
    sums = look_up(model, "words", part_of(words, model.parts), words, len(SUMS))
    own, context = sums[at[:len(found)]], sums[at[len(found):]]
    keys = found + before * hashing.ODD
    times = look_up(model, "bigrams", bigram_parts(before, keys, model.parts, model.common), keys, 1)[:, 0]

    def lowered(counts: np.ndarray, off: tuple[float, ...]) -> np.ndarray:
        return np.maximum(0, counts - np.array([0, *off])[np.minimum(counts, 3)])

    alone = lowered(own[:, 4], model.word_discounts) / max(1, model.bigrams) + (
        (model.left_over if model.bigrams else 1) / (model.words + 1))
    total = np.maximum(1, context[:, 0])
    share = np.where(context[:, 0] > 0, context[:, 1:4] @ np.array(model.discounts) / total, 1.0)
    return own[:, 0], np.log10(lowered(times, model.discounts) / total + share * alone)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: tokens, those known, the score by single word counts, and the model's log10 probability.

    ``base_score`` adds one to the count of every known word and of one unknown word.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in documents.slices(batches):
            found, before, owner = tokens(documents.text_bytes(batch))
            counts, logs = log_probabilities(model, found, before)
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            rows = batch.num_rows
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.bincount(owner, minlength=rows)),
                "n_known": pa.array(np.bincount(owner[counts > 0], minlength=rows)),
                "base_score": pa.array(np.bincount(owner, base, rows)), "score": pa.array(np.bincount(owner, logs, rows))})

    return documents.id_and_text(docs).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed seventh of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of those that are not held out."""
    docs = documents.read(spark, tables_dir)
    model = build(docs.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
