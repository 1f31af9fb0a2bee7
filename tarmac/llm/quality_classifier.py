"""A supervised quality score from averaged vectors of hashed words and character n-grams.

A document is the mean of the learned vectors of its words and of the three- and four-byte runs in
them, spaces at their ends included. A word equal to the one before it counts as a marker of its own.
A softmax layer turns the mean into the probability of label 1. Vectors and layer are trained together
by stochastic gradient descent in numpy, in one task, on at most ``SAMPLE`` labelled documents drawn by
the hash of their id. Every document is scored, by its whole text and nothing else.

A null text counts as empty; an empty one gets the score that follows from the labels' shares. Labels
that are null are not learned from. Ids may be null or repeat; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import documents, hashing

#: Most labelled documents that a model is trained on.
SAMPLE = 8_000
#: Hash buckets; the one after them is for repeated words.
BUCKETS = 2**17
DIMENSIONS = 8
#: Steps of gradient descent, one document each; fewer documents are gone through more often.
STEPS = 40_000
RATE = 0.5
#: Scores from here on predict label 1.
PREDICTS_GOOD = 0.7


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of all texts, and the number of the text that each is from."""
    words, bounds = hashing.word_hashes(texts)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][np.diff(bounds) > 0]] = False
    found = [np.where(again, BUCKETS, (words % np.uint64(BUCKETS)).astype(np.int64))]
    owners = [np.repeat(np.arange(len(texts)), np.diff(bounds))]

    joined = b" " + b" ".join(texts) + b" " * 4
    fours = np.ndarray(len(joined) - 3, "<u4", joined, strides=(1,))
    space = hashing.SPACE[np.frombuffer(joined, np.uint8)]
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    inside = ~space[1:-2]
    for length in (3, 4):
        at = np.flatnonzero(inside)
        runs = (fours[at] & np.uint32(2**(8 * length) - 1)).astype(np.uint64) + (np.uint64(length) << hashing.HALF)
        found.append((hashing.mix(runs) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(np.searchsorted(starts, at, "right") - 1)
        inside = inside & ~space[2:-1]
    return np.concatenate(found), np.concatenate(owners)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> np.ndarray:
    """What each bucket adds to the log-odds of label 1, for a mean of 1, and last the log-odds of no features."""
    rng = np.random.default_rng(seed)
    rows = []
    for text in texts:
        buckets, times = np.unique(features([text])[0], return_counts=True)
        rows.append((buckets.astype(np.int32), (times / max(1, times.sum())).astype(np.float32)))
    vectors = rng.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    offset = np.log(np.array([1 - share, share], np.float32))
    for step in range(STEPS if rows else 0):
        i = step % len(rows)
        if i == 0:
            order = rng.permutation(len(rows))
        buckets, weights = rows[order[i]]
        own = vectors[buckets]
        mean = weights @ own
        odds = np.exp(mean @ layer + offset)
        error = odds / odds.sum()
        error[labels[order[i]]] -= 1
        rate = RATE * (1 - step / STEPS)
        vectors[buckets] = own - np.outer(rate * weights, layer @ error)
        layer -= rate * np.outer(mean, error)
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), offset[1] - offset[0]).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The weights of ``train`` for documents with a ``label`` of 0 or 1 in ``labels``."""
    drawn = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE).select("doc_id", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((doc_id, text.encode(), label) for batch in batches
                      for doc_id, text, label in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "label"))))
        weights = train([text for _, text, _ in rows], np.array([label for *_, label in rows], int))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    sample = documents.id_and_text(docs).join(drawn, "doc_id").repartition(1)
    model = sample.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(model[0].weights, np.float32) if model else train([], np.array([], int))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches, 1_000_000):
            buckets, owners = features(documents.text_bytes(batch))
            total = np.bincount(owners, sent.value[buckets], batch.num_rows)
            odds = total / np.maximum(1, np.bincount(owners, minlength=batch.num_rows)) + sent.value[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))],
                                             ["doc_id", "score"])

    return documents.id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fixed quarter of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document, learned from the labels that are not held out."""
    docs = documents.read(spark, tables_dir)
    labels = documents.read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score(docs, fit(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= PREDICTS_GOOD).cast("int").alias("predicted"))
