"""Hard negatives: vectors of another label that are nearly as close to an anchor as one of its own label.

Anchors are a stated set of rows, searched against all rows. Closeness is the inner product of whole
numbers, which stand for the scaled entries of the vectors. Most pairs are settled without it:

* Each vector is turned by a random rotation and kept as one bit per dimension, the sign, together with
  its alignment: the inner product of the turned vector and the unit vector that the bits stand for.
* An anchor is turned likewise and rounded to a few bits per dimension. Counting the bits that both have
  gives its inner product with a row's bits.
* Alignment times that product estimates the closeness. What the estimate leaves out is the product of
  two remainders, so it is at most the product of their lengths (Cauchy-Schwarz). This interval holds for
  every pair, not only for most.

Only pairs whose interval reaches the scores that still count are scored exactly. Each task keeps the best
few rows of every anchor, and the best of all tasks are the result. Anchors are searched in blocks of
bounded size, so neither the driver nor a task ever holds all of them.

Rows with a null id or label, and vectors that are null or have a null or an infinite entry or NaN, take
no part, nor do vectors of another length than most. Rows with an anchor's own id are never its positives
or negatives. Where ids repeat, each row counts. Of equal scores, smaller ids come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import vectors as V
from tarmac.operators.ranking import top_k
from tarmac.session import stored

#: Most anchors that are searched at once, and sent to every task.
ANCHORS = 16_384
#: Pairs that a task compares at a time.
PAIRS = 1_000_000
#: Bits per dimension of a turned anchor.
LEVELS = 6
#: Larger entries, after scaling, count as this, so that scores of up to 2,048 dimensions fit a long.
LARGEST = 2**26
#: What rounding may add to an interval, as a part of the product of both lengths.
ROUNDING = 1e-9

FOUND = "anchor long, slot int, vec_id long, score long"


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same one for the same seed."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return turned * np.sign(np.diag(upper))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    data = np.packbits(bits, axis=1)
    return np.pad(data, ((0, 0), (0, -data.shape[1] % 8))).view(np.uint64)


@dataclass(frozen=True)
class Coded:
    """Rows with their whole-number vectors, sign bits, alignments and the lengths of what the bits leave out."""

    ids: np.ndarray
    labels: np.ndarray
    whole: np.ndarray
    bits: np.ndarray
    aligned: np.ndarray
    rest: np.ndarray


def coded(ids: np.ndarray, labels: np.ndarray, whole: np.ndarray, turn: np.ndarray) -> Coded:
    turned = whole @ turn
    aligned = np.abs(turned).sum(1) / np.sqrt(max(1, whole.shape[1]))
    rest = np.sqrt(np.maximum(0, (whole * whole).sum(1) - aligned**2))
    return Coded(ids, labels, whole, packed(turned > 0), aligned, rest)


@dataclass(frozen=True)
class Anchors:
    """A block of anchors; ``planes`` holds the bits of their rounded, turned vectors, lowest first."""

    ids: np.ndarray
    labels: np.ndarray
    whole: np.ndarray
    planes: np.ndarray
    lowest: np.ndarray
    step: np.ndarray
    total: np.ndarray
    missed: np.ndarray
    lengths: np.ndarray


def prepared(ids: np.ndarray, labels: np.ndarray, whole: np.ndarray, turn: np.ndarray) -> Anchors:
    turned = whole @ turn
    lowest = turned.min(1)
    step = np.maximum(turned.max(1) - lowest, 1e-300) / (2**LEVELS - 1)
    levels = np.rint((turned - lowest[:, None]) / step[:, None]).astype(np.int64)
    rounded = levels * step[:, None] + lowest[:, None]
    planes = np.stack([packed((levels >> level & 1).astype(bool)) for level in range(LEVELS)])
    return Anchors(ids, labels, whole, planes, lowest, step, rounded.sum(1), np.linalg.norm(turned - rounded, axis=1),
                   np.linalg.norm(whole, axis=1))


def intervals(anchors: Anchors, part: slice, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each anchor of a part can have with each row."""
    dimensions = rows.whole.shape[1]
    common = np.zeros((len(anchors.ids[part]), len(rows.ids)))
    for level, plane in enumerate(anchors.planes[:, part]):
        for word in range(plane.shape[1]):
            common += np.bitwise_count(plane[:, word, None] & rows.bits[None, :, word]).astype(float) * 2**level
    ones = np.bitwise_count(rows.bits).sum(1)
    # The bits stand for entries of plus or minus one over the root of the dimensions.
    above = common * anchors.step[part, None] + ones * anchors.lowest[part, None]
    product = (2 * above - anchors.total[part, None]) / np.sqrt(dimensions)
    missed, lengths = anchors.missed[part, None], anchors.lengths[part, None]
    across = np.sqrt(np.maximum(0, lengths**2 - np.maximum(0, np.abs(product) - missed)**2))
    size = np.hypot(rows.aligned, rows.rest)
    apart = rows.aligned * missed + rows.rest * across + ROUNDING * size * lengths + ROUNDING
    middle = rows.aligned * product
    return middle - apart, middle + apart


class Best:
    """The first ``k`` rows found so far of every slot, by falling score, then id."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.least = np.full(slots, -np.inf)
        self.slots, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        slots, ids, scores = (np.concatenate(pair) for pair in ((self.slots, slots), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, slots))
        ranks = np.arange(len(slots)) - np.searchsorted(slots[order], slots[order])
        kept = order[ranks < self.k]
        self.slots, self.ids, self.scores = slots[kept], ids[kept], scores[kept]
        last = order[ranks == self.k - 1]
        self.least[slots[last]] = scores[last]


def search(anchors: Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, k: int,
           blocks: Iterator[Coded]) -> tuple[list[Best], int]:
    """The first ``k`` rows of the same label as the anchor, or of others, with scores from ``low`` to ``high``.

    ``low`` and ``high`` have a row for each range to search and a column for each anchor; the result has
    an entry for each range. Also returns how many pairs were scored exactly.
    """
    best = [Best(len(anchors.ids), k) for _ in low]
    scored = 0
    for rows in blocks:
        several = max(1, PAIRS // max(1, len(rows.ids)))
        for start in range(0, len(anchors.ids), several):
            part = slice(start, start + several)
            wanted = (anchors.labels[part, None] == rows.labels) == same_label
            wanted &= anchors.ids[part, None] != rows.ids
            least, most = intervals(anchors, part, rows)
            reached = np.zeros(wanted.shape, bool)
            for found, lowest, highest in zip(best, low, high):
                reached |= (most >= np.maximum(lowest, found.least)[part, None]) & (least <= highest[part, None])
            reached &= wanted
            scored += int(reached.sum())
            near = np.flatnonzero(reached.any(0))
            # Whole numbers as doubles go through the fast matrix product and stay exact below 2**53.
            exact = anchors.lengths[part].max(initial=0) * np.hypot(rows.aligned, rows.rest).max(initial=0) < 2**52
            kind = float if exact else np.int64
            scores = (anchors.whole[part].astype(kind) @ rows.whole[near].T.astype(kind)).astype(np.int64)
            for found, lowest, highest in zip(best, low, high):
                inside = (reached[:, near] & (scores >= np.maximum(lowest, found.least)[part, None])
                          & (scores <= highest[part, None]))
                if len(near) > k:
                    kth = np.partition(np.where(inside, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k, None]
                    inside &= scores >= kth
                slots, at = np.nonzero(inside)
                if len(slots):
                    found.add(slots + start, rows.ids[near[at]], scores[slots, at])
    return best, scored


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
         high_percent: int = 100, scale: int = 256, column: str = "embedding") -> DataFrame:
    """Hard negatives of the rows where ``is_anchor``: one row per anchor, positive and negative.

    An anchor's positives are the ``positives`` closest rows of its label. Negatives of a positive score from
    ``low_percent`` to ``high_percent`` of it, and the closest ``negatives`` of them count, numbered by
    ``rank``. Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & V.is_whole(column))
    dimensions = V.usual_length(rows, column)
    entries = F.transform(column, lambda c: F.least(F.greatest(F.floor(c.cast("double") * scale), F.lit(-LARGEST)),
                                                    F.lit(LARGEST)).cast("int"))
    rows = stored(rows.where(F.size(column) == dimensions)
                  .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          entries.alias("whole"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))),
                  "whole-vectors")
    turn = rotation(dimensions)

    def found_by(anchors: Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> DataFrame:
        sent = spark.sparkContext.broadcast((anchors, low, high))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (coded(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), whole.astype(float), turn)
                      for batch, whole in V.matrices(batches, "whole", dimensions, 500_000))
            for slot, best in enumerate(search(*sent.value, same_label, k, blocks)[0]):
                yield pa.RecordBatch.from_pydict({"anchor": best.slots, "slot": pa.array(np.full(len(best.ids), slot), pa.int32()),
                                                  "vec_id": best.ids, "score": best.scores})

        found = rows.select("vec_id", "label", "whole").mapInArrow(run, FOUND)
        return top_k(found, ["anchor", "slot"], [F.desc("score"), F.asc("vec_id")], k, spread=1)

    results = []
    for block in anchor_blocks(rows.where("is_anchor"), dimensions):
        anchors = prepared(*block, turn)
        everything = np.full((1, len(anchors.ids)), np.inf)
        closest = np.array([row[:] for row in found_by(anchors, -everything, everything, True, positives)
                            .select("anchor", F.col("rank") - 1, "vec_id", "score").collect()], np.int64).reshape(-1, 4)
        owner, place, ids, scores = closest.T
        low, high = (np.full((positives, len(anchors.ids)), end) for end in (np.inf, -np.inf))
        low[place, owner] = -(-scores * low_percent // 100)
        high[place, owner] = scores * high_percent // 100
        pairs = spark.createDataFrame(
            list(zip(owner.tolist(), place.tolist(), anchors.ids[owner].tolist(), ids.tolist(), scores.tolist())),
            "anchor long, slot int, anchor_id long, positive_id long, positive_score long")
        results.append(stored(found_by(anchors, low, high, False, negatives).join(pairs, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result


def anchor_blocks(anchors: DataFrame, dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, at most ``ANCHORS`` at a time."""
    block: list = []

    def arrays() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([row.vec_id for row in block], np.int64), np.array([row.label for row in block], np.int64),
                np.array([row.whole for row in block], float).reshape(-1, dimensions))

    for row in anchors.select("vec_id", "label", "whole").toLocalIterator():
        block.append(row)
        if len(block) == ANCHORS:
            yield arrays()
            block.clear()
    if block:
        yield arrays()
