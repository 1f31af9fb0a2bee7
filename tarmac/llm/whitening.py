"""Whitened embeddings: directions of greatest spread, each scaled to a variance of one.

The directions are the right singular vectors of the centred vectors X, found by Golub-Kahan-Lanczos
bidiagonalisation. Each step multiplies X by a right vector v and its transpose by a left vector u, both
in tasks over stored blocks of rows, and makes each new vector orthogonal to all earlier ones. The small
bidiagonal matrix that results has the same singular values as X.

A left vector has an entry for each row, so it is never stored: it is a combination of the columns of X,
and the few factors of that combination give its entries wherever a task needs them. Tasks return sums
of as many numbers as there are dimensions, so nothing on the driver grows with the rows.

Vectors that are null or hold a null or an infinite entry or NaN take no part, nor do those of another
length than most. Directions without spread are left out, so equal or too few vectors give fewer, or
none. Ids may be null or repeat; rows are worked on one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import vectors as V
from tarmac.session import stored

#: Up to so many dimensions all steps are taken; beyond, until the wanted directions no longer change.
ALL_STEPS = 64
#: What counts as no change, and as no spread, as a part of the greatest singular value.
PRECISION = 1e-13
FLAT = 1e-11


@dataclass(frozen=True)
class Whitening:
    """``directions`` has a row per component; ``deviations`` are the standard deviations along them."""

    rows: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance of all dimensions."""
        return self.deviations**2 / self.variance if self.variance else self.deviations


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows that take part."""
    whole = vectors.where(V.is_whole(column))
    return whole.where(F.size(column) == V.usual_length(whole, column))


def summed(rows: DataFrame, column: str, run: Callable[[Iterator[np.ndarray]], np.ndarray], dimensions: int) -> np.ndarray:
    """The sum over all tasks of the numbers that ``run`` makes of a task's matrices."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[np.ndarray]:
            for batch in batches:
                values = batch.column(column)
                if pa.types.is_list(values.type):
                    yield V.matrix(values, dimensions).astype(float)
                else:
                    yield from (np.frombuffer(block, float).reshape(-1, dimensions) for block in values.to_pylist())
        total = run(found())
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "part": total})

    parts = rows.select(column).mapInArrow(task, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    return np.array([row.part for row in sorted(parts.collect())])


def fit(vectors: DataFrame, components: int = 8, column: str = "embedding", seed: int = 1) -> Whitening:
    """The whitening of all usable vectors, with up to ``components`` directions."""
    rows = usable(vectors, column).select(F.col(column).cast("array<double>").alias("vector"))
    first = rows.first()
    if not first or not first.vector:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    near = np.array(first.vector)  # sums of differences from any one vector keep more digits
    dimensions = len(near)

    def add_up(found: Iterator[np.ndarray]) -> np.ndarray:
        return sum((np.append((block - near).sum(0), len(block)) for block in found), np.zeros(dimensions + 1))

    *sums, count = summed(rows, "vector", add_up, dimensions)
    mean = near + np.array(sums) / count

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in V.matrices(batches, "vector", dimensions):
            yield pa.RecordBatch.from_pydict({"block": [np.ascontiguousarray(block - mean).tobytes()]})

    blocks = stored(rows.mapInArrow(centre, "block binary"), "centred-vectors")
    right, small, squares = bidiagonalise(blocks, dimensions, components, np.random.default_rng(seed))
    _, values, turned = np.linalg.svd(small)
    values = values[:components]
    rounding = np.finfo(float).eps * np.abs(mean).max() * np.sqrt(count * dimensions)
    kept = values > max(FLAT * values.max(initial=0), rounding)
    directions = (right @ turned.T[:, :len(values)]).T[kept]
    return Whitening(int(count), mean, directions, values[kept] / np.sqrt(count), squares / count)


def bidiagonalise(blocks: DataFrame, dimensions: int, components: int,
                  rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, float]:
    """Right vectors as columns, the small matrix that X has between them and the left ones, and the sum of squares of X."""
    def start(found: Iterator[np.ndarray]) -> np.ndarray:
        return np.array([sum(float((block * block).sum()) for block in found)])

    squares = float(summed(blocks, "block", start, dimensions)[0])
    scale = np.sqrt(squares)
    right = np.zeros((dimensions, 0))
    factors = np.zeros((dimensions, 0))  # a left vector is X times its column
    images = np.zeros((dimensions, 0))  # and this column is the transpose of X times it
    small = np.zeros((0, 0))
    new = rng.standard_normal(dimensions)
    while right.shape[1] < dimensions and scale:
        for _ in range(2):
            new = new - right @ (right.T @ new)
        new /= np.linalg.norm(new)
        right = np.column_stack([right, new])

        def along_left(found: Iterator[np.ndarray]) -> np.ndarray:
            return sum(((block @ factors).T @ (block @ new) for block in found), np.zeros(factors.shape[1]))

        shares = summed(blocks, "block", along_left, dimensions) if factors.shape[1] else np.zeros(0)
        rest = new - factors @ shares

        def back(found: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros(dimensions + factors.shape[1] + 1)
            for block in found:
                left = block @ rest
                total += np.concatenate([left @ block, left @ (block @ factors), [left @ left]])
            return total

        total = summed(blocks, "block", back, dimensions)
        image, again, length = total[:dimensions], total[dimensions:-1], total[-1]
        length = np.sqrt(max(0, length - again @ again))
        small = np.pad(small, ((0, 0), (0, 1)))
        small[:, -1] = shares + again
        if length <= FLAT * scale:  # X adds nothing in this direction: go on from another one
            new = rng.standard_normal(dimensions)
            continue
        factors = np.column_stack([factors, (rest - factors @ again) / length])
        images = np.column_stack([images, (image - images @ again) / length])
        small = np.pad(small, ((0, 1), (0, 0)))
        small[-1, -1] = length
        new = images[:, -1]
        left_out = np.linalg.norm(new - right @ (right.T @ new))
        if left_out <= FLAT * scale:
            new = rng.standard_normal(dimensions)
        elif right.shape[1] >= max(ALL_STEPS, components):
            turned, values, _ = np.linalg.svd(small)
            if np.all(left_out * np.abs(turned[-1, :components]) <= PRECISION * values[0]):
                break
    return right, small, squares


def whiten(vectors: DataFrame, whitening: Whitening, column: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` of all usable vectors and ``whitened``, an array with a number per component."""
    dimensions = len(whitening.mean)
    scaled = (whitening.directions / whitening.deviations[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in V.matrices(batches, "_vector", dimensions):
            found = np.ascontiguousarray((block - whitening.mean) @ scaled)
            column = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), column], [*keep, "whitened"])

    rows = vectors.where(V.is_whole(column) & (F.size(column) == dimensions))
    if not scaled.size:
        return rows.select(*keep, F.array().cast("array<double>").alias("whitened"))
    rows = rows.select(*keep, F.col(column).cast("array<double>").alias("_vector"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(run, f"{schema}, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors is from that of independent ones, at most in any entry."""
    first = whitened.first()
    size = len(first.whitened) if first else 0
    if not size:
        return 0.0

    def add_up(found: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros(size * size + size + 1)
        for block in found:
            total += np.concatenate([(block.T @ block).ravel(), block.sum(0), [len(block)]])
        return total

    total = summed(whitened, "whitened", add_up, size)
    mean = total[-size - 1:-1] / total[-1]
    covariance = total[:size * size].reshape(size, size) / total[-1] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size)).max())
