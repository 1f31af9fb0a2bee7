"""Tables of embedding vectors, one row per vector in an array column, as numpy matrices in workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import documents


def is_whole(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")),
                                                   F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater one of equally frequent ones; 0 without vectors."""
    found = vectors.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.length if found else 0


def matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """An array column without nulls, one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def matrices(batches: Iterator[pa.RecordBatch], column: str, dimensions: int,
             size: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in slices of about ``size`` bytes, each with one column as a matrix."""
    for batch in documents.slices(batches, size):
        yield batch, matrix(batch.column(column), dimensions)
