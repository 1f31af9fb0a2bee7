"""The document table every text operator reads, and Arrow helpers to move its text to workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A table of the corpus folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (null read as empty); other columns are never scanned."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def slices(batches: Iterable[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, or one row if that is larger.

    Workers hold many small objects for each text of a batch, so their memory follows the batch.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8 byte strings."""
    values = batch.column(column)
    binary = pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()
    return values.cast(binary).to_pylist()


def list_column(parts: list[bytes], dtype: str) -> pa.ListArray:
    """Rows of little-endian numbers, given as bytes, as one Arrow list column without copies per row."""
    width = np.dtype(dtype).itemsize
    ends = np.cumsum([0] + [len(p) // width for p in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), dtype)))
