"""Token ids of a corpus in compressed files, in the order of document ids.

Documents are dealt by ranges of ``doc_id``, sorted, encoded by the ``tokenizers`` library and ended by
an end id. Whole documents are gathered into segments of some millions of ids, and each segment is
one row of a Parquet table: its place, its documents' ids and lengths, and the ids themselves coded by
``range_coder`` in checksummed blocks. Spark writes and reads these files, so any store will do, and a
lost task is run again from its own range of documents.

A null text is an empty one and holds the end id alone. Null ids come first; rows that share an id
stay next to each other. Other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import documents, range_coder
from tarmac.llm.trie_bpe import read_spec, tokenizer_path
from tarmac.llm.word_ids import WordIds
from tarmac.session import work_dir

END_ID = 1
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = range_coder.BLOCK_IDS * range_coder.LANES // 2
SEGMENT = "task long, segment long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"


@lru_cache(maxsize=1)
def _library_ids(spec: str) -> WordIds:
    """One encoder for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(words), 10_000):
            texts = [word.decode() for word in words[start:start + 10_000]]
            for found in library.encode_batch_fast(texts, add_special_tokens=False):
                yield np.array(found.ids, "<u2").tobytes()

    return WordIds(encode)


def write(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Writes the ids of every whole text to the folder ``path``.

    ``tokenizer`` is the file of a tokenizer that drops white space and has ids below 65,536.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))
    end = np.array([end_id], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _library_ids(spec.value), 0
        doc_ids, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u2")
            row = {"task": TaskContext.get().partitionId(), "segment": number, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(text) // 2 for text in texts], "ids": range_coder.encode(ids)}
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_pydict({n: pa.array([v], kind) for (n, v), kind in zip(row.items(), kinds)})

        for batch in documents.slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.texts(documents.text_bytes(batch))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 2
                if size >= SEGMENT_IDS:
                    yield segment()
                    number += 1
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield segment()

    ordered = documents.id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches, 1):
            ids = range_coder.decode(batch.column("ids")[0].as_py())
            doc_ids, lengths = (batch.column(c)[0].values for c in ("doc_ids", "lengths"))
            ends = np.cumsum(lengths.to_numpy())
            for first in range(0, len(ends), 1000):
                last = min(first + 1000, len(ends))
                bounds = np.append(ends[first - 1] if first else 0, ends[first:last])
                rows = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_pydict({
                    "task": pa.repeat(batch.column("task")[0], len(rows)),
                    "segment": pa.repeat(batch.column("segment")[0], len(rows)),
                    "doc_id": doc_ids[first:last], "within": pa.array(bounds[:-1]),
                    "n_tokens": lengths[first:last], "ids": pa.array(rows, pa.binary())})

    segments = spark.read.schema(SEGMENT).parquet(path)
    earlier = Window.orderBy("task", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row for millions of ids, so one task can add them up.
    starts = segments.select("task", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    found = segments.mapInArrow(
        run, "task long, segment long, doc_id long, within long, n_tokens long, ids binary")
    return found.join(F.broadcast(starts), ["task", "segment"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents, reads them back, and gives each document's place and checksum."""
    path = work_dir(spark, "token-ids")
    write(documents.read(spark, tables_dir), tokenizer_path(), path)
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
