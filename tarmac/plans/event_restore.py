"""Restoring the event table from text archives, for when the log itself has expired.

An archive holds one value after another, and a value's own line breaks look like the ends of values. Events
are JSON objects, so a line that opens an object is joined with those after it until the object is complete.
If it never is, its first line stands for itself, and the search goes on with the next line. Lines of spaces
next to an event count as values of their own.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import events as E
from tarmac.plans.event_jobs import EVENTS, QUARANTINE
from tarmac.session import stored

# Numbers stay text: only where an object ends matters here, and Python refuses to convert very long ones.
OBJECTS = json.JSONDecoder(strict=False, parse_int=str, parse_float=str)
#: Values in a batch that goes back to Spark.
BATCH = 10_000


def _state(text: str) -> str:
    """``whole`` for a JSON value with nothing after it, ``open`` if more text may complete it, else ``broken``."""
    try:
        OBJECTS.decode(text)
    except json.JSONDecodeError as error:
        unfinished = error.msg.startswith("Unterminated string") or error.pos >= len(text.rstrip())
        return "open" if unfinished else "broken"
    except RecursionError:
        return "broken"
    return "whole"


def whole_values(lines: Iterable[str]) -> Iterator[str]:
    """The lines of one file, with those joined that make up one JSON object.

    An object broken within a text can only go on at a quotation mark, so lines without one are joined unread.
    """
    source, waiting = iter(lines), []  # ``waiting``: lines read ahead, the next one last
    while True:
        first = waiting.pop() if waiting else next(source, None)
        if first is None:
            return
        taken, state = [first], "broken"
        if first.lstrip(" \t\r").startswith("{"):
            state = _state(first)
        while state == "open":
            line = waiting.pop() if waiting else next(source, None)
            if line is None:
                break
            taken.append(line)
            if '"' in line or "}" in line:
                state = _state("\n".join(taken))
        if state == "whole":
            yield "\n".join(taken)
        else:
            yield first
            waiting.extend(reversed(taken[1:]))


def archived_values(spark: SparkSession, *folders: str) -> DataFrame:
    """The values of gzip text archives: ``value``. Such files are never split, so each is read in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[str, str]]:
            for batch in batches:
                yield from zip(batch.column("file").to_pylist(), batch.column("value").to_pylist())

        found = []
        for _, group in groupby(rows(), key=itemgetter(0)):
            for value in whole_values(line for _, line in group):
                found.append(value)
                if len(found) == BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])
                    found = []
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])

    lines = spark.read.option("lineSep", "\n").text(list(folders)).select("value", F.col("_metadata.file_path").alias("file"))
    return lines.mapInArrow(run, "value string")


def restore_events(spark: SparkSession, out_dir: str, *folders: str) -> DataFrame:
    """Write the events of the archives in ``folders``, and all other lines to quarantine; return the events.

    Each different value is one row, with ``copies``, how often it was archived. Values are compared as
    they are, but for line breaks before and after them.
    """
    copies = (archived_values(spark, *folders).groupBy(F.btrim("value", F.lit("\r\n")).alias("value"))
              .agg(F.count("*").alias("copies")))
    found = stored(E.decoded(copies), "archived-values")
    found.where("readable").select(*E.EVENT, "copies").write.parquet(f"{out_dir}/{EVENTS}")
    (found.where("not readable").select(F.explode(F.split("value", "\n", -1)).alias("line"), "copies")
     .write.parquet(f"{out_dir}/{QUARANTINE}"))
    return spark.read.parquet(f"{out_dir}/{EVENTS}")
