"""Reading a landing zone of text files: the file listing and numbered lines.

``read_lines`` numbers the lines of every file without a per-file loop and without
reading a file in one task: a large file is read as many splits in parallel. Within a
split, lines keep their order and get consecutive row ids; the number of lines in the
earlier splits of the same file (one small row per split) gives the offset to add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.landing import is_delivery_path
from tarmac.session import stored


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (with scheme), as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())


def _plain(uri: Column) -> Column:
    """Decode a percent-encoded file URI and drop a ``file:`` scheme prefix."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:(//)?", "")


def relative_path(uri: Column, root_uri: str) -> Column:
    """Path of a file relative to the landing root, in its stored (not percent-encoded) form."""
    root = F.regexp_replace(F.lit(root_uri.rstrip("/")), r"^file:(//)?", "")
    plain = _plain(uri)
    return F.when(plain.startswith(F.concat(root, F.lit("/"))),
                  F.substring(plain, F.length(root) + 2, 1 << 30)).otherwise(plain)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the landing root: path (relative), bytes, modified_at. File contents are not read.

    The file system is asked directly, since Spark's file sources leave out empty files.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    rows = []
    while found.hasNext():
        status = found.next()
        name = status.getPath().toUri().getPath()
        if not name.endswith(".crc"):
            rows.append((name, status.getLen(), status.getModificationTime()))
    start = len(jvm.org.apache.hadoop.fs.Path(qualified(spark, root)).toUri().getPath().rstrip("/")) + 1
    return spark.createDataFrame([(name[start:], size, time) for name, size, time in rows],
                                 "path string, bytes long, modified_at long").withColumn(
        "modified_at", F.timestamp_millis("modified_at"))


def text_splits(raw: DataFrame, root_uri: str) -> DataFrame:
    """The splits of a text scan: ``_path``, ``_block``, the file's ``source`` and what turns a row id into a line number.

    ``raw`` must be a text scan with columns ``_path`` (``_metadata.file_path``), ``_block``
    (``_metadata.file_block_start``) and ``_id`` (``monotonically_increasing_id()`` taken right after the
    scan, before any shuffle).
    """
    splits = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark sees how few rows these are and leaves the text where it is.
    return stored(splits.select("_path", "_block", relative_path(F.col("_path"), root_uri).alias("source"),
                                (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_first") + 1).alias("_shift")), "text-splits")


def number_lines(raw: DataFrame, splits: DataFrame) -> DataFrame:
    """Turn a text scan with its ``text_splits`` into (source, line_number, value).

    The source comes with the split, so conditions on it are settled once per split instead of for every line.
    """
    return raw.join(splits, ["_path", "_block"]).select(
        "source", (F.col("_id") + F.col("_shift")).cast("long").alias("line_number"), "value")


def scan_text(text: DataFrame) -> DataFrame:
    """Add the file path, split start and a row id to a text scan (before any shuffle)."""
    return text.select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"))


def read_lines(spark: SparkSession, root: str, deliveries_only: bool = True) -> DataFrame:
    """Lines of the files under ``root`` as (source, line_number, value), exactly as stored.

    Lines end at ``\\n`` only; empty lines are kept; nothing is trimmed. With
    ``deliveries_only`` only files ``X/X`` are read.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    if deliveries_only:  # before rows get their ids, so that Spark can leave out whole files
        text = text.where(is_delivery_path("_metadata.file_path"))
    raw = scan_text(text)
    lines = number_lines(raw, text_splits(raw, qualified(spark, root)))
    return lines.where(is_delivery_path("source")) if deliveries_only else lines
