"""The landing load as a file stream: deliveries are loaded as they arrive.

Files are picked up oldest first; a file is always read whole within one micro-batch, so
each delivery is processed whole and once. Each micro-batch runs the batch landing load
into a folder ``batch=<id>`` of every raw table, overwriting it when the batch is replayed after
a failure, so each table reads as one; with Spark's checkpointed file log this makes a restart add no
duplicate rows and lose no delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans import landing_load as LL
from tarmac.sources.text import number_lines, qualified, text_splits
from tarmac.streaming.batches import BATCH_COLUMN, run_available


def landing_stream(spark: SparkSession, root: str, raw_root: str, checkpoint: str, load_id: str | None = None,
                   max_files_per_trigger: int = 1000, **load_options) -> StreamingQuery:
    """Stream the text files under ``root`` into raw tables under ``raw_root`` until all are loaded."""
    root_uri = qualified(spark, root)
    stream = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger).text(root))
    raw = stream.select("value", F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_block_start").alias("_block"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        scanned = batch.withColumn("_id", F.monotonically_increasing_id()).persist()
        splits = text_splits(scanned, root_uri)
        files = splits.select(F.col("source").alias("path")).distinct().select(
            "path", F.lit(None).cast("long").alias("bytes"), F.lit(None).cast("timestamp").alias("modified_at"))
        LL.load_landing(spark, number_lines(scanned, splits), files, raw_root, load_id=load_id, mode="overwrite",
                        part=f"{BATCH_COLUMN}={batch_id}", **load_options)
        scanned.unpersist()

    return run_available(raw.writeStream.foreachBatch(load_batch), checkpoint)


def read_stream_table(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """One raw table across all micro-batch folders."""
    return LL.read_raw(spark, raw_root, name).drop(BATCH_COLUMN)


def stream_load_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows written per delivery across the stream: SOURCE, DETAIL_ROWS, TRAILER_ROWS, QUARANTINED_ROWS."""
    return LL.rows_per_source(spark, raw_root).drop("HEADER_ROWS")
