"""Refunds matched with the sales they refund while both arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.streaming.batches import run_available, to_batch_folders

SALES_SCHEMA = "TICKET_ID string, sold_on date"
REFUNDS_SCHEMA = "TICKET_ID string, ORIGINAL_TICKET_ID string, refunded_on date"
#: Stands for a missing ticket id, as Spark would leave out a NULL before it has told the time.
NO_TICKET = "\0"
MATCH_SCHEMA = "TICKET_ID string, ORIGINAL_TICKET_ID string, refunded_on date, sold_on date"


def match_refunds(sales: DataFrame, refunds: DataFrame, out_dir: str, checkpoint: str, within_days: int = 30,
                  late_days: int = 1) -> StreamingQuery:
    """Write each refund once, with the day of its sale, or NULL if no sale of the last ``within_days`` days came.

    Messages may be up to ``late_days`` out of order. A refund without its sale is released when both streams
    are past its day, so a stream that rests holds it back. Messages with a NULL ``TICKET_ID`` are for that:
    they only tell the time. Sales too old to match any more are forgotten.
    """
    delay = f"{late_days} days"
    sold = sales.select(F.coalesce("TICKET_ID", F.lit(NO_TICKET)).alias("_sold"), "sold_on",
                        F.col("sold_on").cast("timestamp").alias("_sold_at")).withWatermark("_sold_at", delay)
    asked = refunds.withColumn("_refunded_at", F.col("refunded_on").cast("timestamp")).withWatermark("_refunded_at", delay)
    matched = asked.join(sold, (F.col("_sold") == F.col("ORIGINAL_TICKET_ID")) & (F.col("_sold_at") <= F.col("_refunded_at"))
                         & (F.col("_sold_at") >= F.col("_refunded_at") - F.expr(f"INTERVAL {int(within_days)} DAYS")), "left_outer")
    write = to_batch_folders(out_dir)

    def write_refunds(batch: DataFrame, batch_id: int) -> None:
        write(batch.where(F.col("TICKET_ID").isNotNull()).select("TICKET_ID", "ORIGINAL_TICKET_ID", "refunded_on", "sold_on"),
              batch_id)

    return run_available(matched.writeStream.outputMode("append").foreachBatch(write_refunds), checkpoint)
