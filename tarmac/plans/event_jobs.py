"""Jobs that turn the message log into typed event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import events as E
from tarmac.session import work_dir
from tarmac.sources import tables as T

EVENTS = "events.parquet"
QUARANTINE = "quarantine.parquet"


def load_events(log: DataFrame, out_dir: str) -> None:
    """Write each message with a value once: readable ones typed, all others as they are to quarantine."""
    messages = E.decoded(E.first_copies(log).select("topic", "partition", "offset", "value"))
    messages.where("readable").select("topic", "partition", "offset", *E.EVENT).write.parquet(f"{out_dir}/{EVENTS}")
    messages.where("not readable").select("topic", "partition", "offset", "value").write.parquet(f"{out_dir}/{QUARANTINE}")


def ticket_event_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all ticket events of the log and return the event table; ``quarantine.parquet`` lies beside it."""
    out_dir = out_dir or work_dir(spark, "events")
    load_events(T.message_log(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/{EVENTS}").select(F.col("topic"), "partition", "offset", *E.EVENT)
