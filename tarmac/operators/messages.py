"""The message log: range scans, decoding, and reports on traffic, gaps, lateness and retries.

The log has the schema of Spark's Kafka source: key, value (binary), topic, partition,
offset, timestamp, timestampType. (topic, partition, offset) identifies a message.
Order-dependent reports run blockwise (see ``sequence``), so one hot partition is
processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranking import top_k
from tarmac.operators.sequence import DEFAULT_WIDTH, running_max, with_previous
from tarmac.session import stored

PARTITION_KEY = ["topic", "partition"]


def as_text(c: Column | str) -> Column:
    """UTF-8 decoding of bytes with invalid sequences replaced by U+FFFD; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def scan_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages inside ``[from_offset, until_offset)`` of their partition's range.

    ``ranges`` has one row per partition, so the join is a broadcast when Spark measures
    it small; the range test runs after the equi-join on (topic, partition).
    """
    r = ranges.select("topic", "partition", "from_offset", "until_offset")
    return (log.join(r, PARTITION_KEY)
            .where((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
            .drop("from_offset", "until_offset"))


def message_values(log: DataFrame) -> DataFrame:
    """topic, partition, offset, key_text, value_text; decoding never fails."""
    return log.select("topic", "partition", "offset", as_text("key").alias("key_text"),
                      as_text("value").alias("value_text"))


def offset_gaps(log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Runs of missing offsets between consecutive present offsets of each partition."""
    present = log.select("topic", "partition", "offset").distinct()
    prev = with_previous(present, PARTITION_KEY, "offset", [], width)
    return (prev.where(F.col("offset") > F.col("prev_offset") + 1)
            .select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def hourly_counts(log: DataFrame) -> DataFrame:
    """Messages, NULL values and value bytes per topic and UTC hour of the message timestamp."""
    return (log.groupBy("topic", F.window("timestamp", "1 hour").start.alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes")))


def late_messages(log: DataFrame, threshold_seconds: float = 300.0, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Messages whose timestamp lies more than the threshold before the partition's earlier maximum."""
    t = log.select("topic", "partition", "offset", "timestamp").withColumn("_us", F.unix_micros("timestamp"))
    marked = running_max(t, PARTITION_KEY, "offset", "_us", "_high", include_current=False, width=width)
    late = (F.col("_high") - F.col("_us")) / F.lit(1e6)
    return (marked.where(late > threshold_seconds)
            .select("topic", "partition", "offset", "timestamp", late.alias("lateness_seconds")))


def duplicate_messages(log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Producer retries: messages equal (key and non-NULL value) to the previous message of their partition.

    ``first_offset`` is the start of the unbroken run of equal messages. Keys and values are compared by
    their SHA-256, so the messages themselves are not moved, and the flags are written once for both uses.
    """
    m = log.select("topic", "partition", "offset", F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"))
    prev = with_previous(m, PARTITION_KEY, "offset", ["key", "value"], width)
    repeats = (F.col("prev_offset").isNotNull() & F.col("value").isNotNull()
               & F.col("key").eqNullSafe(F.col("prev_key")) & (F.col("value") == F.col("prev_value")))
    flagged = stored(prev.select("topic", "partition", "offset", F.coalesce(repeats, F.lit(False)).alias("_repeat")),
                     "repeats")
    starts = flagged.withColumn("_start", F.when(~F.col("_repeat"), F.col("offset")))
    runs = running_max(starts, PARTITION_KEY, "offset", "_start", "first_offset", include_current=True, width=width)
    return runs.where("_repeat").select("topic", "partition", "offset", "first_offset")


def key_skew(log: DataFrame, k: int = 10) -> DataFrame:
    """Each topic's ``k`` most frequent keys with their share of all the topic's messages."""
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    counts = log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    ranked = top_k(counts, ["topic"], [F.col("messages").desc(), F.col("key").asc()], k, salt_cols=["key"])
    return (ranked.join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "messages",
                    (F.col("messages") / F.col("_total")).alias("share")))


def heavy_hitters(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's messages, with their counts.

    Counts are exact: the per-key aggregation combines map-side, so a hot key costs one
    row per task in the shuffle.
    """
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    counts = log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    return (counts.join(totals, "topic").where(F.col("messages") >= F.col("_total") * F.lit(min_share))
            .select("topic", "key", "messages"))


def archive_loss(log: DataFrame) -> DataFrame:
    """Per partition: messages a one-value-per-line text archive would lose or alter."""
    value = F.col("value")
    invalid = value.isNotNull() & ~F.is_valid_utf8(value.cast("string"))
    multiline = value.isNotNull() & (F.expr("contains(value, X'0A')") | F.expr("contains(value, X'0D')"))
    return log.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(invalid).alias("invalid_utf8"),
        F.count_if(multiline).alias("multiline"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )


def backlog(log: DataFrame, committed_newest: DataFrame, target_newest: DataFrame) -> DataFrame:
    """Per log partition: newest committed and target offsets, log end, pending and unscheduled messages."""
    c = committed_newest.select("topic", F.col("partitions").alias("partition"), F.col("offset").alias("committed"))
    t = target_newest.select("topic", F.col("partitions").alias("partition"), F.col("offset").alias("target"))
    marks = c.join(t, PARTITION_KEY, "full")
    start = F.coalesce(F.col("committed"), F.lit(0))
    pending = F.col("target").isNotNull() & (F.col("offset") >= start) & (F.col("offset") < F.col("target"))
    unscheduled = F.col("target").isNull() | (F.col("offset") >= F.col("target"))
    per = (log.select("topic", "partition", "offset").join(marks, PARTITION_KEY, "left")
           .groupBy(*PARTITION_KEY)
           .agg(F.first("committed").alias("committed"), F.first("target").alias("target"),
                (F.max("offset") + 1).alias("log_end"),
                F.count_if(pending).alias("pending"), F.count_if(unscheduled).alias("unscheduled")))
    return per.select("topic", "partition", F.col("committed").cast("long"), F.col("target").cast("long"),
                      "log_end", "pending", "unscheduled")


def daily_progress(log: DataFrame, target: DataFrame) -> DataFrame:
    """Per partition and UTC day: messages, first and last offset, and the target reached that day."""
    days = (log.groupBy("topic", "partition", utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))
    reached = (target.where(F.col("ts").isNotNull())
               .groupBy("topic", F.col("partitions").alias("partition"), utc_date("ts").alias("day"))
               .agg(F.max("offset").alias("target")))
    return days.join(reached, ["topic", "partition", "day"], "left").select(
        "topic", "partition", "day", "messages", "first_offset", "last_offset", F.col("target").cast("long"))


def lag_timeline(log: DataFrame, committed: DataFrame, target: DataFrame) -> DataFrame:
    """Per partition and UTC hour with messages: how far the ledgers trail the log at the hour's end.

    ``log_end`` is the largest offset seen up to the end of the hour plus 1. ``committed`` and
    ``target`` are the offsets of each ledger's newest row (greatest ts, then highest offset)
    with ts before the hour's end, NULL when there is none yet. ``uncommitted`` is
    ``log_end`` minus the committed offset (0 when none) and ``unarchived_target`` the target
    minus the committed offset (NULL without a target).

    Messages are first reduced to one row per partition and hour (combined map-side); the
    as-of lookup then runs one window per partition over hour rows and ledger rows only, so
    its size grows with time and commits, not with messages.
    """
    micros = F.unix_micros
    hourly = (log.groupBy("topic", "partition", F.window("timestamp", "1 hour").start.alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages"), F.max("offset").alias("_last")))
    marks = hourly.select("topic", "partition", (micros("hour") + F.lit(3_600_000_000)).alias("_t"),
                          F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_offset"),
                          "hour", "messages", "_last")

    def ledger_rows(ledger: DataFrame, kind: int) -> DataFrame:
        return ledger.where(F.col("ts").isNotNull()).select(
            "topic", F.col("partitions").alias("partition"), micros("ts").alias("_t"), F.lit(kind).alias("_kind"),
            F.col("offset").cast("long").alias("_offset"), F.lit(None).cast("timestamp").alias("hour"),
            F.lit(None).cast("long").alias("messages"), F.lit(None).cast("long").alias("_last"))

    events = marks.unionByName(ledger_rows(committed, 1)).unionByName(ledger_rows(target, 2))
    w = (Window.partitionBy("topic", "partition").orderBy("_t", "_kind", "_offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    asof = events.select(
        "topic", "partition", "_kind", "hour", "messages",
        (F.max("_last").over(w) + 1).alias("log_end"),
        F.last(F.when(F.col("_kind") == 1, F.col("_offset")), ignorenulls=True).over(w).alias("committed"),
        F.last(F.when(F.col("_kind") == 2, F.col("_offset")), ignorenulls=True).over(w).alias("target"))
    start = F.coalesce(F.col("committed"), F.lit(0))
    return (asof.where(F.col("_kind") == 0)
            .select("topic", "partition", "hour", "messages", "log_end", "committed", "target",
                    (F.col("log_end") - start).alias("uncommitted"),
                    (F.col("target") - start).alias("unarchived_target")))
