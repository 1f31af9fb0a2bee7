"""Offset ledgers: which rows count, which offsets are pending, and what looks wrong.

A ledger has rows ``(topic, partitions, offset, ts)``; the newest row of a group is the
one with the greatest non-NULL ``ts``, ties going to the highest offset. All lookups are
aggregations (``max_by``) that combine map-side, so they need one scan and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.sequence import range_counts

LEDGER_COLUMNS = ["topic", "partitions", "offset", "ts"]


def _newest(ledger: DataFrame) -> F.Column:
    return F.max_by(F.struct("offset", "ts"), F.struct("ts", "offset"))


def newest_per_partition(ledger: DataFrame) -> DataFrame:
    """Newest row per (topic, partitions): topic, partitions, offset, ts. Groups with only NULL ts are absent."""
    return (ledger.where(F.col("ts").isNotNull())
            .groupBy("topic", "partitions").agg(_newest(ledger).alias("_n"))
            .select("topic", "partitions", "_n.offset", "_n.ts"))


def newest_offset(ledger: DataFrame) -> DataFrame:
    """Offset of the newest row of the whole ledger, whatever its topic: one row, or none."""
    return (ledger.where(F.col("ts").isNotNull())
            .agg(_newest(ledger).alias("_n"), F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 0).select(F.col("_n.offset").alias("offset")))


def latest_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose ts equals the ledger's overall latest ts (a scalar subquery), ties and repeats kept."""
    latest = ledger.agg(F.max("ts")).scalar()
    return ledger.where(F.col("ts") == latest)


def pending_ranges(committed: DataFrame, target: DataFrame, initial_offset: int = 0) -> DataFrame:
    """Per partition with a target row: ``[from_offset, until_offset)`` still to archive.

    ``until_offset`` is the newest target offset, ``from_offset`` the newest committed offset
    (``initial_offset`` when the partition was never committed).
    """
    t = newest_per_partition(target).select("topic", "partitions", F.col("offset").alias("until_offset"))
    c = newest_per_partition(committed).select("topic", "partitions", F.col("offset").alias("from_offset"))
    return (t.join(c, ["topic", "partitions"], "left")
            .select("topic", F.col("partitions").alias("partition"),
                    F.coalesce("from_offset", F.lit(initial_offset)).cast("long").alias("from_offset"),
                    F.col("until_offset").cast("long").alias("until_offset")))


def grown_partitions(log: DataFrame, target: DataFrame) -> DataFrame:
    """Partitions whose log ends above their newest target: topic, partitions, offset (one past the last message)."""
    ends = log.groupBy("topic", F.col("partition").alias("partitions")).agg((F.max("offset") + 1).alias("offset"))
    newest = newest_per_partition(target).select("topic", "partitions", F.col("offset").alias("_target"))
    return (ends.join(newest, ["topic", "partitions"], "left")
            .where(F.col("_target").isNull() | (F.col("offset") > F.col("_target"))).drop("_target"))


def replayed_commits(committed: DataFrame) -> DataFrame:
    """Committed rows whose offset is below the largest offset committed strictly earlier."""
    from pyspark.sql import Window
    rows = committed.where(F.col("ts").isNotNull()).select(*LEDGER_COLUMNS).distinct()
    w = (Window.partitionBy("topic", "partitions").orderBy(F.unix_micros("ts"))
         .rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("previous_max", F.max("offset").over(w))
            .where(F.col("offset") < F.col("previous_max"))
            .select("topic", "partitions", "offset", "ts", "previous_max"))


def integrity_report(ledger: DataFrame, name: str, log_partitions: DataFrame) -> DataFrame:
    """Per (topic, partitions) of one ledger: rows, NULL ts, ties on the newest ts, repeats, presence in the log."""
    per = ledger.groupBy("topic", "partitions").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.max("ts").alias("_newest"),
    )
    ties = (ledger.join(per.select("topic", "partitions", "_newest"), ["topic", "partitions"])
            .groupBy("topic", "partitions")
            .agg(F.count_if(F.col("ts") == F.col("_newest")).alias("newest_ties")))
    distinct = (ledger.select(*LEDGER_COLUMNS).distinct().groupBy("topic", "partitions")
                .agg(F.count(F.lit(1)).alias("_distinct")))
    present = log_partitions.select("topic", F.col("partition").alias("partitions")).distinct().withColumn(
        "in_log", F.lit(True))
    return (per.join(ties, ["topic", "partitions"]).join(distinct, ["topic", "partitions"])
            .join(present, ["topic", "partitions"], "left")
            .select(F.lit(name).alias("ledger"), "topic", "partitions", "rows", "null_ts",
                    F.coalesce("newest_ties", F.lit(0)).cast("long").alias("newest_ties"),
                    (F.col("rows") - F.col("_distinct")).alias("repeated"),
                    F.coalesce("in_log", F.lit(False)).alias("in_log")))


#: The latest-rows lookup in SQL over a registered ledger view: rows whose ts is the view's greatest ts.
LATEST_ROWS_SQL = ("SELECT topic, partitions, `offset`, ts FROM IDENTIFIER(:view) "
                   "WHERE ts = (SELECT max(ts) FROM IDENTIFIER(:view))")


def register_ledgers(committed: DataFrame, target: DataFrame, names: tuple[str, str] = ("committed_offsets",
                                                                                         "target_offsets")
                     ) -> tuple[str, str]:
    """Register both ledgers as temporary views of their session, so that they can be queried in SQL."""
    committed.createOrReplaceTempView(names[0])
    target.createOrReplaceTempView(names[1])
    return names


def latest_rows_sql(spark, view: str) -> DataFrame:
    """``latest_rows`` written in Spark SQL against a registered ledger view."""
    return spark.sql(LATEST_ROWS_SQL, args={"view": view})


def commit_cadence(committed: DataFrame, log: DataFrame) -> DataFrame:
    """Each committed row with the commit before it in its partition and the messages in between.

    Rows with NULL ts are ignored and repeated rows count once; commits are ordered by ts, then
    offset. ``messages`` counts log messages with ``previous_offset`` (0 for the first commit)
    <= offset < ``offset``; a commit that moves backwards covers none. The window runs over
    ledger rows only, and the count is a blockwise range join against the log.
    """
    rows = committed.where(F.col("ts").isNotNull()).select(*LEDGER_COLUMNS).distinct()
    w = Window.partitionBy("topic", "partitions").orderBy("ts", "offset")
    paired = rows.select(
        "topic", F.col("partitions").alias("partition"), "offset", "ts",
        F.lag("offset").over(w).alias("previous_offset"), F.lag("ts").over(w).alias("previous_ts"))
    ranges = paired.withColumn("_lo", F.coalesce("previous_offset", F.lit(0)).cast("long"))
    spans = ranges.select("topic", "partition", "_lo", F.col("offset").alias("_hi")).distinct()
    counted = range_counts(log.select("topic", "partition", "offset"), spans, ["topic", "partition"], "offset",
                           "_lo", "_hi", "messages")
    seconds = (F.unix_micros("ts") - F.unix_micros("previous_ts")) / F.lit(1e6)
    counted = counted.select("topic", "partition", "_lo", F.col("_hi").alias("offset"), "messages")
    return (ranges.join(counted, ["topic", "partition", "_lo", "offset"], "left")
            .select("topic", F.col("partition").alias("partitions"), "offset", "ts", "previous_offset", "previous_ts",
                    seconds.alias("seconds_since_previous"),
                    (F.col("offset") - F.col("previous_offset")).alias("offsets_advanced"), "messages"))
