"""Reports over the message log and its two offset ledgers, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import ledger as G
from tarmac.operators import messages as M
from tarmac.sources import tables as T


def _ledgers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.committed_offsets(spark, tables_dir), T.target_offsets(spark, tables_dir)


def _both(committed: DataFrame, target: DataFrame, fn) -> DataFrame:
    return fn(committed).withColumn("ledger", F.lit("committed")).unionByName(
        fn(target).withColumn("ledger", F.lit("target")))


def latest_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, t = _ledgers(spark, tables_dir)
    return _both(c, t, G.latest_rows).select("ledger", "topic", "partitions", "offset", "ts")


def latest_offset_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, t = _ledgers(spark, tables_dir)
    return _both(c, t, G.newest_offset).select("ledger", "offset")


def latest_offset_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, t = _ledgers(spark, tables_dir)
    return _both(c, t, G.newest_per_partition).select("ledger", "topic", "partitions", "offset", "ts")


def pending_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, t = _ledgers(spark, tables_dir)
    return G.pending_ranges(c, t)


def offset_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges = pending_ranges(spark, tables_dir)
    return M.scan_ranges(T.message_log(spark, tables_dir), ranges).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def message_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_values(T.message_log(spark, tables_dir))


def archive_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, t = _ledgers(spark, tables_dir)
    return M.backlog(T.message_log(spark, tables_dir), G.newest_per_partition(c), G.newest_per_partition(t))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.offset_gaps(T.message_log(spark, tables_dir))


def hourly_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hourly_counts(T.message_log(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.late_messages(T.message_log(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_messages(T.message_log(spark, tables_dir))


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.key_skew(T.message_log(spark, tables_dir))


def heavy_hitter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.heavy_hitters(T.message_log(spark, tables_dir))


def archive_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.archive_loss(T.message_log(spark, tables_dir))


def ledger_replay_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.replayed_commits(T.committed_offsets(spark, tables_dir))


def ledger_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, t = _ledgers(spark, tables_dir)
    log = T.message_log(spark, tables_dir).select("topic", "partition")
    return G.integrity_report(c, "committed", log).unionByName(G.integrity_report(t, "target", log))


def daily_offset_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_progress(T.message_log(spark, tables_dir), T.target_offsets(spark, tables_dir))


def partition_lag_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and hour: log end and how far the committed and target ledgers trail it."""
    c, t = _ledgers(spark, tables_dir)
    return M.lag_timeline(T.message_log(spark, tables_dir), c, t)


def commit_cadence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commit with the time since the previous one, offsets advanced and log messages in between."""
    return G.commit_cadence(T.committed_offsets(spark, tables_dir), T.message_log(spark, tables_dir))


#: Spark SQL over both ledger views: partitions behind their target, with the hours since they were last committed.
STALE_COMMITS = """
WITH newest AS (
    SELECT 'committed' AS ledger, topic, partitions, max_by(offset, struct(ts, offset)) AS offset, max(ts) AS ts
    FROM IDENTIFIER(:committed) WHERE ts IS NOT NULL GROUP BY topic, partitions
    UNION ALL
    SELECT 'target', topic, partitions, max_by(offset, struct(ts, offset)), max(ts)
    FROM IDENTIFIER(:target) WHERE ts IS NOT NULL GROUP BY topic, partitions
)
SELECT t.topic, t.partitions AS partition, c.ts AS committed_at, t.ts AS target_at,
       t.offset - coalesce(c.offset, 0) AS pending,
       (unix_micros(t.ts) - unix_micros(c.ts)) / 3.6e9D AS hours_behind
FROM newest t LEFT JOIN newest c ON c.ledger = 'committed' AND c.topic = t.topic AND c.partitions = t.partitions
WHERE t.ledger = 'target' AND t.offset > coalesce(c.offset, 0)
"""


def stale_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions whose archive is behind its target, by how old the last commit was when the target was set.

    A query in SQL over the ledgers as views, as an operator would type it.
    """
    committed, target = G.register_ledgers(*_ledgers(spark, tables_dir))
    return spark.sql(STALE_COMMITS, args={"committed": committed, "target": target})
