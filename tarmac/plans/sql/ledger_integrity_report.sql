-- Per ledger and partition: rows, NULL timestamps, ties on the newest timestamp, repeats, presence in the log.
WITH l AS (
    SELECT 'committed' AS ledger, * FROM committed_offsets
    UNION ALL
    SELECT 'target' AS ledger, * FROM target_offsets
),
g AS (
    SELECT ledger, topic, partitions, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
           max(ts) AS newest
    FROM l GROUP BY ledger, topic, partitions
),
d AS (
    SELECT ledger, topic, partitions, count(*) AS distinct_rows
    FROM (SELECT DISTINCT ledger, topic, partitions, "offset", ts FROM l) GROUP BY ALL
),
ties AS (
    SELECT l.ledger, l.topic, l.partitions, count(*) AS newest_ties
    FROM l JOIN g USING (ledger, topic, partitions) WHERE l.ts = g.newest GROUP BY ALL
),
parts AS (SELECT DISTINCT topic, "partition" FROM message_log)
SELECT g.ledger, g.topic, g.partitions, g.rows, g.null_ts, coalesce(ties.newest_ties, 0) AS newest_ties,
       g.rows - d.distinct_rows AS repeated,
       EXISTS (SELECT 1 FROM parts p WHERE p.topic = g.topic AND p."partition" = g.partitions) AS in_log
FROM g JOIN d USING (ledger, topic, partitions)
LEFT JOIN ties USING (ledger, topic, partitions)
