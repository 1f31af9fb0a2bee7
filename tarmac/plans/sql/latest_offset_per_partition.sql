-- Newest row per topic and partition in each ledger (greatest ts, then highest offset).
WITH l AS (
    SELECT 'committed' AS ledger, * FROM committed_offsets
    UNION ALL
    SELECT 'target' AS ledger, * FROM target_offsets
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY ledger, topic, partitions ORDER BY ts DESC, "offset" DESC) AS rn
    FROM l WHERE ts IS NOT NULL
)
SELECT ledger, topic, partitions, "offset", ts FROM r WHERE rn = 1
