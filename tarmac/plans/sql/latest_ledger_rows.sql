-- Rows of each ledger whose timestamp equals that ledger's greatest timestamp.
WITH l AS (
    SELECT 'committed' AS ledger, * FROM committed_offsets
    UNION ALL
    SELECT 'target' AS ledger, * FROM target_offsets
)
SELECT ledger, topic, partitions, "offset", ts FROM l
WHERE ts = (SELECT max(ts) FROM l AS x WHERE x.ledger = l.ledger)
