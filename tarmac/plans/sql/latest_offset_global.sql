-- Offset of the newest row of each ledger (greatest timestamp, then highest offset).
WITH l AS (
    SELECT 'committed' AS ledger, * FROM committed_offsets
    UNION ALL
    SELECT 'target' AS ledger, * FROM target_offsets
)
SELECT ledger, arg_max("offset", (ts, "offset")) AS "offset" FROM l WHERE ts IS NOT NULL GROUP BY ledger
