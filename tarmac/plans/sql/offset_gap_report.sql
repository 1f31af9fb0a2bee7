-- Runs of missing offsets between consecutive present offsets of each partition.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
g AS (
    SELECT topic, "partition", "offset",
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
    FROM p
)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM g WHERE "offset" > prev + 1
