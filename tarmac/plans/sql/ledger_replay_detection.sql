-- Committed rows whose offset is below the largest offset of strictly earlier rows of the partition.
WITH rows AS (SELECT DISTINCT topic, partitions, "offset", ts FROM committed_offsets WHERE ts IS NOT NULL),
prior AS (
    SELECT *, max("offset") OVER (PARTITION BY topic, partitions ORDER BY ts
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS previous_max
    FROM rows
)
SELECT topic, partitions, "offset", ts, previous_max FROM prior WHERE "offset" < previous_max
