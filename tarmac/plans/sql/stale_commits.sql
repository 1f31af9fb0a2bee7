-- Partitions behind their target, with the hours between their last commit and their newest target.
WITH c AS (
    SELECT DISTINCT ON (topic, partitions) * FROM committed_offsets WHERE ts IS NOT NULL
    ORDER BY topic, partitions, ts DESC, "offset" DESC
),
t AS (
    SELECT DISTINCT ON (topic, partitions) * FROM target_offsets WHERE ts IS NOT NULL
    ORDER BY topic, partitions, ts DESC, "offset" DESC
)
SELECT t.topic, t.partitions AS partition, c.ts AS committed_at, t.ts AS target_at,
       t."offset" - coalesce(c."offset", 0) AS pending, (epoch_us(t.ts) - epoch_us(c.ts)) / 3.6e9 AS hours_behind
FROM t LEFT JOIN c USING (topic, partitions)
WHERE t."offset" > coalesce(c."offset", 0)
