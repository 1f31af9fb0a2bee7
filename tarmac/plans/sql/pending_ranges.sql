-- Newest committed offset (or 0) to newest target offset, per partition with a target row.
WITH nc AS (
    SELECT topic, partitions, arg_max("offset", (ts, "offset")) AS o FROM committed_offsets
    WHERE ts IS NOT NULL GROUP BY ALL
),
nt AS (
    SELECT topic, partitions, arg_max("offset", (ts, "offset")) AS o FROM target_offsets
    WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT nt.topic, nt.partitions AS "partition", coalesce(nc.o, 0) AS from_offset, nt.o AS until_offset
FROM nt LEFT JOIN nc USING (topic, partitions)
