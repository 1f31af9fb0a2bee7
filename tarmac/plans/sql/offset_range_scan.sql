-- Log messages inside each partition's pending range.
WITH nc AS (
    SELECT topic, partitions, arg_max("offset", (ts, "offset")) AS o FROM committed_offsets
    WHERE ts IS NOT NULL GROUP BY ALL
),
nt AS (
    SELECT topic, partitions, arg_max("offset", (ts, "offset")) AS o FROM target_offsets
    WHERE ts IS NOT NULL GROUP BY ALL
),
ranges AS (
    SELECT nt.topic, nt.partitions, coalesce(nc.o, 0) AS from_offset, nt.o AS until_offset
    FROM nt LEFT JOIN nc USING (topic, partitions)
)
SELECT m.topic, m."partition", m."offset", m."key", m.value, m."timestamp"
FROM message_log m JOIN ranges r ON r.topic = m.topic AND r.partitions = m."partition"
WHERE m."offset" >= r.from_offset AND m."offset" < r.until_offset
