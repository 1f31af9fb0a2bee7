-- Per log partition: newest committed and target offsets, log end, pending and unscheduled messages.
WITH nc AS (
    SELECT topic, partitions, arg_max("offset", (ts, "offset")) AS o FROM committed_offsets
    WHERE ts IS NOT NULL GROUP BY ALL
),
nt AS (
    SELECT topic, partitions, arg_max("offset", (ts, "offset")) AS o FROM target_offsets
    WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT m.topic, m."partition", nc.o AS committed, nt.o AS target, max(m."offset") + 1 AS log_end,
       count(*) FILTER (WHERE nt.o IS NOT NULL AND m."offset" >= coalesce(nc.o, 0) AND m."offset" < nt.o) AS pending,
       count(*) FILTER (WHERE nt.o IS NULL OR m."offset" >= nt.o) AS unscheduled
FROM message_log m
LEFT JOIN nc ON nc.topic = m.topic AND nc.partitions = m."partition"
LEFT JOIN nt ON nt.topic = m.topic AND nt.partitions = m."partition"
GROUP BY m.topic, m."partition", nc.o, nt.o
