-- Per partition and UTC hour with messages: log end and the newest ledger offsets set before the hour's end.
WITH hours AS (
    SELECT topic, "partition", time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS messages,
           max("offset") AS last_offset
    FROM message_log GROUP BY ALL
),
marks AS (
    SELECT h.*, (SELECT max(x.last_offset) FROM hours x
                 WHERE x.topic = h.topic AND x."partition" = h."partition" AND x.hour <= h.hour) + 1 AS log_end
    FROM hours h
),
as_of AS (
    SELECT m.*,
           (SELECT arg_max(c."offset", (c.ts, c."offset")) FROM committed_offsets c
            WHERE c.topic = m.topic AND c.partitions = m."partition" AND c.ts < m.hour + INTERVAL 1 HOUR) AS committed,
           (SELECT arg_max(t."offset", (t.ts, t."offset")) FROM target_offsets t
            WHERE t.topic = m.topic AND t.partitions = m."partition" AND t.ts < m.hour + INTERVAL 1 HOUR) AS target
    FROM marks m
)
SELECT topic, "partition", hour, messages, log_end, committed, target,
       log_end - coalesce(committed, 0) AS uncommitted, target - coalesce(committed, 0) AS unarchived_target
FROM as_of
