-- Messages per partition and UTC day with the day's offset span and the largest target set that day.
WITH m AS (
    SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS day, "offset" FROM message_log
),
t AS (
    SELECT topic, partitions, CAST(timezone('UTC', ts) AS DATE) AS day, max("offset") AS target
    FROM target_offsets WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT m.topic, m."partition", m.day, count(*) AS messages, min(m."offset") AS first_offset,
       max(m."offset") AS last_offset, t.target
FROM m LEFT JOIN t ON t.topic = m.topic AND t.partitions = m."partition" AND t.day = m.day
GROUP BY m.topic, m."partition", m.day, t.target
