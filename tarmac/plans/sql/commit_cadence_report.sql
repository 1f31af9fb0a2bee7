-- Each distinct committed row with the previous commit of its partition and the log messages in between.
WITH rows AS (SELECT DISTINCT topic, partitions, "offset", ts FROM committed_offsets WHERE ts IS NOT NULL),
paired AS (
    SELECT *, lag("offset") OVER w AS previous_offset, lag(ts) OVER w AS previous_ts
    FROM rows WINDOW w AS (PARTITION BY topic, partitions ORDER BY ts, "offset")
)
SELECT p.topic, p.partitions, p."offset", p.ts, p.previous_offset, p.previous_ts,
       (epoch_us(p.ts) - epoch_us(p.previous_ts)) / 1e6 AS seconds_since_previous,
       p."offset" - p.previous_offset AS offsets_advanced,
       (SELECT count(*) FROM message_log m
        WHERE m.topic = p.topic AND m."partition" = p.partitions
          AND m."offset" >= coalesce(p.previous_offset, 0) AND m."offset" < p."offset") AS messages
FROM paired p
